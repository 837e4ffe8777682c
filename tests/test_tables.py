"""SQL over the stored tables with values as parameters."""

import pytest
from pyspark.errors import ParseException

from gamepulse.sources.tables import run_sql


@pytest.fixture()
def folder(spark, tmp_path):
    rows = [(1, "Obby"), (2, "O'Brien's -- tycoon"), (3, "x' OR '1'='1")]
    spark.createDataFrame(rows, "id bigint, name string").write.parquet(str(tmp_path / "games.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("name, ids", [("Obby", [1]), ("O'Brien's -- tycoon", [2]), ("x' OR '1'='1", [3]),
                                       ("' OR 1=1 --", []), ("'; DROP TABLE games; --", []), (None, [])])
def test_values_never_change_the_statement(spark, folder, name, ids):
    assert [r.id for r in run_sql(spark, folder, "SELECT id FROM games WHERE name = :name -- all of it", name=name).collect()] == ids


def test_numbers_lists_order_and_with(spark, folder):
    found = run_sql(spark, folder, """WITH g AS (SELECT * FROM games WHERE array_contains(:ids, id))
                                      SELECT id FROM g WHERE id >= :least ORDER BY id DESC;""", ids=[1, 2, 3], least=2)
    assert [r.id for r in found.collect()] == [3, 2]


def test_only_queries_run_and_no_view_is_left_or_lost(spark, folder):
    with pytest.raises(ParseException):
        run_sql(spark, folder, "DROP TABLE games")
    assert not spark.catalog.tableExists("games")
    spark.range(1).createTempView("games")
    try:
        with pytest.raises(ValueError, match="games"):
            run_sql(spark, folder, "SELECT 1")
    finally:
        spark.catalog.dropTempView("games")
