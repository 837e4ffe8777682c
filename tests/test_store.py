from gamepulse.session import new_run_folder
from gamepulse.sources.store import AppendTable
from gamepulse.plans import keywords


def test_append_table_reads_nothing_until_rows_arrive(spark):
    table = AppendTable(spark, new_run_folder(spark, "t"), "day")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "v int, day string")
    assert table.read() is None
    table.append(rows.limit(0))
    assert table.read() is None
    table.append(rows)
    table.append(rows)
    assert table.read().count() == 4


def test_replaced_partitions_do_not_repeat(spark):
    table = AppendTable(spark, new_run_folder(spark, "t"), "run_id")
    table.replace(spark.createDataFrame([(1, "a"), (2, "b")], "v int, run_id string"))
    table.replace(spark.createDataFrame([(3, "b")], "v int, run_id string"))
    assert sorted((r.v, r.run_id) for r in table.read().collect()) == [(1, "a"), (3, "b")]


def test_a_second_keyword_merge_keeps_what_the_first_stored(spark, sf_small):
    root = new_run_folder(spark, "keywords")
    first = {r.keyword for r in keywords.upsert_keywords(spark, sf_small, table_root=root).collect()}
    second = {r.keyword for r in keywords.upsert_keywords(spark, sf_small, as_of="2025-04-01 00:00:00", table_root=root).collect()}
    assert first <= second
