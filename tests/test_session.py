from gamepulse.session import build_session


def test_configured_settings_survive(spark):
    name, before = "spark.sql.execution.arrow.maxRecordsPerBatch", spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set(name, "123")
    try:
        again = build_session()
        assert again.conf.get(name) == "123"
        assert again.conf.get("spark.sql.shuffle.partitions") == "8"
        assert again.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set(name, before)
