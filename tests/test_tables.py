"""Published tables: a frame built on one version outlives the next."""

import os

from merchantlens.sources import Lake


def test_rewriting_keeps_frames_on_the_earlier_version(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    first = lake.publish("numbers", spark.range(5), partition_by=())
    second = lake.publish("numbers", spark.range(7))
    assert (first.count(), second.count(), lake.load("numbers").count()) == (5, 7, 7)


def test_another_reader_finds_the_latest_version(spark, tmp_path):
    Lake(spark, str(tmp_path)).publish("squares", spark.range(3))
    Lake(spark, str(tmp_path)).publish("squares", spark.range(4).selectExpr("id", "id * id AS square", "id % 2 AS odd"), partition_by=["odd"])
    found = Lake(spark, str(tmp_path)).published("squares")
    assert found.columns == ["id", "square", "odd"] and found.count() == 4


def test_replaced_versions_go_after_their_time(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    kept = [lake.publish("levels", spark.range(n)) for n in range(3)]
    assert [frame.count() for frame in kept] == [0, 1, 2]
    spark.conf.set("spark.merchantlens.tables.keepHours", "0")
    try:
        for n in range(10):
            latest = lake.publish("levels", spark.range(n))
    finally:
        spark.conf.unset("spark.merchantlens.tables.keepHours")
    folders = [f for f in os.listdir(lake.table_path("levels").removeprefix("file:")) if f != "versions"]
    assert len(folders) == 1 and latest.count() == 9 and lake.published("levels").count() == 9


def test_changed_inputs_are_read_again(spark, tmp_path):
    path = str(tmp_path / "base_rate.parquet")
    rates = lambda *days: spark.createDataFrame([(d, 10.0) for d in days], "rate_date string, annual_rate double").selectExpr("cast(rate_date AS date) rate_date", "annual_rate")
    rows = lambda: Lake(spark, str(tmp_path)).derived("rates", lambda: Lake(spark, str(tmp_path)).read("base_rate")).count()
    rates("2025-01-02").write.parquet(path)
    assert rows() == rows() == 1
    os.utime(path, (1, 1))
    rates("2025-01-03", "2025-01-06").write.mode("append").parquet(path)
    assert rows() == 3
