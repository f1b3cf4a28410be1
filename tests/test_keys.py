"""Keyed counts where one key holds half of all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from iplens.operators.keys import attach_key_count, exclude_frequent_keys


def test_hot_key_gets_its_count_without_a_shuffle_of_its_rows(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, -1).otherwise(F.floor(F.col("id") / 4)).alias("k"), "id")
    counted = attach_key_count(rows, "k")
    assert counted.count() == 20_000
    assert {r["n_rows"] for r in counted.where("k = -1").select("n_rows").distinct().collect()} == {10_000}
    assert counted.where("k >= 0 AND n_rows <> 2").count() == 0
    assert "BroadcastHashJoin" in counted._jdf.queryExecution().executedPlan().toString()
    assert exclude_frequent_keys(rows, "k", 2).count() == 10_000
