"""Laws the jobs keep on the test tables, whatever the partitioning or repetition."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import normalised, spark_rows
from conftest import data_dir
from iplens.plans import coverage as C
from iplens.plans import locations as L
from iplens.plans import standard as S


def _root(name="sf0.001"):
    return str(data_dir() / name)


def test_covered_and_unknown_ips_partition_the_non_null_ips(spark):
    root = _root()
    covered = {r["ip"] for r in S.covered_ip_views(spark, root).collect()}
    unknown = {r["ip"] for r in S.unknown_ips_month(spark, root).collect()}
    every = {r["ip"] for r in S.page_view_ip_counts(spark, root).where("ip IS NOT NULL").collect()}
    assert covered.isdisjoint(unknown) and covered | unknown == every
    totals = S.ip_coverage_month(spark, root).first()
    views = S.covered_ip_views(spark, root).agg(F.sum("views")).first()[0]
    assert totals["covered_rows"] == views and totals["unknown_ips"] == len(unknown)


def test_repeating_whole_ad_rows_changes_nothing(spark):
    rows = spark.read.parquet(f"{_root('odd')}/dsp_log.parquet")
    once = L.ip_location_table(L.valid_distinct_rows(rows))
    thrice = L.ip_location_table(L.valid_distinct_rows(rows.unionByName(rows).unionByName(rows)))
    assert normalised(spark_rows(once)) == normalised(spark_rows(thrice))


def test_repeating_page_views_scales_only_the_row_counts(spark):
    views = spark.read.parquet(f"{_root()}/page_views.parquet").select("ip")
    ranges = S._ranges(spark, _root())
    once = C.coverage_summary(views, ranges).first()
    twice = C.coverage_summary(views.unionByName(views), ranges).first()
    assert (twice["total_rows"], twice["covered_rows"], twice["unknown_ips"]) == (
        2 * once["total_rows"], 2 * once["covered_rows"], once["unknown_ips"]
    )
    assert twice["coverage_pct"] == once["coverage_pct"]


def test_results_do_not_depend_on_partitioning(spark):
    root = _root("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = spark.read.parquet(f"{root}/dsp_log.parquet").repartition(int(partitions) * 3)
            results.append((
                normalised(spark_rows(L.ip_location_table(L.valid_distinct_rows(rows)))),
                normalised(spark_rows(S.merged_ranges(spark, root))),
                normalised(spark_rows(S.unknown_ip_nearest_range(spark, root))),
                normalised(spark_rows(S.word_count(spark, root))),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_location_job_reads_the_ad_log_once(spark):
    plan = S.ip_location_table(spark, _root())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("dsp_log.parquet") == 1


def test_a_hot_ip_holding_a_third_of_the_rows(spark):
    from iplens.operators.locations import rows_within_cap
    from iplens.sources.ranges import split_range_lines

    # Made-up rows: one gateway IP carries a third of all views and ad rows.
    n = 30000
    views = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(16909060)).otherwise(F.col("id") * 7919 % 50000000).alias("ip")
    )
    lines = spark.createDataFrame([("16909000,16909100",), ("0,1000000",)], "value string")
    ranges = split_range_lines(lines)[0].select("ip_from", "ip_to")
    got = C.coverage_summary(views, ranges).first()
    ips = [16909060 if i % 3 == 0 else i * 7919 % 50000000 for i in range(n)]
    covered = sum(1 for ip in ips if 16909000 <= ip <= 16909100 or 0 <= ip <= 1000000)
    unknown = len({ip for ip in ips if not (16909000 <= ip <= 16909100 or 0 <= ip <= 1000000)})
    assert (got["total_rows"], got["covered_rows"], got["unknown_ips"]) == (n, covered, unknown)

    ads = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("1.2.3.4")).otherwise(F.concat(F.lit("8.8."), (F.col("id") % 200).cast("string"), F.lit(".1"))).alias("ip"),
        F.concat(F.lit("City"), (F.col("id") % 7).cast("string"), F.lit(",Region,VN")).alias("location"),
        F.col("id").cast("string").alias("request_id"),
    )
    valid = L.valid_distinct_rows(ads)
    table = L.ip_location_table(valid)
    assert table.where("ip = '1.2.3.4'").count() == 0
    capped = rows_within_cap(valid, 2)
    assert capped.where("ip = '1.2.3.4'").count() == 0
    per_ip = valid.groupBy("ip").count().where("count <= 2").agg(F.sum("count")).first()[0] or 0
    assert capped.count() == per_ip
