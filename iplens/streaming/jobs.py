"""Streaming versions of the coverage, location and text jobs.

Each ``start_*`` function takes a streaming DataFrame and folders, and
returns a configured ``DataStreamWriter``; :func:`iplens.streaming.common.run_until_drained`
runs it over all available input.  Each ``read_*`` function returns the
current result from the published output.  Results never depend on how input
is split into micro-batches or on restarts: state lives in Spark's
checkpointed state store and every batch's output is written idempotently.

Rows are counted per IP before anything is joined or remembered, so a gateway
IP costs one row per task and batch.  State is kept by Spark's built-in
operators (keyed counts, deduplication) or, for the coverage totals, in the
versions of a published table whose size is bounded by the address space.
Only a location change feed with a cap above 2 needs a Python state function
(``applyInPandasWithState``): an IP's state then holds at most ``cap`` distinct
rows and collapses to a "noisy" flag once it has more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from iplens.functions.locations import city_of, location_parts, region_of
from iplens.functions.strings import split_keep_inner
from iplens.operators.locations import CONFLICT_RULES, location_table, resolve_locations
from iplens.operators.ranges import RangeIndex
from iplens.plans.coverage import flag_ip_views
from iplens.plans.locations import location_table_changes
from iplens.streaming.state_functions import location_changes
from iplens.streaming.common import (
    change_log_writer,
    publish_version,
    read_change_log,
    read_latest,
    read_version,
    start_change_log,
    write_version,
)

# --- coverage -----------------------------------------------------------------------------

_COVERAGE = "block bigint, total_rows bigint, covered_rows bigint, unknown binary"


def start_coverage(rows: DataFrame, index: RangeIndex, out: str, ip: str = "ip"):
    """Keep coverage totals of a stream of page views as a versioned table under ``out``.

    Each batch is reduced to its distinct IPs, which are looked up in the static
    range index, and added to the version before it.  A version has one row per
    block of 32,768 addresses: its rows, its covered rows, and a bitmap of the
    unknown IPs met so far, which counts each of them once.  It has at most
    131,073 rows for IPv4, however long the stream runs.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        unknown_bit = F.when(~F.col("covered"), F.bitmap_bit_position(ip))
        blocks = (
            flag_ip_views(batch, index, ip)
            .groupBy(F.bitmap_bucket_number(ip).alias("block"))
            .agg(
                F.sum("views").alias("total_rows"),
                F.sum(F.when(F.col("covered"), F.col("views")).otherwise(0)).alias("covered_rows"),
                F.bitmap_construct_agg(unknown_bit).alias("unknown"),
            )
        )
        so_far = read_version(batch.sparkSession, out, _COVERAGE, batch_id).unionByName(blocks)
        totals = so_far.groupBy("block").agg(
            F.sum("total_rows").alias("total_rows"),
            F.sum("covered_rows").alias("covered_rows"),
            F.bitmap_or_agg("unknown").alias("unknown"),
        )
        write_version(totals, out, batch_id)

    return rows.select(ip).writeStream.outputMode("append").foreachBatch(publish)


def read_coverage(spark: SparkSession, out: str) -> DataFrame:
    """The latest published totals: ``total_rows, covered_rows, unknown_ips, coverage_pct``.

    Before any row arrived the totals are zero and the percentage null.
    """
    total, covered, unknown = (
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in ("total_rows", "covered_rows", F.bitmap_count("unknown"))
    )
    return read_version(spark, out, _COVERAGE).agg(
        total.alias("total_rows"),
        covered.alias("covered_rows"),
        unknown.alias("unknown_ips"),
        F.try_divide(F.lit(100.0) * covered, total.cast("double")).alias("coverage_pct"),
    )


def start_unknown_ips(spark: SparkSession, rows: DataFrame, index: RangeIndex, out: str):
    """Keep the views of every IP that no range covers as a change log under ``out``.

    A running count per IP is Spark's state; only the IPs that a batch changed
    are looked up in the range index.
    """
    counts = rows.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("views"))
    start_change_log(spark, out, counts.schema)
    write = change_log_writer(out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write(index.flag(batch, "ip").where(~F.col("covered")).select("ip", "views"), batch_id)

    return counts.writeStream.outputMode("update").foreachBatch(publish)


def read_unknown_ips(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["ip"], ["views"])


# --- text ---------------------------------------------------------------------------------

def start_word_count(spark: SparkSession, lines: DataFrame, out: str, col: str = "value"):
    """Keep word counts of a stream of lines as a change log under ``out``."""
    counts = lines.select(F.explode(split_keep_inner(col, " ")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    start_change_log(spark, out, counts.schema)
    return counts.writeStream.outputMode("update").foreachBatch(change_log_writer(out))


def read_word_count(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["word"], ["n"])


# --- page views per day -------------------------------------------------------------------

def utc_day(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def start_daily_views(spark: SparkSession, views: DataFrame, out: str, ts: str = "view_time", ip: str = "ip"):
    """Keep views per (UTC day, IP) as a change log under ``out``.

    No watermark: rows may arrive days late and in any order and none is
    dropped; the state is one count per day and IP.
    """
    counts = (
        views.where(F.col(ts).isNotNull())
        .select(utc_day(ts).alias("day"), F.col(ip).alias("ip"))
        .groupBy("day", "ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    start_change_log(spark, out, counts.schema)
    return counts.writeStream.outputMode("update").foreachBatch(change_log_writer(out))


def read_daily_views(spark: SparkSession, out: str) -> DataFrame:
    """``day, views, distinct_ips`` from the per-(day, IP) counts."""
    per_ip = read_latest(spark, out, ["day", "ip"], ["n"])
    return per_ip.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("views"), F.count("ip").alias("distinct_ips")
    )


# --- ad-log deduplication -----------------------------------------------------------------

def start_distinct_rows(rows: DataFrame, out: str, key: str = "request_id"):
    """Write each distinct row of a stream once, as Parquet files under ``out``.

    Rows are deduplicated on ``key`` plus a 64-bit hash of the whole row, so
    the state holds two small values per row instead of the row; rows that
    share the key but differ anywhere are both kept.  The file sink's log
    makes each batch's files appear exactly once across restarts.
    """
    hashed = rows.withColumn("_row_hash", F.xxhash64(row_identity(rows)))
    deduped = hashed.dropDuplicates([key, "_row_hash"]).drop("_row_hash")
    return deduped.writeStream.outputMode("append").format("parquet").option("path", out)


# --- location table -----------------------------------------------------------------------

_CHANGE = "ip string, region_name string, old_city string, new_city string"
_TABLE = "ip string, city_name string, region_name string"
_LOCATION_STATE = "noisy boolean, ids array<string>, cities array<string>, regions array<string>"


def row_identity(df: DataFrame):
    """A string that differs whenever any column differs (exact, microseconds included)."""
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), options)


def start_location_table(
    spark: SparkSession,
    valid: DataFrame,
    out: str,
    cap: int = 2,
    key: str = "request_id",
    publish_table: bool = True,
):
    """Maintain the IP location table from a stream of valid ad-log rows.

    Built from Spark's own stateful operators: exact repeats are dropped
    (keyed on ``key`` plus a hash of the whole row), then one running
    aggregate per IP keeps its row count and the smallest and largest
    ``(region, city)`` pair, which with ``cap <= 2`` describe all of an IP's
    rows that can reach the table.  Each batch writes the IPs it changed to
    the change log ``out/ips``; with ``publish_table`` it also writes the next
    version of ``out/table``, in which the rows of those IPs are replaced, so IPs
    that became noisy or conflicting disappear.  :func:`read_location_table` reads
    the newest version.  For a larger cap use
    :func:`start_location_changes`.
    """
    if cap > 2:
        raise ValueError("the aggregate state describes at most two rows per IP; use start_location_changes")
    per_ip = _ip_state(valid, key)
    ips_path, table_path = f"{out}/ips", f"{out}/table"
    start_change_log(spark, ips_path, per_ip.schema)
    write_ips = change_log_writer(ips_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = write_ips(batch, batch_id)
        if publish_table:
            publish_version(changed, _table_of(changed, cap), ["ip"], table_path, batch_id, _TABLE)

    return per_ip.writeStream.outputMode("update").foreachBatch(publish)


def _ip_state(valid: DataFrame, key: str) -> DataFrame:
    """Running count of an IP's distinct rows with their smallest and largest location: ``ip, n, lo, hi``."""
    columns = [c for c in valid.columns if c != "ip_long"]
    rows = valid.select(*columns)
    hashed = rows.withColumn("_row_hash", F.xxhash64(row_identity(rows)))
    distinct = hashed.dropDuplicates([key, "_row_hash"])
    parts = location_parts("location")
    return (
        distinct.select(
            "ip", F.struct(region_of(parts).alias("region_name"), city_of(parts).alias("city_name")).alias("loc")
        )
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("n"), F.min("loc").alias("lo"), F.max("loc").alias("hi"))
    )


def location_table_from_state(spark: SparkSession, out: str, cap: int = 2, conflict: str = "any_repeat") -> DataFrame:
    """The location table implied by the latest per-IP state: ``ip, city_name, region_name``."""
    return _table_of(read_latest(spark, f"{out}/ips", ["ip"], ["n", "lo", "hi"]), cap, conflict)


def read_location_table(spark: SparkSession, out: str) -> DataFrame:
    """The newest published location table: ``ip, city_name, region_name``."""
    return read_version(spark, f"{out}/table", _TABLE)


def _table_of(state: DataFrame, cap: int, conflict: str = "any_repeat") -> DataFrame:
    """Location rows of the IPs in ``state``; an IP's rows depend on its own state only."""
    entries = state.where(F.col("n") <= cap).select(
        "ip", F.explode(F.when(F.col("n") == 1, F.array("lo")).otherwise(F.array("lo", "hi"))).alias("loc")
    )
    resolved = resolve_locations(entries.select("ip", "loc.city_name", "loc.region_name"))
    return location_table(resolved, conflict)


def start_location_changes(
    spark: SparkSession,
    valid: DataFrame,
    out: str,
    cap: int = 2,
    conflict: str = "any_repeat",
    key: str = "request_id",
):
    """Emit every change of the IP location table as the batch that causes it arrives.

    Every batch appends its key-level changes to ``out/changes``
    (``old_city`` null for an added key, ``new_city`` null for a removed
    one) and writes the next version of ``out/table``.

    With ``cap <= 2`` the state is that of :func:`start_location_table`, and a
    batch's changes are the difference between the old and new rows of the IPs
    it touched.  A larger cap needs more of an IP's rows than an aggregate
    keeps: a state function then holds up to ``cap`` of them per IP.
    """
    if conflict not in CONFLICT_RULES:
        raise ValueError(f"conflict must be one of {CONFLICT_RULES}, not {conflict!r}")
    changes_path, table_path = f"{out}/changes", f"{out}/table"
    start_change_log(spark, changes_path, StructType.fromDDL(_CHANGE))
    write_changes = change_log_writer(changes_path)
    if cap > 2:

        def publish_changes(batch: DataFrame, batch_id: int) -> None:
            changes = write_changes(batch, batch_id)
            added = changes.where(F.col("new_city").isNotNull())
            rows = added.select("ip", F.col("new_city").alias("city_name"), "region_name")
            publish_version(changes, rows, ["ip", "region_name"], table_path, batch_id, _TABLE)

        return _changes_by_state(valid, cap, conflict).writeStream.outputMode("append").foreachBatch(publish_changes)

    per_ip = _ip_state(valid, key)
    write_ips = change_log_writer(f"{out}/ips")

    def publish_difference(batch: DataFrame, batch_id: int) -> None:
        changed = write_ips(batch, batch_id)
        new = _table_of(changed, cap, conflict)
        old = read_version(batch.sparkSession, table_path, _TABLE, batch_id).join(changed.select("ip"), "ip", "left_semi")
        write_changes(location_table_changes(old, new).drop("change"), batch_id)
        publish_version(changed, new, ["ip"], table_path, batch_id, _TABLE)

    return per_ip.writeStream.outputMode("update").foreachBatch(publish_difference)


def _changes_by_state(valid: DataFrame, cap: int, conflict: str) -> DataFrame:
    """Key-level changes of the table from a state function that holds up to ``cap`` rows of each IP."""
    parts = location_parts("location")
    keyed = valid.select(
        F.col("ip"),
        row_identity(valid.drop("ip_long")).alias("row_id"),
        city_of(parts).alias("city_name"),
        region_of(parts).alias("region_name"),
    )
    return keyed.groupBy("ip").applyInPandasWithState(
        location_changes(cap, conflict), _CHANGE, _LOCATION_STATE, "append", GroupStateTimeout.NoTimeout
    )


def table_from_changes(spark: SparkSession, out: str) -> DataFrame:
    """The table implied by all changes so far: ``ip, city_name, region_name``."""
    latest = read_latest(spark, f"{out}/changes", ["ip", "region_name"], ["new_city"])
    return latest.where(F.col("new_city").isNotNull()).select(
        "ip", F.col("new_city").alias("city_name"), "region_name"
    )


def read_location_changes(spark: SparkSession, out: str) -> DataFrame:
    """Every change event: ``batch_id, ip, region_name, change, old_city, new_city``."""
    log = read_change_log(spark, f"{out}/changes").where(F.col("batch_id") >= 0)
    change = (
        F.when(F.col("old_city").isNull(), "added").when(F.col("new_city").isNull(), "removed").otherwise("changed")
    )
    return log.select("batch_id", "ip", "region_name", change.alias("change"), "old_city", "new_city")
