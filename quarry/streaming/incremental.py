"""Batch-by-batch upserts: receipt baskets kept current as daily batches of lines arrive.

The basket table is stored append-only: ``versions/v=<n>`` holds, for every receipt a
pass changed, its full merged row as of version ``n``; a receipt's current row is its row
of highest version. Every so often the current table is written whole as
``snapshots/v=<n>``, and reads start from the newest snapshot instead of version 1. Applying a batch reads only that batch's lines and the stored rows of
the receipts it touches, so the cost of a batch follows the batch, not the table.

Rows merge by set union (products, line numbers), min (first sale) and max (last arrival).
That merge is associative, commutative and idempotent, so reapplying a batch changes
nothing, the batch order does not matter, and several pending batches can be merged in one
pass with the same result as one at a time. A pass takes every pending batch (a scheduled
daily run has one), writes its version, then creates a marker
``applied/<date>@<version>@<end version>@<arrivals>`` per batch, the final one last; a batch
counts as applied only once its pass's final marker exists, so a stopped run resumes at the
first batch of the unfinished pass. The marker also says what had arrived for its day: a day
that has since got more lines, however late, is applied again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.storage import list_names, path_exists, touch
from quarry.streaming.batches import arrivals

BASKET_SCHEMA = ("receipt_id BIGINT, products ARRAY<BIGINT>, line_nos ARRAY<INT>, "
                 "first_event_ts TIMESTAMP_NTZ, last_ingest_ts TIMESTAMP_NTZ")


def _markers(spark: SparkSession, state: str) -> list[tuple[dt.date, int, int, str]]:
    out = []
    for name in list_names(spark, f"{state}/applied"):
        parts = name.split("@")
        if len(parts) == 4:
            out.append((dt.date.fromisoformat(parts[0]), int(parts[1]), int(parts[2]), parts[3]))
    return out


def applied_batches(spark: SparkSession, state: str) -> dict[dt.date, str]:
    """The log of applied batches: batch date -> what had arrived when it was last applied."""
    markers = _markers(spark, state)
    finished = {end for _, version, end, _ in markers if version == end}
    return {day: seen for day, _, end, seen in sorted(markers, key=lambda m: m[2]) if end in finished}


def _latest_version(spark: SparkSession, state: str) -> int:
    return max((end for _, version, end, _ in _markers(spark, state) if version == end), default=0)


def _latest_base(spark: SparkSession, state: str, upto: int) -> int:
    """Version of the newest committed full snapshot at or below ``upto`` (0 when none)."""
    bases = [int(n) for n in list_names(spark, f"{state}/bases") if n.isdigit()]
    return max((b for b in bases if b <= upto), default=0)


def stored_rows(spark: SparkSession, state: str, version: int | None = None) -> DataFrame:
    """Every stored row that can be current at ``version`` (the latest applied one by default).

    That is the newest full snapshot at or below ``version`` plus the versions after it.
    """
    upto = _latest_version(spark, state) if version is None else version
    if upto == 0 or not path_exists(spark, f"{state}/versions"):
        return spark.createDataFrame([], f"{BASKET_SCHEMA}, v INT")
    base = _latest_base(spark, state, upto)
    deltas = spark.read.schema(f"{BASKET_SCHEMA}, v INT").parquet(f"{state}/versions").where(
        (F.col("v") > base) & (F.col("v") <= upto))
    if base == 0:
        return deltas
    snapshot = spark.read.schema(BASKET_SCHEMA).parquet(f"{state}/snapshots/v={base}").withColumn(
        "v", F.lit(base))
    return snapshot.unionByName(deltas)


def compact(spark: SparkSession, state: str) -> int:
    """Write the current table as one full snapshot so later reads skip older versions.

    The marker ``bases/<version>`` is created only after the snapshot is written, so an
    interrupted compaction leaves reads unchanged. Returns the snapshot's version.
    """
    upto = _latest_version(spark, state)
    if upto == 0 or _latest_base(spark, state, upto) == upto:
        return upto
    _current(stored_rows(spark, state, upto)).write.mode("overwrite").parquet(f"{state}/snapshots/v={upto}")
    touch(spark, f"{state}/bases/{upto}")
    return upto


def batch_baskets(lines: DataFrame) -> DataFrame:
    """Partial baskets of one batch: products and line numbers seen, first sale, last arrival."""
    return lines.groupBy("receipt_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("products"),
        F.array_sort(F.collect_set("line_no")).alias("line_nos"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def merge(table: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` into ``table`` by receipt_id: new receipts inserted, known ones combined."""
    t, d = table.alias("t"), delta.alias("d")
    empty = F.array().cast("array<bigint>")
    return t.join(d, F.col("t.receipt_id") == F.col("d.receipt_id"), "full_outer").select(
        F.coalesce("t.receipt_id", "d.receipt_id").alias("receipt_id"),
        F.array_sort(F.array_union(F.coalesce("t.products", empty), F.coalesce("d.products", empty))).alias("products"),
        F.array_sort(F.array_union(F.coalesce("t.line_nos", F.array().cast("array<int>")),
                                   F.coalesce("d.line_nos", F.array().cast("array<int>")))).alias("line_nos"),
        F.least("t.first_event_ts", "d.first_event_ts").alias("first_event_ts"),
        F.greatest("t.last_ingest_ts", "d.last_ingest_ts").alias("last_ingest_ts"),
    )


def _current(rows: DataFrame) -> DataFrame:
    """Each receipt's row of highest version."""
    latest = F.max("v").over(Window.partitionBy("receipt_id"))
    return rows.withColumn("_latest", latest).where(F.col("v") == F.col("_latest")).drop("_latest", "v")


def _apply(spark: SparkSession, state: str, batches: dict[dt.date, str], lines: DataFrame) -> int:
    """Merge ``lines`` (the lines of ``batches``) into the stored table as one new version."""
    version = _latest_version(spark, state)
    end = version + len(batches)
    delta = batch_baskets(lines)
    touched = delta.select("receipt_id")
    prior = _current(stored_rows(spark, state, version).join(touched, "receipt_id", "left_semi"))
    merge(prior, delta).write.mode("overwrite").parquet(f"{state}/versions/v={end}")
    for j, (batch, seen) in enumerate(batches.items()):
        touch(spark, f"{state}/applied/{batch.isoformat()}@{version + 1 + j}@{end}@{seen}")
    return end


def _arrived(lines: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Lines that arrived on calendar days ``first..last`` (open-ended without ``last``).

    A range on ``ingest_ts`` reaches the Parquet scan, which skips row groups by it.
    """
    out = lines.where(F.col("ingest_ts") >= F.lit(first.isoformat()).cast("timestamp_ntz"))
    if last is not None:
        out = out.where(F.col("ingest_ts") < F.lit((last + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz"))
    return out


def apply_batch(spark: SparkSession, state: str, batch: dt.date, lines: DataFrame) -> int:
    """Merge one batch of lines into the stored table and log it; returns the new version."""
    return _apply(spark, state, {batch: arrivals(lines, "ingest_ts").get(batch, "0")}, lines)


# Versions after the newest snapshot that trigger writing a new one.
COMPACT_AFTER = 30


def upsert_batches(spark: SparkSession, lines: DataFrame, state: str, max_batches: int | None = None,
                   compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Apply every batch that is new or has changed, in date order; return the current basket table.

    Beside the arrival times in new files, only the lines of those days are read. The pending batches
    are merged in one pass; ``max_batches`` stops after that many, as a scheduled run would,
    and the next call resumes at the first unapplied batch. Once ``compact_after`` versions
    pile up after the newest snapshot, the table is compacted into a new one.
    """
    lines = lines.select("receipt_id", "line_no", "product_id", "event_ts", "ingest_ts")
    done = applied_batches(spark, state)
    changed = [(day, seen) for day, seen in arrivals(lines, "ingest_ts", f"{state}/arrived").items() if done.get(day) != seen]
    todo = dict(changed[:max_batches])
    if todo:
        chunk = _arrived(lines, min(todo), max(todo)).where(F.to_date("ingest_ts").isin(list(todo)))
        _apply(spark, state, todo, chunk)
    latest = _latest_version(spark, state)
    if latest - _latest_base(spark, state, latest) >= compact_after:
        compact(spark, state)
    return basket_table(spark, state)


def basket_table(spark: SparkSession, state: str) -> DataFrame:
    """The stored table as users see it: products, distinct line count, first sale, last arrival."""
    return _current(stored_rows(spark, state)).select(
        "receipt_id", "products", F.size("line_nos").cast("long").alias("n_lines"),
        "first_event_ts", "last_ingest_ts")
