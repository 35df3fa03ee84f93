"""Frequent itemsets kept current as transactions arrive in dated batches.

History is never re-read. The state folder holds two compact tables that grow with the
number of baskets and of distinct basket contents, not with the number of lines:

* ``baskets/v=<n>``: the item set of every basket that changed in the pass ending at
  version ``n`` (append-only; a basket's current set is its row of highest version);
* ``histogram/v=<n>``: how many baskets hold each distinct item set after version ``n``.

A pass applies every pending batch (or at most ``batches_per_pass``) at once. Batch ``j``
of the pass is version ``i + j``. Each basket's growth inside the pass becomes +1 / -1
updates of the histogram at the version where its set changed, and one Apriori run over
these updates finds the itemsets of all versions together. So catching up on many batches
costs one set of Spark jobs, and work that follows the updates, not batches times history.
The itemset table as of every batch is written under ``itemsets/batch=<date>``.

Commit protocol: after all tables of a pass are written, a marker
``applied/<date>@<version>@<end version>@<arrivals>`` is created for each of its batches, the
final one last; it also says what had arrived for that day, and a day that has since got more
rows is applied again. A batch counts as applied only when the marker of its pass's final batch exists,
so a run stopped at any point resumes at the first batch of the unfinished pass.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import as_fraction
from quarry.operators.sizing import broadcast_if_small
from quarry.sources.storage import cut_lineage, list_names, path_exists, touch
from quarry.streaming.batches import arrivals

SET_SCHEMA = "basket BIGINT, items ARRAY<STRING>"
HISTOGRAM_SCHEMA = "items ARRAY<STRING>, w BIGINT"
ITEMSET_SCHEMA = "items ARRAY<STRING>, freq BIGINT, support DOUBLE"


# Passes after the newest basket snapshot that trigger writing a new one.
COMPACT_AFTER_PASSES = 30


def _markers(spark: SparkSession, state: str) -> list[tuple[dt.date, int, int, str]]:
    """``(batch, version, pass end version, arrivals)`` of every marker, finished passes or not."""
    markers = []
    for name in list_names(spark, f"{state}/applied"):
        parts = name.split("@")
        if len(parts) == 4:
            markers.append((dt.date.fromisoformat(parts[0]), int(parts[1]), int(parts[2]), parts[3]))
    return markers


def applied_batches(spark: SparkSession, state: str) -> dict[dt.date, int]:
    """Batches of completed passes: batch date -> version it produced last."""
    return {day: version for day, (version, _) in _applied(spark, state).items()}


def _applied(spark: SparkSession, state: str) -> dict[dt.date, tuple[int, str]]:
    markers = _markers(spark, state)
    finished = {end for _, version, end, _ in markers if version == end}
    return {day: (version, seen) for day, version, end, seen in sorted(markers, key=lambda m: m[1]) if end in finished}


def _versioned(spark: SparkSession, path: str, schema: str, upto: int) -> DataFrame:
    """Rows of an append-only versioned table that can be current at version ``upto``.

    That is the newest committed full snapshot at or below ``upto`` (``<path>-snapshots``)
    plus the versions after it, with partitions pruned by version.
    """
    if upto == 0 or not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, v INT")
    bases = [int(n) for n in list_names(spark, f"{path}-bases") if n.isdigit()]
    base = max((b for b in bases if b <= upto), default=0)
    deltas = spark.read.schema(f"{schema}, v INT").parquet(path).where((F.col("v") > base) & (F.col("v") <= upto))
    if base == 0:
        return deltas
    return spark.read.schema(schema).parquet(f"{path}-snapshots/v={base}").withColumn("v", F.lit(base)).unionByName(deltas)


def compact_baskets(spark: SparkSession, state: str, version: int) -> None:
    """Write every basket's current set as one snapshot at ``version``; reads then start there."""
    path = f"{state}/baskets"
    current = _versioned(spark, path, SET_SCHEMA, version).groupBy("basket").agg(F.max_by("items", "v").alias("items"))
    current.write.mode("overwrite").parquet(f"{path}-snapshots/v={version}")
    touch(spark, f"{path}-bases/{version}")


def _histogram(spark: SparkSession, state: str, version: int) -> DataFrame:
    if version == 0:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    return spark.read.schema(HISTOGRAM_SCHEMA).parquet(f"{state}/histogram/v={version}")


def basket_events(pairs: DataFrame, prior: DataFrame) -> DataFrame:
    """``basket, v, items, before``: each change of a basket's item set within the pass.

    ``pairs`` holds ``basket, item, v`` (first version of the pass holding the pair) and
    ``prior`` the sets before the pass. Per basket, the set at a change version ``u`` is the
    prior set plus every new item first seen at or before ``u``; all of it is computed
    with array functions inside one row per basket.
    """
    known = pairs.join(prior, "basket", "left")
    fresh = known.where(
        F.col("prior").isNull() | ~F.array_contains(F.coalesce("prior", F.array().cast("array<string>")), F.col("item")))
    grouped = fresh.groupBy("basket").agg(
        F.first("prior", ignorenulls=True).alias("prior"),
        F.collect_list(F.struct("v", "item")).alias("adds"),
    )
    empty = F.array().cast("array<string>")
    base = F.coalesce("prior", empty)
    steps = F.array_sort(F.array_distinct(F.transform("adds", lambda a: a["v"])))

    def set_at(u):
        return F.array_sort(F.array_union(base, F.transform(F.filter("adds", lambda a: a["v"] <= u),
                                                            lambda a: a["item"])))

    def change(u, k):
        # The set just before this change: the previous change in the pass, else the prior set.
        before = F.when(k == 0, F.col("prior")).otherwise(set_at(F.element_at(steps, k)))
        return F.struct(u.alias("v"), set_at(u).alias("items"), before.alias("before"))

    return grouped.select("basket", F.explode(F.transform(steps, change)).alias("s")).select(
        "basket", "s.v", "s.items", "s.before")


def content_changes(previous: DataFrame, events: DataFrame, first: int) -> DataFrame:
    """``items, v, d``: by how much the number of baskets with exactly ``items`` changes at version ``v``.

    What the histogram ``previous`` holds counts as a change at version ``first``.
    """
    return (
        previous.select("items", F.lit(first).alias("v"), F.col("w").cast("long").alias("d"))
        .unionByName(events.select("items", "v", F.lit(1).cast("long").alias("d")))
        .unionByName(events.where(F.col("before").isNotNull())
                     .select(F.col("before").alias("items"), "v", F.lit(-1).cast("long").alias("d")))
        .groupBy("items", "v").agg(F.sum("d").alias("d")).where(F.col("d") != 0)
    )


def itemsets_by_version(changes: DataFrame, min_support: float | Fraction, first: int, last: int) -> DataFrame:
    """``v, items, freq, support``: the frequent itemsets of every version ``first..last``.

    Apriori runs once over the ``changes`` of basket contents, not over a copy of all contents
    for every version: the count of an itemset at a version is the sum of its changes up to
    there. Baskets only grow in number and content, so neither counts nor thresholds ever
    fall. A change is followed as long as the itemset it counts for is still frequent at
    its version or later; what is left out can only lower counts that are too low anyway.
    """
    share, n, baskets, limits = as_fraction(min_support), 0, [], []
    # One row per version of the pass.
    added = {r.v: r.n for r in changes.groupBy("v").agg(F.sum("d").alias("n")).collect()}
    for v in range(first, last + 1):
        n += added.get(v, 0)
        baskets.append((v, n))
        limits.append(max(1, math.ceil(share * n)))
    limit = F.lit(limits)

    def frequent(counted: DataFrame) -> DataFrame:
        """``s, freq, v, until``: spans of versions with one count each at which ``s`` is frequent."""
        order = Window.partitionBy("s").orderBy("v")
        runs = counted.groupBy("s", "v").agg(F.sum("d").alias("d")).where(F.col("d") != 0).select(
            "s", "v", F.sum("d").over(order).alias("freq"), F.lead("v", 1, last + 1).over(order).alias("next"))
        reached = runs.where(F.col("freq") >= F.get(limit, F.col("v") - first))
        within = F.size(F.filter(limit, lambda least: least <= F.col("freq"))) + (first - 1)
        return cut_lineage(reached.select("s", "freq", "v", F.least(F.col("next") - 1, within).alias("until")))

    level = frequent(changes.select(F.explode("items").alias("item"), "v", "d").select(F.array("item").alias("s"), "v", "d"))
    found = [level]
    useful = level.groupBy("s").agg(F.max("until").alias("until")).select(
        F.explode(F.sequence(F.lit(first), "until")).alias("v"), F.get("s", F.lit(0)).alias("item"))
    vocabulary, _ = broadcast_if_small(cut_lineage(useful.groupBy("v").agg(F.collect_list("item").alias("known"))))
    # Keep items that are still frequent, then merge changes of contents that became identical.
    frontier = (
        changes.join(vocabulary, "v")
        .select("v", F.array_sort(F.array_intersect("items", "known")).alias("rest"), "d")
        .where(F.size("rest") >= 2).groupBy("v", "rest").agg(F.sum("d").alias("d")).where(F.col("d") != 0)
        .select("v", "d", F.slice("rest", 1, 0).alias("s"), "rest")
    )
    frontier = cut_lineage(_extended(frontier).where(F.size("rest") > 0))
    while True:
        extended = _extended(frontier)
        level = frequent(extended)
        reach, n_level = broadcast_if_small(cut_lineage(level.groupBy("s").agg(F.max("until").alias("until"))))
        if n_level == 0:
            break
        found.append(level)
        frontier = cut_lineage(extended.where(F.size("rest") > 0).join(reach, "s").where(F.col("v") <= F.col("until")).drop("until"))
    spans = reduce(DataFrame.unionByName, found)
    totals = F.broadcast(changes.sparkSession.createDataFrame(baskets, "v INT, n BIGINT"))
    return (spans.select(F.col("s").alias("items"), "freq", F.explode(F.sequence("v", "until")).alias("v")).join(totals, "v")
            .select("v", "items", "freq", (F.col("freq") / F.col("n")).alias("support")))


def _extended(frontier: DataFrame) -> DataFrame:
    """Every itemset ``s`` with one more item of ``rest``, which keeps the items after that one."""
    return frontier.select("v", "d", "s", F.posexplode("rest").alias("p", "x"), "rest").select(
        "v", "d", F.concat("s", F.array("x")).alias("s"),
        F.slice("rest", F.col("p") + 2, F.size("rest") - F.col("p") - 1).alias("rest"))


def apply_pass(spark: SparkSession, rows: DataFrame, state: str, arrived: dict[dt.date, str], version: int,
               min_support: float | Fraction, to_pairs: Callable[[DataFrame], DataFrame]) -> int:
    """Apply the batches of ``arrived`` (in order) on top of state ``version``; returns the new version.

    Rows of other batches are left out before ``to_pairs`` turns the rest into ``basket, item, ts``.
    """
    batches = list(arrived)
    first, last = version + 1, version + len(batches)
    # One row per batch of the pass.
    order = spark.createDataFrame([(b, version + 1 + j) for j, b in enumerate(batches)], "batch DATE, v INT")
    new_pairs = (to_pairs(_between(rows, batches[0], batches[-1]).where(F.to_date("ts").isin(batches)))
                 .select("basket", "item", F.to_date("ts").alias("batch"))
                 .join(F.broadcast(order), "batch")
                 .groupBy("basket", "item").agg(F.min("v").alias("v")))
    touched = new_pairs.select("basket").distinct()
    stored = _versioned(spark, f"{state}/baskets", SET_SCHEMA, version)
    if version:
        stored = stored.join(touched, "basket", "left_semi")
    prior = stored.groupBy("basket").agg(F.max_by("items", "v").alias("prior"))
    events = cut_lineage(basket_events(new_pairs, prior))

    changes = cut_lineage(content_changes(_histogram(spark, state, version), events, first))
    itemsets = itemsets_by_version(changes, min_support, first, last)
    dated = itemsets.join(F.broadcast(order), "v").select("items", "freq", "support", "batch")
    # A batch's itemset table is small (bounded by the itemsets of one version): one file each.
    # With a number given, Spark does not merge the batches into one task that writes file after file.
    (dated.repartition(spark.sparkContext.defaultParallelism, "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(f"{state}/itemsets"))

    latest = events.groupBy("basket").agg(F.max_by("items", "v").alias("items"))
    latest.write.mode("overwrite").parquet(f"{state}/baskets/v={last}")
    contents = changes.groupBy("items").agg(F.sum("d").alias("w")).where(F.col("w") > 0)
    contents.write.mode("overwrite").parquet(f"{state}/histogram/v={last}")
    for j, batch in enumerate(batches):
        touch(spark, f"{state}/applied/{batch.isoformat()}@{first + j}@{last}@{arrived[batch]}")
    return last


def _day_start(day: dt.date):
    """Midnight of ``day`` as a zone-less timestamp literal, so the comparison reaches the scan."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def _between(rows: DataFrame, first: dt.date | None, last: dt.date | None = None) -> DataFrame:
    """Rows whose arrival day lies in ``first..last``: a range on ``ts`` the scan can skip by."""
    out = rows
    if first is not None:
        out = out.where(F.col("ts") >= _day_start(first))
    if last is not None:
        out = out.where(F.col("ts") < _day_start(last + dt.timedelta(days=1)))
    return out


def update_itemsets(spark: SparkSession, rows: DataFrame, state: str, min_support: float | Fraction,
                    max_batches: int | None = None, row_budget: int | None = None,
                    to_pairs: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> dt.date | None:
    """Apply every pending batch of ``rows`` in date order.

    ``rows`` have ``basket``, the time of arrival ``ts``, and whatever ``to_pairs`` needs to
    turn them into ``basket, item, ts``. It sees the rows of pending batches only, so a join
    in it never touches history.

    A batch is a calendar date of ``ts``; it is pending until all its rows so far are
    applied, and beside the times in new files only rows of pending days are read. One pass
    takes them all; ``row_budget`` splits them into passes that are committed one by one, each with
    at most that many distinct item sets times batches (bounded by the stored histogram plus
    the baskets the pending lines touch). ``max_batches`` stops early,
    as a scheduled run would. Returns the date of the batch applied last (None before any), whose
    itemset table is the current one.
    """
    done = _applied(spark, state)
    found = arrivals(rows, "ts", f"{state}/arrived")
    todo = [day for day, seen in found.items() if done.get(day, (0, ""))[1] != seen][:max_batches]
    if not todo:
        return _newest(spark, state)
    version = max((v for v, _ in done.values()), default=0)
    per_pass = len(todo)
    if row_budget is not None:
        sets = _histogram(spark, state, version).count() + _between(rows, todo[0], todo[-1]).select("basket").distinct().count()
        per_pass = max(1, row_budget // max(sets, 1))
    for start in range(0, len(todo), per_pass):
        chunk = todo[start:start + per_pass]
        version = apply_pass(spark, rows, state, {day: found[day] for day in chunk}, version, min_support, to_pairs)
    passes = {end for _, v, end, _ in _markers(spark, state) if v == end}
    bases = [int(n) for n in list_names(spark, f"{state}/baskets-bases") if n.isdigit()]
    if len([p for p in passes if p > max(bases, default=0)]) >= COMPACT_AFTER_PASSES:
        compact_baskets(spark, state, version)
    return _newest(spark, state)


def _newest(spark: SparkSession, state: str) -> dt.date | None:
    """Batch of the highest version: the one applied last, not the one of the latest date."""
    done = applied_batches(spark, state)
    return max(done, key=done.get, default=None)


def itemsets_after(spark: SparkSession, state: str, batch: dt.date | None) -> DataFrame:
    """The itemset table as it stood after ``batch`` (empty before the first batch)."""
    if batch is None or not path_exists(spark, f"{state}/itemsets/batch={batch.isoformat()}"):
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    return (spark.read.schema(f"{ITEMSET_SCHEMA}, batch DATE").parquet(f"{state}/itemsets")
            .where(F.col("batch") == F.lit(batch)).select("items", "freq", "support"))
