"""Mix sources to target weights by temperature.

The share of every source is raised to a common exponent: 1 keeps the natural shares, 0
weighs all sources alike. The exponent is searched so that the mix meets a target entropy
or stays within a repetition limit. Each source then fills its token budget with whole
passes over its documents and part of one more, every pass in a new pseudo-random order.
All work runs inside Spark's own expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quarry.llm.rows import free_name
from quarry.operators.sizing import broadcast_if_small
from quarry.sources.storage import cut_lineage

MAX_PASSES = 2.0
SEED = 17
# A pass is cut by the leading bits of its order keys, this many at a time.
BLOCK_BITS, LEVELS = 10, 3


def token_estimate(text: str | Column) -> Column:
    """Words and marks of a text plus an end mark: a size that needs no vocabulary."""
    return (F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + 1).cast("long")


def _order_key(identity: Column, turn: Column, seed: int) -> Column:
    return F.xxhash64(identity, turn, F.lit(seed))


def _mix_figures(sources: DataFrame, exponents: list[float], budget: float | None) -> list[tuple[float, float]]:
    """(entropy, most passes over a source) of the mix for each exponent, in one job."""
    share = F.col("share")
    row = sources.agg(*(f(a).alias(f"{n}{i}") for i, a in enumerate(exponents) for n, f in (
        ("z", lambda a: F.sum(F.pow(share, a))), ("s", lambda a: F.sum(F.pow(share, a) * F.log(share))),
        ("m", lambda a: F.max(F.pow(share, a - 1))), ("l", lambda a: F.min(F.pow(share, a - 1)))))).first()
    found = []
    for i, a in enumerate(exponents):
        z = row[f"z{i}"]
        most = row[f"m{i}"] / (row[f"l{i}"] if budget is None else z / budget)
        found.append((math.log(z) - a * row[f"s{i}"] / z, most))
    return found


def _search(figures: Callable[[list[float]], list[tuple[float, float]]], holds: Callable[[float, float], bool],
            low: float, high: float) -> tuple[float, float]:
    """Narrow down where ``holds`` changes between two exponents; it takes one value at either end."""
    for _ in range(5):
        steps = [low + (high - low) * i / 16 for i in range(17)]
        found = [holds(*f) for f in figures(steps)]
        at = next((i for i, held in enumerate(found) if held != found[0]), len(found) - 1)
        low, high = steps[at - 1], steps[at]
    return low, high


def find_exponent(sources: DataFrame, target_entropy: float | None, max_passes: float, budget: float | None) -> float:
    """Exponent between 0 and 1 for sources with their ``share`` of all tokens.

    With a target entropy (in nats): the mix closest to the natural one that reaches it,
    or the flattest if none does. The repetition limit comes first: where it is exceeded,
    the exponent is raised until it holds. ``budget`` is in multiples of the corpus.
    """
    def figures(exponents: list[float]) -> list[tuple[float, float]]:
        return _mix_figures(sources, exponents, budget)

    (flat, flat_passes), (natural, natural_passes) = figures([0.0, 1.0])
    if natural_passes > max_passes * (1 + 1e-9):
        raise ValueError("the token budget needs more passes than the repetition limit allows")
    exponent = 0.0
    if target_entropy is not None and natural >= target_entropy:
        return 1.0
    if target_entropy is not None and flat > target_entropy:
        exponent = _search(figures, lambda h, _: h >= target_entropy, 0.0, 1.0)[0]
    if flat_passes > max_passes:
        exponent = max(exponent, _search(figures, lambda _, p: p <= max_passes, 0.0, 1.0)[1])
    return exponent


def plan_mix(docs: DataFrame, source: Column, tokens: Column, target_entropy: float | None = None,
             max_passes: float = MAX_PASSES, budget_tokens: int | None = None, seed: int = SEED,
             id_column: str = "doc_id") -> DataFrame:
    """One row per source: its tokens, weight and budget, its whole passes and the cut of the last.

    Without a budget the mix is as short as possible with every document in it at least
    once. A document belongs to the last, partial pass of its source if the leading bits of
    its order key are below ``cut``. The cut is found level by level from token sums of
    blocks of the key range, so a source of any size is only ever seen as a few sums.
    Documents without a source form one nameless source.
    """
    units = cut_lineage(docs.select(F.coalesce(source, F.lit("")).alias("source"), F.col(id_column).cast("long").alias("doc_id"),
                                    tokens.alias("tokens")))
    sources = units.groupBy("source").agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0]
    sources = cut_lineage(sources.withColumn("share", F.col("tokens") / F.lit(total)))
    if not total:
        empty = {"weight": "double", "budget": "double", "passes": "long", "cut": "long"}
        return sources.withColumns({name: F.lit(None).cast(kind) for name, kind in empty.items()})
    exponent = find_exponent(sources, target_entropy, max_passes, budget_tokens and budget_tokens / total)
    sums: Row = sources.agg(F.sum(F.pow("share", F.lit(exponent))).alias("z"),
                            F.max(F.pow("share", F.lit(1 - exponent))).alias("longest")).first()
    budget = budget_tokens or total * sums.z * sums.longest
    weight = F.pow("share", F.lit(exponent)) / sums.z
    # The smallest excess keeps rounding from turning a full pass into an almost full one.
    passes = F.floor(weight * budget / F.col("tokens") + 1e-9)
    sources = sources.withColumns({"weight": weight, "budget": weight * budget, "passes": passes})
    sources = sources.withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("passes") * F.col("tokens")))
    sources = cut_lineage(sources.withColumn("cut", F.lit(0).cast("long")))
    for level in range(1, LEVELS + 1):
        sources = cut_lineage(_narrow(units, sources, level, seed))
    return sources.drop("rest")


def _narrow(units: DataFrame, sources: DataFrame, level: int, seed: int) -> DataFrame:
    """Refine the cut of every source by one level of blocks: the blocks that fit count in full."""
    small, _ = broadcast_if_small(sources.select("source", "passes", "cut", "rest"))
    key = F.shiftrightunsigned(_order_key(F.col("doc_id"), F.col("passes"), seed), 64 - BLOCK_BITS * level)
    inside = units.join(small, "source").withColumn("block", key).filter(
        F.shiftrightunsigned("block", BLOCK_BITS) == F.col("cut"))
    blocks = inside.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    # At most 2^BLOCK_BITS rows per source.
    upto = blocks.withColumn("upto", F.expr("sum(tokens) over (partition by source order by block)"))
    filled = upto.filter("upto <= rest").groupBy("source").agg(F.max("upto").alias("used"), F.count("*").alias("full"))
    over = upto.filter("upto > rest").groupBy("source").agg(F.min("block").alias("next"))
    found = sources.join(filled, "source", "left").join(over, "source", "left")
    after = F.shiftleft("cut", BLOCK_BITS) + F.lit(2**BLOCK_BITS)
    return found.select(*[c for c in sources.columns if c not in ("cut", "rest")],
                        (F.col("rest") - F.coalesce("used", F.lit(0))).alias("rest"),
                        F.coalesce("next", after).alias("cut"))


def mix_sources(docs: DataFrame, plan: DataFrame, source: Column, seed: int = SEED, id_column: str = "doc_id") -> DataFrame:
    """``docs`` once for every pass they are in, with ``mix_pass`` and ``mix_position``.

    Sorted by ``mix_position`` (0 to 1), every stretch of the result holds the sources by
    their weights. Rows that repeat an id go through the same passes. Where ``docs`` has a
    column of one of these names already, it keeps its values and the new column gets
    underscores appended.
    """
    name, plan_name, turn, place = (free_name(docs, n) for n in ("mix_source", "mix_plan", "mix_pass", "mix_position"))
    small, _ = broadcast_if_small(plan.select(F.col("source").alias(name), "passes", "cut", (F.col("budget") / F.col("tokens")).alias("length")))
    small = small.select(name, F.struct("passes", "cut", "length").alias(plan_name))
    identity, dealt_by = F.col(id_column).cast("long"), F.col(plan_name)
    last = F.shiftrightunsigned(_order_key(identity, dealt_by["passes"], seed), 64 - BLOCK_BITS * LEVELS)
    turns = dealt_by["passes"] + F.when(last < dealt_by["cut"], 1).otherwise(0)
    joined = docs.withColumn(name, F.coalesce(source, F.lit(""))).join(small, name)
    dealt = joined.filter(turns > 0).withColumn(turn, F.explode(F.sequence(F.lit(0).cast("long"), turns - 1)))
    along = F.shiftrightunsigned(_order_key(identity, F.col(turn), seed), 11) / F.lit(float(2**53))
    position = (F.col(turn) + along) / dealt_by["length"]
    return dealt.withColumn(place, F.least(position, F.lit(1.0))).select(*docs.columns, turn, place)
