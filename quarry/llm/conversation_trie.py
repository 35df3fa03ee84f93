"""Prefix trie of conversations: what sharing the computation of common openings saves.

Every distinct opening of a conversation is a node. Nodes are put in depth-first order over
sorted ranges, each range is cut into shards, and a shard writes its part of the trie as
balanced parentheses. There the closing parenthesis of a node delimits its subtree: "()"
pairs up to it are leaves, and running sums give the savings. Nodes on the path that leads
from one shard into the next are still open at its end; their closing parenthesis is looked
up in the later shard that holds it, and the sums of both are merged.

Children are visited starting with the one that most conversations share. Going to any other
child at least halves the conversations, so the order key of a node, the turn-offs on its
path, stays short however long conversations are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import cut_lineage

# Nodes that one shard holds; bounds a worker's memory.
SHARD = 1 << 19
# Odd factors of the two order-sensitive sums that name an opening.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_CHAINED = "part int, conv_id long, at long, words long, pa long, pb long, a long, b long"
_PREFIXES = "conv_id long, depth long, pa long, pb long, a long, b long, words long"
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, ends_sha256 string"
_PARTS = f"{_NODE}, kind int, shard long, n_leaves long, saved_tokens long"
# Kinds of rows that a shard writes.
CLOSED, OPEN, OUTER_CLOSE, SUMMARY = range(4)


def _powers(factor: int, exponents: np.ndarray) -> np.ndarray:
    return np.power(np.uint64(factor), exponents.astype(np.uint64))


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of sorted conversations and name their openings, within a partition.

    The name of an opening is the sum of its turns' hashes, each times a power of its place.
    """
    part, last, count, carried = TaskContext.get().partitionId(), None, 0, [np.uint64(0)] * 2
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"].to_numpy()
        fresh = np.concatenate([[last is None or ids[0] != last], ids[1:] != ids[:-1]])
        begins, run = np.flatnonzero(fresh), np.cumsum(fresh)
        at = np.arange(len(ids)) - np.concatenate([[-count], begins])[run]
        names = []
        for k, column in enumerate(("hash_a", "hash_b")):
            term = batch[column].to_numpy().view(np.uint64) * _powers(FACTORS[k], at)
            total = np.cumsum(term, dtype=np.uint64)
            upto = total - np.concatenate([np.zeros(1, np.uint64) - carried[k], (total - term)[begins]])[run]
            carried[k] = upto[-1]
            names.append((upto - term, upto))
        last, count = ids[-1], int(at[-1]) + 1
        (pa_, a), (pb, b) = names
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), part, np.int32)), batch["conv_id"], _longs(at), batch["words"],
                                          *map(_longs, (pa_, pb, a, b))], names=["part", "conv_id", "at", "words", "pa", "pb", "a", "b"])


def _carried(chained: DataFrame) -> dict[int, tuple[int, int, int, int]]:
    """For a partition that starts inside a conversation: its id, and the turns and names before it."""
    # One row per partition, then one per partition that a cut conversation touches.
    edges = chained.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last")).orderBy("part").collect()
    cut = {e.last for e, following in zip(edges, edges[1:]) if e.last == following.first}
    if not cut:
        return {}
    ids = F.broadcast(chained.sparkSession.createDataFrame([(i,) for i in sorted(cut)], "conv_id long"))
    shares = chained.join(ids, "conv_id").groupBy("conv_id", "part").agg(
        (F.max("at") + 1).alias("n"), F.max_by(F.struct("a", "b"), "at").alias("names")).orderBy("conv_id", "part").collect()
    found, so_far = {}, (None, 0, 0, 0)
    for s in shares:
        if s.conv_id != so_far[0]:
            so_far = (s.conv_id, 0, 0, 0)
        else:
            found[s.part] = so_far
        _, n, a, b = so_far
        a, b = ((x + pow(f, n, 1 << 64) * y) % (1 << 64) for x, f, y in ((a, FACTORS[0], s.names.a), (b, FACTORS[1], s.names.b)))
        so_far = (s.conv_id, n + s.n, a, b)
    return found


def _continued(carried: dict[int, tuple[int, int, int, int]]):
    """Depths and names of openings that also count the turns in earlier partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, ids = batch["part"].to_numpy(), batch["conv_id"].to_numpy()
            depth = batch["at"].to_numpy() + 1
            names = {c: batch[c].to_numpy().view(np.uint64).copy() for c in ("pa", "pb", "a", "b")}
            for part in set(np.unique(parts).tolist()) & set(carried):
                conv_id, n, *before = carried[part]
                rows = (parts == part) & (ids == conv_id)
                depth = depth + n * rows
                for columns, factor, start in ((("pa", "a"), FACTORS[0], before[0]), (("pb", "b"), FACTORS[1], before[1])):
                    for c in columns:
                        names[c][rows] = names[c][rows] * np.uint64(pow(factor, n, 1 << 64)) + np.uint64(start)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], _longs(depth), *map(_longs, names.values()), batch["words"]],
                                             names=["conv_id", "depth", *names, "words"])
    return run


def prefixes(turns: DataFrame, order: list[Column], role: Column, text: Column, words: Column) -> DataFrame:
    """Every opening of every conversation: ``conv_id``, ``depth``, its name ``a``, ``b`` and its parent's.

    Turns are sorted over ranges, so a conversation of any length is spread over many tasks.
    """
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    # Equal places are told apart by role and text; a text's beginning keeps the range splitters small.
    keys = ["conv_id", *(f"key{i}" for i in range(len(order))), "role", "head", "hash_a"]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), *(c.alias(f"key{i}") for i, c in enumerate(order)),
                        role.alias("role"), F.substring(text, 1, 32).alias("head"), F.xxhash64(role, text).alias("hash_a"),
                        F.xxhash64(F.lit(1), text, role).alias("hash_b"), F.coalesce(words, F.lit(0)).cast("long").alias("words"))
    rows = rows.filter("conv_id is not null").repartitionByRange(*keys).sortWithinPartitions(*keys)
    chained = cut_lineage(rows.select("conv_id", "hash_a", "hash_b", "words").mapInArrow(_chain, _CHAINED))
    return chained.mapInArrow(_continued(_carried(chained)), _PREFIXES)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each opening; rows come sorted by opening and id."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *opening, conv_id in zip(*(batch[c].to_pylist() for c in ("depth", "a", "b", "conv_id"))):
            if opening == key:
                digest.update(f",{conv_id}".encode())
                continue
            if key is not None:
                done.append((*key, digest.hexdigest()))
            key, digest = opening, hashlib.sha256(str(conv_id).encode())
        yield _digest_rows(done)
    if key is not None:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, int, str]]) -> pa.RecordBatch:
    names, kinds = ("depth", "a", "b", "ends_sha256"), (pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)


def ordered_nodes(paths: DataFrame) -> DataFrame:
    """All nodes with their own figures and ``turns``, the place in depth-first order.

    ``paths`` are the openings of :func:`prefixes` and an empty opening per conversation.
    """
    opening = ["depth", "a", "b"]
    nodes = cut_lineage(paths.groupBy(*opening, "pa", "pb").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words")))
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("pa").alias("a"), F.col("pb").alias("b")).agg(
        F.count("*").alias("n_children"), F.max_by("conv_id", F.struct("n_convs", -F.col("conv_id"))).alias("main"))
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct(*opening), "depth").alias("end")).select("end.*", "conv_id")
    ends = last.repartition(*opening).sortWithinPartitions(*opening, "conv_id").mapInArrow(_digests, "depth long, a long, b long, ends_sha256 string")
    nodes = cut_lineage(nodes.join(children, opening, "left").join(ends, opening, "left"))
    parents = nodes.filter("main is not null").select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"), F.col("main").alias("sibling"))
    nodes = cut_lineage(nodes.join(parents, ["depth", "pa", "pb"], "left"))
    aside = nodes.filter("conv_id != sibling").select(*opening, F.col("conv_id").alias("child"))
    turns = paths.select(*opening, "conv_id").join(aside, opening).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("depth", "child"))).alias("turns"))
    # Deeper turn-offs come first, as the walk returns from the bottom.
    upto = F.transform(F.filter("turns", lambda t: t["depth"] <= F.col("depth")), lambda t: F.struct((-t["depth"]).alias("up"), t["child"].alias("child")))
    none = F.array().cast("array<struct<up: long, child: long>>")
    return nodes.join(turns, "conv_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), F.coalesce(upto, none).alias("turns"))


def find_close(excess: np.ndarray, opened: np.ndarray, level: np.ndarray) -> np.ndarray:
    """First position after each ``opened`` whose excess is at most ``level``; the length if none.

    Minima of blocks of 2, 4, 8... positions let a search skip whatever stays above its level.
    """
    height = int(len(excess)).bit_length()
    low = np.full(1 << height, -1, np.int64)
    low[:len(excess)] = excess
    blocks = [low]
    while len(blocks[-1]) > 1:
        blocks.append(blocks[-1].reshape(-1, 2).min(axis=1))
    at, found = opened + 1, np.full(len(opened), -1)
    for h in range(height):
        odd = np.flatnonzero((found < 0) & (at >> h & 1 == 1))
        hit = blocks[h][at[odd] >> h] <= level[odd]
        found[odd[hit]] = h
        at[odd[~hit]] += 1 << h
    for h in range(height - 1, 0, -1):
        inside = np.flatnonzero(found >= h)
        at[inside[blocks[h - 1][at[inside] >> (h - 1)] > level[inside]]] += 1 << (h - 1)
    return at


def _shard(nodes: pa.Table, shard: int) -> pa.RecordBatch:
    """Subtree sums of a run of nodes in depth-first order, and what later merging needs."""
    depth, saved = nodes["depth"].to_numpy(), nodes["saved"].to_numpy()
    leaf = nodes["n_children"].to_numpy() == 0
    closes = np.concatenate([depth[:-1] - depth[1:] + 1, [int(leaf[-1])]])
    opened = np.arange(len(depth)) + np.cumsum(closes) - closes
    step = np.full(len(depth) + int(closes.sum()), -1)
    step[opened] = 1
    excess = depth[0] + np.cumsum(step)
    pairs = (step == 1) & (np.append(step[1:], 0) == -1)
    savings = np.zeros(len(step), np.int64)
    savings[opened] = saved
    leaves, savings = (np.concatenate([[0], np.cumsum(x)]) for x in (pairs, savings))
    closed = find_close(excess, opened, depth)
    kind = np.where(closed < len(step), CLOSED, OPEN)
    # Parentheses that close nodes of earlier shards take the excess below all before.
    lowest = np.minimum.accumulate(np.concatenate([[depth[0]], excess]))
    outer = np.flatnonzero(excess < lowest[:-1])
    extra = [(OUTER_CLOSE, int(excess[k]), int(leaves[k]), int(savings[k])) for k in outer]
    extra.append((SUMMARY, int(lowest[-1]), int(leaves[-1]), int(savings[-1])))
    kinds, levels, more_leaves, more_savings = zip(*extra)
    blank = len(extra)
    columns = {name: pa.concat_arrays([nodes[name].combine_chunks(), pa.nulls(blank, nodes[name].type)])
               for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "ends_sha256")}
    columns["depth"] = _longs(np.concatenate([depth, levels]))
    columns["kind"] = pa.array(np.concatenate([kind, kinds]).astype(np.int32))
    columns["shard"] = _longs(np.full(len(depth) + blank, shard))
    columns["n_leaves"] = _longs(np.concatenate([leaves[closed] - leaves[opened], more_leaves]))
    columns["saved_tokens"] = _longs(np.concatenate([savings[closed] - savings[opened], more_savings]))
    return pa.RecordBatch.from_pydict(columns)


def _shards(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            for begin in range(0, batch.num_rows, size):
                waiting.append(batch.slice(begin, size))
                if sum(b.num_rows for b in waiting) >= size:
                    yield _shard(pa.Table.from_batches(waiting), number)
                    number, waiting = number + 1, []
        if waiting:
            yield _shard(pa.Table.from_batches(waiting), number)
    return run


def _closing_shards(shards: np.ndarray, lowest: np.ndarray, leaves: np.ndarray, saved: np.ndarray):
    """Find the shard in which each open node closes, and add the sums of those in between."""
    upto = [np.concatenate([[0], np.cumsum(x)]) for x in (leaves, saved)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, depth = np.searchsorted(shards, batch["shard"].to_numpy()), batch["depth"].to_numpy()
            closing = np.zeros(len(own), np.int64)
            for s in np.unique(own):
                later = -np.minimum.accumulate(lowest[s + 1:])
                closing[own == s] = s + 1 + np.searchsorted(later, -depth[own == s])
            columns = {name: batch[name] for name in batch.schema.names}
            columns["shard"] = _longs(np.append(shards, -1)[closing])
            for name, sums in zip(("n_leaves", "saved_tokens"), upto):
                columns[name] = _longs(batch[name].to_numpy() + sums[closing] - sums[own + 1])
            yield pa.RecordBatch.from_pydict(columns)
    return run


def conversation_trie(turns: DataFrame, order: list[Column], role: Column, text: Column, words: Column,
                      conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (column ``conv_id``).

    ``order`` sorts the turns of a conversation, nulls first; turns in equal places are sorted
    by role and text. ``words`` is what computing a turn costs. ``conversations`` may name
    further ``conv_id`` values, which have no turns. The root stands for the empty opening.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` members,
    ``n_children``, ``n_leaves`` below or at the node, ``saved_tokens`` (the cost of each turn
    in the subtree, times its members but one) and ``ends_sha256`` of the ids of members that
    end here, ascending and comma-joined.

    A null role or text equals an empty one, and a repeated row is one more turn. Rows without
    ``conv_id`` are left out, and no conversations give no rows. Other columns are ignored.
    """
    found = cut_lineage(prefixes(turns, order, role, text, words))
    ids = found.select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null"))
    zero, null = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = ids.distinct().select("conv_id", zero.alias("depth"), null.alias("pa"), null.alias("pb"), zero.alias("a"), zero.alias("b"), zero.alias("words"))
    nodes = ordered_nodes(found.unionByName(roots))
    in_order = nodes.repartitionByRange("turns", "depth").sortWithinPartitions("turns", "depth").drop("turns")
    parts = cut_lineage(in_order.mapInArrow(_shards(shard), _PARTS))
    # One row per shard.
    summary = parts.filter(F.col("kind") == SUMMARY).orderBy("shard").select("shard", "depth", "n_leaves", "saved_tokens").collect()
    figures = np.array(summary, np.int64).reshape(-1, 4).T
    still_open = parts.filter(F.col("kind") == OPEN).mapInArrow(_closing_shards(*figures), _PARTS)
    closing = parts.filter(F.col("kind") == OUTER_CLOSE).select(
        "shard", "depth", F.col("n_leaves").alias("last_leaves"), F.col("saved_tokens").alias("last_saved"))
    merged = still_open.join(closing, ["shard", "depth"], "left").withColumns({
        "n_leaves": F.col("n_leaves") + F.coalesce("last_leaves", zero), "saved_tokens": F.col("saved_tokens") + F.coalesce("last_saved", zero)})
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return parts.filter(F.col("kind") == CLOSED).select(columns).unionAll(merged.select(columns))
