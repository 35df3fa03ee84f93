"""Near duplicates by SimHash fingerprints, matched through Golay-code keys.

A 64-bit fingerprint is cut into three segments. Two fingerprints that differ in at most
three bits then differ either in no bit of one segment and at most one of another, or in
exactly one bit of each. Segments that may differ in a bit are looked up by codewords of
the perfect binary Golay code of length 23: of two words one bit apart, one has even
weight, and it is keyed by its own codeword while the other is keyed by the codewords of
all its neighbours, so the two always share a key. Keys only propose candidates; every
link is verified on the full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.rows import keep_rows, text_key
from quarry.operators.sizing import broadcast_if_small
from quarry.sources.storage import cut_lineage

SHINGLE_SEED = 42
MAX_DISTANCE = 3
# (lowest bit, width) of the three segments.
SEGMENTS = ((42, 22), (21, 21), (0, 21))
# Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the Golay code.
GENERATOR = 0b110001110101
# Shingles hashed at a time; bounds a worker's memory however long a text is.
SLICE = 1 << 16
# Fingerprints that one task compares with each other; larger buckets are cut into blocks
# and every pair of blocks is compared.
BLOCK = 100_000


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """SimHash of a UTF-8 text over its word shingles, as an unsigned 64-bit number.

    A-Z are lower-cased and words split at ASCII white space. A text of fewer words is one
    shingle, and one without words has fingerprint 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts]) - 1
    last = ends[min(words, len(parts)) - 1:].tolist()
    starts = [0, *(ends + 1).tolist()]
    digest = xxhash.xxh64_digest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), SLICE):
        hashes = b"".join([digest(joined[i:j], SHINGLE_SEED) for i, j in zip(starts[at:at + SLICE], last[at:at + SLICE])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(last)).tobytes(), "big")


def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and the high 11 bits of a word, and the error of each syndrome."""
    unit = []
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GENERATOR << (high - 11)
        unit.append(rest)

    def syndromes(units: list[int]) -> np.ndarray:
        table = np.zeros(1, np.uint32)
        for u in units:
            table = np.concatenate([table, table ^ np.uint32(u)])
        return table

    error = np.zeros(2048, np.uint32)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            error[np.bitwise_xor.reduce([unit[b] for b in bits])] = sum(1 << b for b in bits)
    return syndromes(unit[:12]), syndromes(unit[12:]), error


_LOW, _HIGH, _ERROR = _golay_tables()


def codeword(words: np.ndarray) -> np.ndarray:
    """12-bit index of the one Golay codeword within three bits of each 23-bit word."""
    words = words.astype(np.uint32)
    return (words ^ _ERROR[_LOW[words & 0xFFF] ^ _HIGH[words >> 12]]) >> 11


def segment_keys(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to six codeword indices of each segment value, and which of the six are set.

    Equal values, and values that differ in one bit, share an index.
    """
    nearby = np.sort(np.stack([codeword(words ^ np.uint32(1 << i)) for i in range(width)], axis=1), axis=1)
    fresh = np.concatenate([np.ones((len(words), 1), bool), nearby[:, 1:] != nearby[:, :-1]], axis=1)
    order = np.argsort(~fresh, axis=1, kind="stable")[:, :6]
    keys, used = np.take_along_axis(nearby, order, 1), np.take_along_axis(fresh, order, 1)
    even = np.bitwise_count(words) % 2 == 0
    keys[even, 0], used[even, 1:] = codeword(words[even]), False
    return keys.astype(np.int64), used


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, key) pairs: fingerprints within three bits of each other share a key."""
    parts = [((prints >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.uint32) for low, width in SEGMENTS]
    near = [segment_keys(p, width) for p, (_, width) in zip(parts, SEGMENTS)]
    rows, keys = [], []
    for kind, (i, j) in enumerate(permutations(range(3), 2)):
        codes, used = near[j]
        at, which = np.nonzero(used)
        rows.append(at)
        keys.append(np.int64(kind) << 40 | parts[i][at].astype(np.int64) << 12 | codes[at, which])
    for picks in product(range(6), repeat=3):
        at = np.nonzero(near[0][1][:, picks[0]] & near[1][1][:, picks[1]] & near[2][1][:, picks[2]])[0]
        a, b, c = (near[s][0][at, picks[s]] for s in range(3))
        rows.append(at)
        keys.append(np.int64(6) << 40 | a << 24 | b << 12 | c)
    return np.concatenate(rows), np.concatenate(keys)


def _forest(prints: np.ndarray) -> list[np.ndarray]:
    """Links that connect whatever is connected among distinct fingerprints, without all pairs."""
    links, rest = [], prints
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count(rest ^ at) <= MAX_DISTANCE
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append(np.stack([np.full(len(found), at), found], axis=1))
                front.extend(found)
    return links


def bucket_links(keys: np.ndarray, prints: np.ndarray, short: int = 32) -> np.ndarray:
    """Verified links within runs of equal keys; long runs give a spanning forest only."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    run = np.repeat(sizes, sizes)
    links = [np.zeros((0, 2), np.uint64)]
    for shift in range(1, short):
        left = np.flatnonzero((keys[:-shift] == keys[shift:]) & (run[shift:] <= short)) if shift < len(keys) else ()
        if not len(left):
            break
        left = left[np.bitwise_count(prints[left] ^ prints[left + shift]) <= MAX_DISTANCE]
        links.append(np.stack([prints[left], prints[left + shift]], axis=1))
    for start, size in zip(edges[:-1][sizes > short], sizes[sizes > short]):
        links += _forest(np.unique(prints[start:start + size]))
    return np.unique(np.concatenate(links), axis=0)


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch["body"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(prints.view(np.int64))],
                                             names=["doc_id", "text_key", "print"])
    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["print"].to_numpy(zero_copy_only=False)
        if len(prints):
            at, keys = candidate_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[at])], names=["key", "print"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each bucket; the last bucket of a batch waits for its rest."""
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def out(k: np.ndarray, p: np.ndarray) -> pa.RecordBatch:
        found = bucket_links(k, p).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.concatenate([keys, batch["bucket"].to_numpy(zero_copy_only=False)])
        prints = np.concatenate([prints, batch["print"].to_numpy(zero_copy_only=False).view(np.uint64)])
        whole = np.searchsorted(keys, keys[-1])
        if whole:
            yield out(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
    if len(keys):
        yield out(keys, prints)


def fingerprint_links(prints: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``print``, distinct) which
    are chained by steps of at most three bits.

    A bucket that a 1/64 sample shows to be larger than ``block`` is cut into blocks, and
    every two blocks meet in a bucket of their own, so no task holds a hot bucket whole
    and no pair is missed, whatever the sample says.
    """
    keyed = prints.mapInArrow(_keys, "key long, print long")
    sample = prints.filter(F.pmod(F.xxhash64("print"), F.lit(64)) == 0).mapInArrow(_keys, "key long, print long")
    hot = sample.groupBy("key").agg(F.ceil(F.count("*") * 64 / block).alias("blocks")).filter("blocks > 1")
    hot, n_hot = broadcast_if_small(cut_lineage(hot))
    bucket = F.col("key")
    if n_hot:
        own = F.pmod(F.xxhash64("print", F.lit(1)), F.col("blocks"))
        other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long")))
                          .otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        keyed = keyed.join(hot, "key", "left").select("key", "print", own.alias("own"), other.alias("other"))
        bucket = F.when(F.col("own").isNull(), F.col("key")).otherwise(
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    keyed = keyed.select(bucket.alias("bucket"), "print")
    return keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_links, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its fingerprint and its class of near duplicates.

    Documents whose fingerprints differ in at most three bits are linked, and linked
    documents form a class. Columns: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (smallest id of the class), ``kept`` (true for that document) and
    ``text_key``.

    Null and empty texts have fingerprint 0 and are linked like any other. Null ids rank
    last. If several rows share the smallest id, the one with the smallest text key is
    kept, and rows that also repeat the text are kept together. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_key(F.col(text_column)).alias("text_key"),
                         F.col(text_column).cast("binary").alias("body"))
    printed = cut_lineage(source.mapInArrow(_fingerprints(words), "doc_id long, text_key long, print long"))

    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    classes = cut_lineage(printed.groupBy("print").agg(F.min(row).alias("first")))
    roots = connected_components(fingerprint_links(classes.select("print")))
    rooted = classes.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    classes = rooted.select("print", "root").join(firsts, "root").select("print", "first")
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return printed.join(classes, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), kept.alias("kept"), "text_key")


def drop_near_duplicates(docs: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the one with the smallest id."""
    kept = near_duplicates(docs, words, id_column, text_column).filter("kept")
    return keep_rows(docs, kept, id_column, text_column)
