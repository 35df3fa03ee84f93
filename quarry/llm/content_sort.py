"""Exact duplicates found by sorting documents by their content.

Sampled splitters cut the range of normalised texts into partitions, each partition is
sorted (spilling to disk where needed), and equal texts then lie next to each other, so
one pass that compares every text in full with its neighbour finds all duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import SPACE, keep_rows, text_key
from quarry.sources.storage import cut_lineage

# Leading characters of a text that range splitters compare; the text's digest orders the
# rest. Splitters are sampled to the driver, so their size must not grow with the texts.
SPLITTER_CHARS = 32

_RUNS = "doc_id long, text_key long, text_sha256 string, repeated boolean, head boolean, keep_id long, group_size long, edge boolean"


def normalised(text: str | Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def _same_as_before(column: pa.Array, last: pa.Scalar | None) -> np.ndarray:
    """Whether each value equals the one before it; nulls equal each other. ``last`` precedes the first."""
    before, after = column.slice(0, len(column) - 1), column.slice(1)
    same = pc.fill_null(pc.equal(before, after), pc.and_(pc.is_null(before), pc.is_null(after)))
    return np.concatenate([[last is not None and column[0].equals(last)], same.to_numpy(zero_copy_only=False)])


def _closed(pieces: list[pa.Table], first_is_edge: bool, last_is_edge: bool) -> list[pa.RecordBatch]:
    """Complete runs of equal texts, each row with its run's smallest id and length."""
    rows = pa.concat_tables(pieces)
    starts = np.flatnonzero(rows["head"].to_numpy())
    sizes = np.diff(np.append(starts, rows.num_rows))
    edge = np.zeros(len(starts), bool)
    edge[0] |= first_is_edge
    edge[-1] |= last_is_edge
    keep = rows["doc_id"].take(pa.array(np.repeat(starts, sizes)))
    rows = rows.append_column("keep_id", keep).append_column("group_size", pa.array(np.repeat(sizes, sizes)))
    return rows.append_column("edge", pa.array(np.repeat(edge, sizes))).to_batches(max_chunksize=10_000)


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into runs of equal texts by comparing each text in full with its neighbour.

    Texts are let go at once; ids and digests of a run are held until it ends. The first and
    last run of a partition are its edges: they may go on in the partitions beside it.
    """
    open_run, body, doc_id, first = [], None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        same = _same_as_before(batch["body"], body)
        repeated = same & _same_as_before(batch["doc_id"], doc_id)
        body, doc_id = batch["body"][-1], batch["doc_id"][-1]
        rows = pa.table({c: batch[c] for c in ("doc_id", "text_key", "text_sha256")}
                        | {"repeated": pa.array(repeated), "head": pa.array(~same)})
        last = int(np.flatnonzero(~same)[-1]) if not same.all() else None
        if last is None:
            open_run.append(rows)
            continue
        if open_run or last:
            yield from _closed([*open_run, rows.slice(0, last)], first, False)
            first = False
        open_run = [rows.slice(last)]
    if open_run:
        yield from _closed(open_run, first, True)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs`` that says which copy of its text stays.

    Texts are equal when they are identical after white-space runs become one space.
    Columns: ``doc_id``, ``keep_id`` (smallest id of the equal texts), ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text in UTF-8) and ``text_key``.

    Null texts equal empty ones. A null id ranks after all others. If rows repeat both the
    id that stays and the text, exactly one of them is kept. Other columns are ignored, and
    an empty table gives an empty result.

    Rows are ordered by (leading characters, digest, id), so equal texts form one run that
    starts with its smallest id. The id is part of the range key, so a text with any number
    of copies spreads over many partitions. Only runs at the edge of a partition, two at
    most in each, are put together by their digest.
    """
    body = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_key(F.col(text_column)).alias("text_key"),
                       normalised(F.col(text_column)).alias("body"))
    body = body.withColumn("text_sha256", F.sha2(F.col("body").cast("binary"), 256))
    order = [F.substring("body", 1, SPLITTER_CHARS), F.col("text_sha256"), F.asc_nulls_last("doc_id")]
    in_order = body.repartitionByRange(*order).sortWithinPartitions(*order)
    runs = cut_lineage(in_order.mapInArrow(_number_runs, _RUNS))

    # One row for each run at an edge: two for each partition at most, however large the table.
    edges = runs.filter("edge and head").groupBy("text_sha256").agg(F.min("keep_id").alias("least"), F.sum("group_size").alias("total"))
    whole = runs.join(F.broadcast(edges), "text_sha256", "left").withColumns({
        "keep_id": F.coalesce("least", "keep_id"), "group_size": F.coalesce("total", "group_size")})
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & ~F.col("repeated")
    return whole.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "text_key")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the smallest id."""
    kept = exact_duplicates(docs, id_column, text_column).filter("kept")
    return keep_rows(docs, kept, id_column, text_column)
