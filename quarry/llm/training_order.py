"""Write token ids in training order as binary shards.

Every document gets a global slot from a keyed Feistel permutation of the numbers 0 to
N-1: walking along cycles keeps the permutation inside that range, so slots have no gaps
and no table of them is ever stored. Ranges of slots are shards. A shard holds the token
ids of its documents in slot order as records of fixed length, so a reader can start or
resume at any record by seeking.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import ByteBpe, load
from quarry.sources.storage import cut_lineage

RECORD = 2048
SHARD_DOCUMENTS = 2048
ROUNDS = 4

_MANIFEST = "slot long, doc_id long, shard long, first_token long, n_tokens long"


def _mixed(half: np.ndarray, key: np.uint64) -> np.ndarray:
    """Scramble 64-bit numbers (multiply and shift, wrapping around)."""
    x = (half + key) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def permute(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Slots of the given numbers: a permutation of 0 to ``size - 1`` that depends on ``seed``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(seed).integers(0, 2**63, ROUNDS, dtype=np.uint64)
    slots = index.astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> shift, slots[outside] & low
        for key in keys:
            left, right = right, left ^ (_mixed(right, key) & low)
        slots[outside] = left << shift | right
        outside = slots >= size
    return slots.astype(np.int64)


def slots_of(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with the column ``slot``, a number of its own for each row from 0 on.

    Rows are numbered by partition and place, from row counts per partition. ``docs`` must
    therefore be read straight from stored files, which give the same partitions each time.
    """
    place = F.monotonically_increasing_id()
    counts = docs.select(F.shiftright(place, 33).alias("part")).groupBy("part").count().collect()
    sizes = np.zeros(max((r["part"] for r in counts), default=-1) + 2, np.int64)
    for r in counts:
        sizes[r["part"] + 1] = r["count"]
    before, size = np.cumsum(sizes), int(sizes.sum())

    @F.pandas_udf("long")
    def slot(places):
        at = places.to_numpy()
        return type(places)(permute(before[at >> 33] + (at & (1 << 33) - 1), size, seed))

    return docs.withColumn("place", place).withColumn("slot", slot("place")).drop("place")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by a path or a URI."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _writer(folder: str, tokenizer: str, record: int, shard_documents: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, shard, sink = load(tokenizer), None, None
        files, root = _open(folder)

        def finish(written: int) -> None:
            """Fill the last record and give the complete file its name."""
            sink.write(np.full(-written % record, bpe.end, np.uint16).tobytes())
            sink.close()
            files.move(part, f"{root}/shard-{shard:08d}.bin")

        written, part = 0, ""
        for batch in batches:
            rows = []
            for slot, doc_id, text in zip(batch["slot"].to_pylist(), batch["doc_id"].to_pylist(), batch["body"]):
                if slot // shard_documents != shard:
                    if sink:
                        finish(written)
                    shard, written = slot // shard_documents, 0
                    part = f"{root}/.shard-{shard:08d}-{uuid.uuid4().hex}"
                    sink = files.open_output_stream(part)
                ids = encode(bpe, text.as_py())
                sink.write(ids.tobytes())
                rows.append((slot, doc_id, shard, written, len(ids)))
                written += len(ids)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["slot", "doc_id", "shard", "first_token", "n_tokens"])
        if sink:
            finish(written)

    return run


def encode(bpe: ByteBpe, text: str | None) -> np.ndarray:
    """Token ids of a text and the end token, as they stand in a shard (16-bit, little-endian)."""
    return np.array([*bpe.encode(text or ""), bpe.end], "<u2")


def write_training_order(docs: DataFrame, folder: str, tokenizer: str, seed: int = 1, record: int = RECORD,
                         shard_documents: int = SHARD_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write ``docs`` to shards in ``folder`` and return where each document stands.

    ``docs`` must be a stored table (see :func:`slots_of`) and ``folder`` a new one that all
    workers reach. ``shard-<number>.bin`` holds documents ``number * shard_documents`` on,
    each followed by the end token, padded with it to whole records of ``record`` 16-bit
    ids. Columns: ``slot``, ``doc_id``, ``shard``, ``first_token`` (in the shard) and
    ``n_tokens`` (with the end token).

    A shard gets its name when it is complete, and a repeated task writes the same bytes.
    Null and empty texts are an end token alone; repeated rows get a slot each; an empty
    table writes no shard.
    """
    files, root = _open(folder)
    files.create_dir(root, recursive=True)
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("body"))
    placed = slots_of(source, seed)
    shard = F.floor(F.col("slot") / shard_documents)
    in_order = placed.repartitionByRange(shard).sortWithinPartitions("slot")
    manifest = cut_lineage(in_order.select("slot", "doc_id", "body").mapInArrow(_writer(folder, tokenizer, record, shard_documents), _MANIFEST))
    found = manifest.agg(F.count("*").alias("n"), F.count_distinct("slot").alias("slots"), F.max("slot").alias("last")).first()
    if found.n and not found.n == found.slots == found.last + 1:
        raise RuntimeError("the documents were partitioned differently when they were read again; store them first")
    return manifest


def read_records(folder: str, shard: int, first: int, count: int, record: int = RECORD) -> np.ndarray:
    """``count`` records of a shard from record ``first`` on, read by seeking."""
    files, root = _open(folder)
    with files.open_input_file(f"{root}/shard-{shard:08d}.bin") as source:
        source.seek(first * record * 2)
        return np.frombuffer(source.read(count * record * 2), "<u2").reshape(-1, record)
