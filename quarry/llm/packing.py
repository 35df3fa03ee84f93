"""Pack documents into training sequences of several permitted lengths.

Documents are placed longest first. One goes into the open sequence it fills best; if it
fits none, a new sequence is opened in the size that promises the lowest cost per token,
given how much shorter material is still to come. At the end every sequence shrinks to the
smallest permitted length that holds its content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096, 8192)
# Tokens' worth of fixed cost that each sequence adds.
OVERHEAD = 64
# Documents packed together: more would fill sequences hardly better and need more memory.
POOL = 50_000

_PLACED = "sequence_id long, capacity int, used int, offset int, doc_id long, start long, length int"


def choose_capacity(length: int, shorter: np.ndarray, free: int, capacities: tuple[int, ...], overhead: int) -> int:
    """Size of a new sequence for a document: the one with the least expected cost per token.

    ``shorter[n]`` is the number of tokens in documents of at most ``n`` tokens; ``free``
    is the room left in open sequences, which that material may fill as well.
    """
    def price(capacity: int) -> float:
        filling = max(0, int(shorter[min(capacity - length, length)]) - free)
        return (capacity + overhead) / (length + min(capacity - length, filling))

    return min((c for c in capacities if c >= length), key=price)


def pack(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES, overhead: int = OVERHEAD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the capacity of each sequence.

    ``lengths`` are 1 to the largest capacity.
    """
    capacities, longest = tuple(sorted(capacities)), max(capacities)
    shorter = np.cumsum(np.bincount(lengths, lengths, longest + 1))
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(longest + 1)]
    rooms = 0  # bit n is set while a sequence with room for exactly n tokens is open
    used: list[int] = []
    free = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = choose_capacity(length, shorter, free, capacities, overhead), len(used)
            used.append(0)
            free += room
        bins[at], offsets[at] = target, used[target]
        used[target] += length
        free -= length
        if room > length:
            open_by_room[room - length].append(target)
            rooms |= 1 << (room - length)
    sizes = np.array(capacities)
    return bins, offsets, sizes[np.searchsorted(sizes, np.array(used, np.int64))] if used else np.zeros(0, np.int64)


def _cut(ids: pa.Array, lengths: np.ndarray, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Pieces of at most ``longest`` tokens: ids, starts and lengths."""
    pieces = -(-lengths // longest)
    at = np.repeat(np.arange(len(lengths)), pieces)
    start = (np.arange(len(at)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
    return ids.take(pa.array(at)), start, np.minimum(lengths[at] - start, longest)


def _packer(capacities: tuple[int, ...], overhead: int, pool: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        waiting: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            nonlocal first
            rows = pa.Table.from_batches(waiting).combine_chunks()
            ids, start, length = _cut(rows["doc_id"].combine_chunks(), rows["length"].to_numpy(), max(capacities))
            bins, offsets, sizes = pack(length, capacities, overhead)
            used = np.bincount(bins, length, len(sizes))
            order = np.lexsort((offsets, bins))
            columns = [pa.array(c[order]) for c in (bins + first, sizes[bins].astype(np.int32), used[bins].astype(np.int32), offsets.astype(np.int32))]
            first += len(sizes)
            waiting.clear()
            return pa.RecordBatch.from_arrays(
                [*columns, ids.take(pa.array(order)), pa.array(start[order]), pa.array(length[order].astype(np.int32))],
                names=["sequence_id", "capacity", "used", "offset", "doc_id", "start", "length"])

        for batch in batches:
            for begin in range(0, batch.num_rows, pool):
                waiting.append(batch.slice(begin, pool))
                if sum(b.num_rows for b in waiting) >= pool:
                    yield flush()
        if waiting:
            yield flush()

    return run


def pack_documents(docs: DataFrame, tokens: Column, id_column: str = "doc_id", capacities: tuple[int, ...] = CAPACITIES,
                   overhead: int = OVERHEAD, pool: int = POOL) -> DataFrame:
    """Place every document of ``docs``; one row for each piece of a document in a sequence.

    Columns: ``sequence_id``, its final ``capacity`` and ``used`` tokens, the ``offset`` of
    the piece in it, and ``doc_id``, ``start`` and ``length`` of the piece. Documents longer
    than the largest capacity are cut into pieces of that size and a rest.

    Each task packs the documents it reads in pools, so nothing is shuffled and memory is
    bounded. ``tokens`` is a document's length; null or less than 1 counts as 1, the end
    mark that an empty document still has. Repeated rows are placed once each.
    """
    lengths = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                          F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long").alias("length"))
    return lengths.mapInArrow(_packer(tuple(capacities), overhead, pool), _PLACED)
