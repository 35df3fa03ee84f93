"""Exact token counts, also of documents too long to encode in one go.

Long texts are encoded in chunks that overlap. A chunk that starts in the middle of a word
gets a few wrong tokens at first, but soon falls into step with the chunk before it. The
two are joined at a place where both start a token and where every encoding must: between
a character that is no white space and a space or line break. If the overlap has no such
place it is widened, in the end to the whole chunk.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import ByteBpe, load
from quarry.llm.rows import text_key

CHUNK = 50_000
OVERLAP = 200
_STABLE = re.compile(r"\S(?=[ \n])")


def _joint(left: np.ndarray, right: np.ndarray, shared: str) -> int | None:
    """First stable place in ``shared``, in bytes from its start, where both sides start a token."""
    for place in _STABLE.finditer(shared):
        at = len(shared[:place.end()].encode())
        if all(i < len(side) and side[i] == at for side, i in ((left, np.searchsorted(left, at)), (right, np.searchsorted(right, at)))):
            return at
    return None


def count_tokens(bpe: ByteBpe, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, the same as if it were encoded whole."""
    def starts(begin: int, end: int) -> np.ndarray:
        """Byte offsets of the tokens of a chunk."""
        sizes = bpe.sizes[bpe.encode(text[begin:end])]
        return np.cumsum(sizes) - sizes

    if len(text) <= chunk:
        return len(bpe.encode(text))
    begin, end, total = 0, chunk, 0
    left, valid = starts(begin, end), 0  # tokens of the chunk from byte ``valid`` on are not counted yet
    while end < len(text):
        width, at = overlap, None
        while at is None and width < end - begin:
            following = end - width
            skipped = len(text[begin:following].encode())
            until = min(following + chunk, len(text))
            right = starts(following, until) if until > end else np.zeros(0, np.int64)
            at = _joint(left - skipped, right, text[max(following, begin):end - 1]) if skipped >= valid else None
            width *= 2
        if at is None:
            # Doubled, so that a text without a single joint is still encoded about twice only.
            end = min(2 * end - begin, len(text))
            left = starts(begin, end)
            continue
        total += int(np.searchsorted(left, skipped + at) - np.searchsorted(left, valid))
        begin, end, left, valid = following, until, right, at
    return total + len(left) - int(np.searchsorted(left, valid))


def _counter(path: str, chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            counts = [count_tokens(bpe, t.as_py() or "", chunk, overlap) for t in batch["body"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             names=["doc_id", "text_key", "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a byte-level tokenizer.json that every worker can read.
    Nothing is added, cut or padded; strings of added tokens inside a text count as those
    tokens. Null texts count as empty; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_key(F.col(text_column)).alias("text_key"),
                         F.octet_length(text).cast("long").alias("n_bytes"), text.alias("body"))
    return source.mapInArrow(_counter(tokenizer, chunk, overlap), "doc_id long, text_key long, n_bytes long, n_tokens long")
