"""Find credentials in texts: known patterns, and strings that pass for random ones.

Beside three patterns, every long run of code characters is put through a battery of
randomness tests over the alphabet it seems to be written in: chi-squared uniformity, runs
about the middle, and serial correlation. Short strings pass such tests by luck, so each
candidate comes with decoys, equally long stretches of ordinary prose from its own document.
Per string length, the score needed is the lowest at which, going by the decoys' luck, at most
a set share of what passes is not random. Rare lengths are judged with their neighbours.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import text_key
from quarry.sources.storage import cut_lineage

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Runs shorter than the limit never count, so the limit can be part of the pattern.
_HEX = re.compile(r"[0-9a-f]{24,}")
_CODE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_NOT_LETTER = re.compile(r"[^A-Za-z]+")
# Alphabets in the order they are tried: the first that holds a whole string is taken.
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz",
             "0123456789abcdefghijklmnopqrstuvwxyz", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_")
_CODES = [{c: i for i, c in enumerate(a)} for a in ALPHABETS]
FALSE_SHARE = 0.05
SCORE_STEPS = 200
# Strings up to this length are judged length by length, longer ones in bands of about a fifth.
LONGEST = 64
LENGTH_CLASSES = 200
# Decoys for each candidate.
DECOYS = 40
# Lengths with fewer decoys than this are pooled with their neighbours.
MIN_DECOYS = 400
# Stands in where a document has too little prose of its own.
_PROSE = """When the rain had stopped, we walked down to the harbour and looked at the boats that had come
in during the night. Most of them were small, and their owners knew each other well. An old man
told us how he had learnt to mend nets from his mother, who could judge the weather by the colour
of the sky. Nobody hurried, because the market would not open before eight. Later we bought bread
and some apples, sat on the wall by the church and made plans for the next few days. If the wind
turned, a ferry would take us across to the island, where friends of my sister keep a quiet house
with a large garden. Otherwise we could visit the museum, write letters or just go on reading."""

_SPAN = "struct<start: int, kind: int, stop: int>"
_FOUND = f"doc_id long, text_key long, base array<{_SPAN}>, codes array<struct<start: int, stop: int, size: int, score: int, digest: long, decoys: array<int>>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three known patterns, leftmost and non-overlapping per kind."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def randomness(string: str) -> float:
    """Joint p-value that a string is uniformly random over the alphabet it is written in.

    Near 0 for words of a language, evenly spread over 0 to 1 for random strings.
    """
    code = next(c for c in _CODES if all(x in c for x in string))
    x, k, n = np.array([code[c] for c in string], float), len(code), len(string)
    counts = np.bincount(x.astype(int), minlength=k)
    uneven = (((counts - n / k) ** 2).sum() * k / n - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)
    high = x >= k / 2
    above = int(high.sum())
    below = n - above
    if not above or not below or x.std() == 0:
        return 0.0
    mean = 2 * above * below / n + 1
    runs = (int((high[1:] != high[:-1]).sum()) + 1 - mean) / math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    serial = (np.corrcoef(x[1:], x[:-1])[0, 1] if x[1:].std() and x[:-1].std() else 1.0) * math.sqrt(n)
    logs = -sum(math.log(max(p, 1e-300)) for p in (
        math.erfc(uneven / math.sqrt(2)) / 2, math.erfc(abs(runs) / math.sqrt(2)), math.erfc(abs(serial) / math.sqrt(2))))
    return math.exp(-logs) * (1 + logs + logs * logs / 2)


def _prose(text: str) -> str:
    """Letters of a text outside its code runs, made up to what the decoys of one candidate need."""
    letters = _NOT_LETTER.sub("", _CODE.sub(" ", text))
    return letters if len(letters) >= DECOYS * LONGEST else letters + _NOT_LETTER.sub("", _PROSE)


def length_class(length: int) -> int:
    """Strings of one class are judged together: the length itself, or the band of a long string."""
    return length if length <= LONGEST else LONGEST + math.ceil(4 * math.log2(length / LONGEST))


def _candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int, list[int]]]:
    """Code runs outside the known spans, with their score, a digest and the scores of decoys from the document's prose."""
    found, prose, at = [], "", 0
    starts, reach = [s[0] for s in known], list(accumulate((s[2] for s in known), max))
    for m in _CODE.finditer(text):
        before = bisect_left(starts, m.end())
        if before and reach[before - 1] > m.start():
            continue
        size = m.end() - m.start()
        prose = prose or _prose(text)
        decoys = []
        for _ in range(DECOYS):
            # Read round in a circle: the end goes on with the beginning.
            decoy = prose[at:at + size]
            while len(decoy) < size:
                decoy += prose[:size - len(decoy)]
            decoys.append(int(randomness(decoy) * SCORE_STEPS))
            at = (at + size) % len(prose)
        found.append((m.start(), m.end(), length_class(size), int(randomness(m[0]) * SCORE_STEPS), zlib.crc32(m[0].encode()), decoys))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "kind", "stop")]))
    code = pa.list_(pa.struct([*((n, pa.int32()) for n in ("start", "stop", "size", "score")),
                               ("digest", pa.int64()), ("decoys", pa.list_(pa.int32()))]))
    for batch in batches:
        base, codes = [], []
        for value in batch["body"]:
            text = value.as_py() or ""
            known = pattern_spans(text)
            base.append([dict(zip(("start", "kind", "stop"), s)) for s in known])
            codes.append([dict(zip(("start", "stop", "size", "score", "digest", "decoys"), c)) for c in _candidates(text, known)])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(base, span), pa.array(codes, code)],
                                         names=["doc_id", "text_key", "base", "codes"])


def score_limits(codes: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """Lowest score that counts as random for each :func:`length_class`.

    ``codes`` has ``size``, ``score``, ``digest`` and ``decoys``. A string counts once, however
    many texts repeat it. A length with few decoys is judged by all strings of the nearest
    lengths that together have enough. Where chance may account for more than ``false_share``
    of what passes, whatever the score, a length has no limit: nothing of it is reported.
    """
    real, false = np.zeros((2, LENGTH_CLASSES, SCORE_STEPS + 1), np.int64)
    strings = codes.select("size", F.col("score").alias("at"), "digest").distinct()
    decoys = codes.select("size", F.explode("decoys").alias("at"))
    for table, scores in ((real, strings), (false, decoys)):
        # At most the number of length classes times that of score steps.
        for size, at, n in scores.groupBy("size", "at").count().collect():
            table[size, at] = n
    limits: dict[int, int] = {}
    for size in np.flatnonzero(real.any(axis=1)).tolist():
        pools = (slice(max(size - width, 0), size + width + 1) for width in range(LENGTH_CLASSES))
        pool = next((p for p in pools if false[p].sum() >= MIN_DECOYS), slice(None))
        # Strings and decoys with at least each score.
        passed, lucky = (np.cumsum(table[pool].sum(axis=0)[::-1])[::-1] for table in (real, false))
        # One decoy more than seen: a few lucky strings alone never make a limit.
        holds = (lucky + 1) * passed[0] <= false_share * passed * lucky[0]
        if holds[1:].any():
            limits[size] = int(np.argmax(holds[1:])) + 1
    return limits


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """One row per row of ``docs`` with the spans of likely secrets in its text.

    Columns: ``doc_id``, ``text_key``, ``base`` (pattern matches) and ``spans`` (with random
    strings added); a span has ``start``, ``kind`` (position in ``KINDS``) and ``stop``, in
    code points, end exclusive, ordered by start and kind. Null texts count as empty;
    repeated rows each get their spans; other columns are ignored.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_key(F.col(text_column)).alias("text_key"),
                         F.col(text_column).alias("body"))
    found = cut_lineage(source.mapInArrow(_scan, _FOUND))
    limits = score_limits(found.select(F.explode("codes").alias("c")).select("c.*"), false_share)
    needed = F.create_map(*(F.lit(x) for pair in (limits or {0: 0}).items() for x in pair))
    random = F.filter("codes", lambda c: F.coalesce(c["score"] >= F.try_element_at(needed, c["size"]), F.lit(False)))
    added = F.transform(random, lambda c: F.struct(c["start"].alias("start"), F.lit(3).alias("kind"), c["stop"].alias("stop")))
    return found.select("doc_id", "text_key", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def span_text(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
