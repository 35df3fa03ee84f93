"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes with counts. A text's code
length in a language is what an arithmetic coder with these frozen counts would need: the
next byte is coded in its longest known context, or an escape is paid and a shorter context
tried. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import text_key

ORDER = 3
# Documents per language that the trees are counted from, sampled by a hash of their id.
FIT_DOCUMENTS = 2_000
UNKNOWN = "und"
# Bytes scored at a time; bounds a worker's memory whatever the texts are.
SLICE = 1 << 19


def grams(raw: np.ndarray, width: int) -> np.ndarray:
    """Code of the ``width`` bytes that end at each position; ``raw`` starts with ``ORDER`` zero bytes."""
    code = np.zeros(len(raw) - ORDER, np.uint32)
    for back in range(width - 1, -1, -1):
        code = code << np.uint32(8) | raw[ORDER - back:len(raw) - back]
    return code


def padded(text: str) -> np.ndarray:
    """Bytes of a text after ``ORDER`` zero bytes, the context its first byte is coded in."""
    return np.frombuffer(b"\0" * ORDER + text.encode("utf-8", "replace"), np.uint8)


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(codes, return_inverse=True)
    total = np.zeros((len(distinct), counts.shape[1]))
    np.add.at(total, at, counts)
    return distinct, total


class ContextTrees:
    """Frozen counts of all languages as sorted tables: one of n-grams for each context length.

    ``codes`` are the distinct (ORDER+1)-grams and ``counts`` their occurrences per language.
    """

    def __init__(self, languages: list[str], codes: np.ndarray, counts: np.ndarray) -> None:
        self.languages, self.levels = languages, []
        for width in range(1, ORDER + 2):
            mask = np.uint32((1 << 8 * width) - 1)
            seen, total = _summed(codes & mask, counts)
            context, at = np.unique(seen >> np.uint32(8), return_inverse=True)
            n, kinds = np.zeros((len(context), len(languages))), np.zeros((len(context), len(languages)))
            np.add.at(n, at, total)
            np.add.at(kinds, at, total > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(n > 0, -np.log2(kinds / (n + kinds)), 0.0)
                known = -np.log2(total / (n + kinds)[at])
            shorter = self.bits(seen, width - 1)
            self.levels.append((seen, np.where(total > 0, known, escape[at] + shorter).astype(np.float32), context, escape.astype(np.float32)))

    def bits(self, codes: np.ndarray, width: int) -> np.ndarray:
        """Code length in bits of the last byte of each gram, given the ``width - 1`` bytes before it."""
        if not width:
            return np.full((len(codes), len(self.languages)), 8.0, np.float32)
        seen, known, context, escape = self.levels[width - 1]
        codes = codes & np.uint32((1 << 8 * width) - 1)
        at = np.minimum(np.searchsorted(seen, codes), len(seen) - 1)
        found = known[at]
        new = np.flatnonzero(seen[at] != codes)
        if len(new):
            before = codes[new] >> np.uint32(8)
            c = np.minimum(np.searchsorted(context, before), len(context) - 1)
            found[new] = np.where((context[c] == before)[:, None], escape[c], 0) + self.bits(codes[new], width - 1)
        return found

    def code_lengths(self, text: str) -> np.ndarray:
        """Exact code length of a whole text in each language."""
        raw = padded(text)
        return sum((self.bits(grams(raw[i:i + SLICE + ORDER], ORDER + 1), ORDER + 1).sum(axis=0, dtype=np.float64)
                    for i in range(0, len(raw) - ORDER, SLICE)), np.zeros(len(self.languages)))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its posterior probability under equal priors."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["body"]):
            by_language.setdefault(lang, []).append(grams(padded(text.as_py()), ORDER + 1))
        for lang, codes in by_language.items():
            code, n = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(code)), pa.array(code.astype(np.int64)), pa.array(n)],
                                             names=["lang", "code", "n"])


def fit_languages(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS, id_column: str = "doc_id",
                  text_column: str = "text", lang_column: str = "lang") -> ContextTrees:
    """Count the context trees of every language from whole texts of a sample of ``docs``.

    Rows with a null text or language are left out. About ``fit_documents`` documents per
    language are read (all, if it has fewer), which bounds the size of the trees.
    """
    known = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("body"), F.col(lang_column).alias("lang")) \
        .filter("body is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return ContextTrees([], np.zeros(0, np.uint32), np.zeros((0, 0)))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, fit_documents / n))))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    counted = picked.select("lang", "body").mapInArrow(_count_grams, "lang string, code long, n long")
    rows = counted.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    codes, at = np.unique(rows["code"].to_numpy().astype(np.uint32), return_inverse=True)
    counts = np.zeros((len(codes), len(languages)))
    counts[at, np.searchsorted(languages, rows["lang"].to_numpy(str))] = rows["n"]
    return ContextTrees(languages, codes, counts) if languages else ContextTrees([], codes, counts)


def predict_languages(docs: DataFrame, trees: ContextTrees, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key``, ``lang_pred`` and ``score`` (0 to 1).

    Whole texts are scored. Null texts and texts without a letter are ``und`` with score 0;
    so is every text if the trees know no language. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch["body"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "text_key", "lang_pred", "score"])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_key(F.col(text_column)).alias("text_key"),
                         F.col(text_column).alias("body"))
    return source.mapInArrow(run, "doc_id long, text_key long, lang_pred string, score double")
