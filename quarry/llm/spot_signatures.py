"""Fingerprints of documents from chains of words that follow common words.

Articles, prepositions and the like are spread all over running text but rare in menus, lists
and headings. Each of them anchors a signature: itself and the next content words, hashed. The
set of signatures is a document's fingerprint, and the likeness of two documents is the share
of signatures they have in common. Sets fall into classes by length. Where the classes of two
sets, or their lengths, rule out a noticeable likeness, the sets are not compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import free_name

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "ce", "dans", "de", "du", "elle", "est", "et", "il", "la", "le", "les", "pas", "pour", "que", "qui", "sur", "un", "une",
    "como", "con", "del", "el", "los", "las", "no", "para", "por", "se", "su", "una", "y",
)
# A likeness below this counts as none.
LEAST = 0.05
_NOT_WORD = r"[^\p{L}\p{N}]+"


def add_signatures(docs: DataFrame, text: Column, name: str) -> DataFrame:
    """``docs`` with the column ``name``: the signatures of a text, distinct and ascending.

    The beginning of a text is an anchor as well, so that every text with a content word has
    a signature. A text without any has its own hash as the only one. Null equals empty.
    """
    text = F.coalesce(text, F.lit(""))
    runs, content = free_name(docs, "spot_runs"), free_name(docs, "spot_content")
    # One run per content word: the common words before it, and the word.
    marked = F.transform(F.split(F.lower(text), _NOT_WORD), lambda w: F.when(w == "", w).otherwise(
        F.concat(w, F.when(w.isin(*ANCHORS), F.lit(" ")).otherwise(F.lit("\n")))))
    runs_of = F.split(F.concat(F.lit(" "), F.array_join(marked, "")), "\n")
    docs = docs.withColumn(runs, runs_of).withColumn(content, F.transform(runs, lambda r: F.substring_index(r, " ", -1)))
    following = F.zip_with(F.slice(content, F.lit(2), F.size(content)), F.slice(content, F.lit(3), F.size(content)), lambda b, c: F.concat_ws(" ", b, c))
    hashed = F.zip_with(runs, following, lambda r, after: F.when(
        r.contains(" ") & ~r.endswith(" "), _short_hash(F.concat_ws(" ", F.substring_index(r, " ", -2), after))))
    found = F.array_sort(F.array_distinct(F.array_compact(hashed)))
    docs = docs.withColumn(name, found).drop(runs, content)
    return docs.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(F.array(_short_hash(text))))


def _short_hash(value: Column) -> Column:
    """Upper half of the 64-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(value), 32)


def fingerprint(signatures: str) -> Column:
    """The signatures as text: hexadecimal numbers in ascending order."""
    return F.array_join(F.transform(signatures, lambda s: F.lower(F.hex(s))), " ")


def length_class(signatures: str, least: float = LEAST) -> Column:
    """Class of a set by its length: sets of a likeness of ``least`` are at most one class apart."""
    return F.floor(F.log(F.size(signatures)) / -math.log(least))


def likeness(a: str, b: str, least: float = LEAST) -> Column:
    """Share of common signatures among all of two sets (0 to 1); 0 where it is below ``least``.

    The length ratio of two sets is the most they can have in common, so sets of very
    different length are told apart without looking inside.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    share = common / (F.size(a) + F.size(b) - common)
    far = (F.abs(length_class(a, least) - length_class(b, least)) > 1) | (shorter < longer * least)
    return F.when(far, 0.0).otherwise(F.when(share >= least, share).otherwise(0.0))
