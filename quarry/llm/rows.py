"""Row identity and whole-row selection shared by the corpus operators.

A document row is identified by its id together with a 64-bit hash of its text, so that
rows which (wrongly) share an id but differ in text are still told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: the characters that separate words.
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"


def text_key(text: str | Column) -> Column:
    """64-bit hash of a text; a null text has its own fixed key."""
    return F.xxhash64(text)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not use yet (names ignore case)."""
    taken, name = {c.lower() for c in df.columns}, stem
    while name.lower() in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, kept: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows of ``docs`` whose (id, text key) is in ``kept``, with all their columns.

    ``kept`` has the columns ``doc_id`` and ``text_key``. Rows that repeat both id and text
    count as one document stored several times: one of them stays. A null id is an id of
    its own.
    """
    id_key, key = free_name(docs, "row_id"), free_name(docs, "row_text")
    null_id = F.lit(-(2**63))
    keyed = docs.withColumns({id_key: F.coalesce(F.col(id_column), null_id), key: text_key(F.col(text_column))})
    wanted = kept.select(F.coalesce("doc_id", null_id).alias(id_key), F.col("text_key").alias(key))
    found = keyed.join(wanted, [id_key, key], "left_semi")
    return found.dropDuplicates([id_key, key]).select(*docs.columns)
