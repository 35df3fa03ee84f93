"""Quality rules that look at a document's own words and at how common its lines are.

Lines that many documents of a host share (menus, notices, licence lines) are boilerplate.
They are removed everywhere but in the first text that holds them, and a document that
consists mostly of such lines is rejected. All work runs inside Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import SPACE, SPACE_CHARS, free_name, text_key
from quarry.operators.sizing import broadcast_if_small
from quarry.sources.storage import cut_lineage

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
# A line is boilerplate if at least MIN_SHARERS documents of its host share it. Shorter lines
# than LONG_LINE words also recur by chance, so they need this share of the documents as well.
MAX_LINE_SHARE = 0.01
MIN_SHARERS = 10
LONG_LINE = 8
# A document is depleted when less than this share of its words is left.
MIN_LEFT = 0.5


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACE_CHARS))


def words_of(text: Column) -> Column:
    """Words of a text, split at ASCII white space; none for null."""
    body = _trimmed(F.coalesce(text, F.lit("")))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, SPACE))


def normalised_line(line: Column) -> Column:
    """A line as it is compared: lower case, white-space runs evened out."""
    return F.regexp_replace(F.lower(_trimmed(line)), SPACE, " ")


def _repeated_words(words: str) -> tuple[tuple[str, str], ...]:
    """Column steps that count the words in windows found twice or more (first included).

    Windows are compared by hash. Only texts with a repeated window pay for the sort that
    finds its places; the last step adds up the words the windows cover, overlaps once.
    """
    w = WINDOW
    return (
        ("w_hash", f"case when size({words}) > {w} then transform(sequence(1, size({words}) - {w - 1}), "
                   f"i -> xxhash64(slice({words}, i, {w}))) end"),
        ("w_sorted", "case when size(array_distinct(w_hash)) < size(w_hash) "
                     "then sort_array(transform(w_hash, (h, i) -> struct(h as h, i as i))) end"),
        ("w_places", "sort_array(transform(filter(w_sorted, (x, i) -> "
                     "(i > 0 and get(w_sorted, i - 1).h = x.h) or get(w_sorted, i + 1).h <=> x.h), x -> x.i))"),
        ("n_repeat_words", f"coalesce(aggregate(w_places, struct(0L as n, 0 as upto), (a, i) -> "
                           f"struct(a.n + i + {w} - greatest(a.upto, i) as n, i + {w} as upto), a -> a.n), 0L)"),
    )


def document_metrics(docs: DataFrame, host: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One small row per document: its counts and a hash and word count for each line."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    frame = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(host, F.lit("")).alias("host"),
                        text.alias("body"), words_of(F.col(text_column)).alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: _trimmed(line) != "").alias("lines"))
    for name, step in _repeated_words("words"):
        frame = frame.withColumn(name, F.expr(step))

    def without(characters: str) -> Column:
        return F.char_length(F.translate("body", characters, ""))

    return frame.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "host", text_key("body").alias("text_key"),
        F.size("words").cast("long").alias("n_words"), without(SPACE_CHARS).cast("long").alias("word_chars"),
        (F.char_length("body") - without(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.transform("lines", lambda line: F.struct(F.xxhash64(normalised_line(line)).alias("line"),
                                                   F.size(F.split(_trimmed(line), SPACE)).alias("words"))).alias("lines"))


def frequent_lines(metrics: DataFrame, max_share: float = MAX_LINE_SHARE, min_sharers: int = MIN_SHARERS) -> DataFrame:
    """Lines above the limit of their host: ``host``, ``line``, ``sharers``, ``first_text``.

    Documents with the same text count once, so copies do not turn a text into boilerplate.
    Lines of ``LONG_LINE`` words or more have the same limit on hosts of any size; that of
    shorter ones grows with the host.
    """
    texts = metrics.groupBy("host", "text_key").agg(F.min("doc_id").alias("doc_id"), F.first("lines").alias("lines"))
    limits = metrics.groupBy("host", "text_key").agg(F.lit(1)).groupBy("host").agg(
        F.greatest(F.lit(min_sharers), F.ceil(F.count("*") * max_share)).alias("limit"))
    lines = texts.select("host", "text_key", "doc_id", F.explode(F.array_distinct("lines")).alias("at"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    counted = lines.groupBy("host", "at.line").agg(F.count("*").alias("sharers"), F.min(order).alias("first"),
                                                   F.max("at.words").alias("words"))
    limits, _ = broadcast_if_small(cut_lineage(limits))
    limit = F.when(F.col("words") >= LONG_LINE, min_sharers).otherwise(F.col("limit"))
    return counted.join(limits, "host").filter(F.col("sharers") >= limit).select(
        "host", "line", "sharers", F.col("first.text_key").alias("first_text"))


def line_verdicts(docs: DataFrame, host: Column, id_column: str = "doc_id", text_column: str = "text",
                  max_share: float = MAX_LINE_SHARE, min_sharers: int = MIN_SHARERS, min_left: float = MIN_LEFT) -> DataFrame:
    """One row per row of ``docs`` with its counts, its boilerplate words and the verdict.

    ``base_failed``: fewer than 20 words, or over 30% of the words in repeated eight-word
    windows. ``kept``: not failed, and at least ``min_left`` of the words are left once
    lines above the limit are removed.

    A null text has no words. Documents without a host share one nameless host. Repeated
    rows each get the same verdict. Other columns are ignored.
    """
    metrics = cut_lineage(document_metrics(docs, host, id_column, text_column))
    frequent, _ = broadcast_if_small(cut_lineage(frequent_lines(metrics, max_share, min_sharers)))
    lines = metrics.select("row", "host", "text_key", F.explode("lines").alias("at")).select(
        "row", "host", "text_key", "at.line", "at.words")
    removed = lines.join(frequent, ["host", "line"]).filter("text_key <> first_text").groupBy("row").agg(
        F.sum("words").alias("removed_words"))
    judged = metrics.join(removed, "row", "left").withColumn("removed_words", F.coalesce("removed_words", F.lit(0).cast("long")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words") >= min_left * F.col("n_words")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & left).alias("kept"), "removed_words")


def remove_frequent_lines(docs: DataFrame, host: Column, id_column: str = "doc_id", text_column: str = "text",
                          max_share: float = MAX_LINE_SHARE, min_sharers: int = MIN_SHARERS) -> DataFrame:
    """``docs`` with boilerplate lines cut from the text column; documents keep their other lines.

    Every document is returned, also one with no line left (its text is then empty).
    """
    metrics = cut_lineage(document_metrics(docs, host, id_column, text_column))
    frequent, _ = broadcast_if_small(cut_lineage(frequent_lines(metrics, max_share, min_sharers)))
    lines = metrics.select("host", "text_key", F.explode("lines.line").alias("line"))
    cut = lines.join(frequent, ["host", "line"]).filter("text_key <> first_text")
    host_key, key, drop = (free_name(docs, n) for n in ("line_host", "line_text", "line_drop"))
    cut = cut.groupBy(F.col("host").alias(host_key), F.col("text_key").alias(key)).agg(F.collect_set("line").alias(drop))
    body = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.withColumns({host_key: F.coalesce(host, F.lit("")), key: text_key(body)}).join(cut, [host_key, key], "left")
    left = F.filter(F.split(body, "\n"), lambda line: ~F.array_contains(drop, F.xxhash64(normalised_line(line))))
    text = F.when(F.col(drop).isNull(), F.col(text_column)).otherwise(F.array_join(left, "\n"))
    return found.withColumn(text_column, text).select(*docs.columns)
