"""Mixing, packing, tokens, languages and shards: round trips and laws."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm.byte_bpe import load
from quarry.llm.language_id import ORDER, UNKNOWN, ContextTrees, fit_languages, grams, padded, predict_languages
from quarry.llm.mixing import mix_sources, plan_mix
from quarry.llm.packing import CAPACITIES, pack, pack_documents
from quarry.llm.queries import packed_sequences
from quarry.llm.token_counts import count_tokens, token_counts
from quarry.llm.training_order import permute, read_records, write_training_order


@pytest.fixture(scope="module")
def sourced(spark):
    """One large and three smaller sources of documents with 1 to 50 tokens."""
    return spark.range(8000).selectExpr("id as doc_id", "case when id % 8 < 5 then 'a' when id % 8 = 5 then 'b' when id % 8 = 6 then 'c' end as source",
                                        "id * 7919 % 50 + 1 as tokens")


def mix_by_source(docs, **options):
    plan = plan_mix(docs, F.col("source"), F.col("tokens"), **options)
    mixed = mix_sources(docs, plan, F.col("source"))
    return ({r.source: r for r in plan.collect()},
            {r.source or "": r for r in mixed.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.max("mix_pass").alias("last")).collect()}, mixed)


def test_mix_fills_every_budget_and_leaves_no_document_out(sourced):
    plan, got, mixed = mix_by_source(sourced)
    for source, row in plan.items():
        assert row.budget - 50 <= got[source].tokens <= row.budget * (1 + 1e-9)
        assert row.budget / row.tokens <= 2.0001
    assert mixed.select("doc_id").distinct().count() == 8000
    assert math.isclose(sum(r.weight for r in plan.values()), 1)
    assert mixed.filter("mix_position < 0 or mix_position > 1").count() == 0


def test_mix_reaches_a_target_entropy_within_a_budget(sourced):
    plan, got, _ = mix_by_source(sourced, target_entropy=1.3, max_passes=3.0, budget_tokens=150_000)
    assert math.isclose(-sum(r.weight * math.log(r.weight) for r in plan.values()), 1.3, abs_tol=1e-4)
    assert 150_000 - 4 * 50 <= sum(r.tokens for r in got.values()) <= 150_000


def test_mix_needs_a_budget_within_the_limit(sourced):
    with pytest.raises(ValueError):
        plan_mix(sourced, F.col("source"), F.col("tokens"), max_passes=1.5, budget_tokens=10**6)


def test_mix_of_odd_and_empty_tables(odd_docs, odd_rows, no_docs):
    for docs, n in ((odd_docs, len(odd_rows)), (no_docs, 0)):
        plan = plan_mix(docs, F.col("source"), F.lit(1).cast("long"))
        mixed = mix_sources(docs, plan, F.col("source"))
        assert mixed.columns[:-2] == docs.columns and mixed.filter("mix_pass = 0").count() == n


def test_mix_keeps_columns_that_share_its_names(sourced):
    docs = sourced.selectExpr("*", "'plan' as mix_plan", "doc_id as mix_pass", "-doc_id as Mix_Position", "1 as mix_source")
    mixed = mix_sources(docs, plan_mix(docs, F.col("source"), F.col("tokens")), F.col("source"))
    assert mixed.columns == [*docs.columns, "mix_pass_", "mix_position_"]
    assert mixed.filter("mix_plan != 'plan' or mix_pass != doc_id or Mix_Position != -doc_id or mix_source != 1").count() == 0


def test_packing_is_complete_and_overlaps_nothing(odd_docs, odd_rows, no_docs):
    found = pack_documents(odd_docs, F.length("text") % 20000).toPandas()
    assert sorted(found[found.start == 0].doc_id.fillna(-1).astype(int)) == sorted(-1 if r[0] is None else r[0] for r in odd_rows)
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        ends = rows.offset + rows.length
        assert (rows.offset.to_numpy()[1:] == ends.to_numpy()[:-1]).all() and ends.max() == rows.used.iloc[0] <= rows.capacity.iloc[0]
        assert rows.capacity.iloc[0] == min(c for c in CAPACITIES if c >= ends.max())
    assert pack_documents(no_docs, F.lit(1)).count() == 0


def test_documents_are_packed_by_their_tokens(spark, small, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    docs = spark.read.parquet(f"{small}/documents.parquet")
    tokens = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False)) + 1 for r in docs.collect()}
    for packed in (packed_sequences(spark, small), corpus_pipeline.pack(spark, docs, small)):
        assert {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()} == tokens


def test_packing_wastes_little():
    lengths = np.random.default_rng(4).lognormal(6, 1, 5000).astype(int).clip(1, 8192)
    _, _, sizes = pack(lengths)
    assert lengths.sum() / sizes.sum() > 0.97


def test_token_counts_match_the_library(odd_docs, odd_rows, no_docs, tokenizer, spark, small):
    library = Tokenizer.from_file(tokenizer)
    found = token_counts(odd_docs, tokenizer, chunk=500, overlap=4).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == sorted(
        (str(r[0]), len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False))) for r in odd_rows)
    docs = spark.read.parquet(f"{small}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in token_counts(docs, tokenizer).collect()} == {
        i: len(library.encode(t, add_special_tokens=False)) for i, t in texts.items()}
    assert token_counts(no_docs, tokenizer).count() == 0


def test_long_blank_runs_are_counted(spark, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    texts = [" " * 2_000_000, "a" + "\n" * 1_200_000 + "b c", "word " * 20_000 + "\t" * 60_000 + "end"]
    found = token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(library.encode(t, add_special_tokens=False)) for i, t in enumerate(texts)}


def test_chunks_are_joined_without_changing_a_count(tokenizer):
    bpe, rng = load(tokenizer), random.Random(7)
    parts = ["word", " ", "  ", "\n", "\n\n", "'s", "'re", "don't", "123", "東京", "é", " ", "!?", "<|endoftext|>", "<|", "|>", "a" * 70, " " * 40, "\t"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 200)))
        for chunk, overlap in ((60, 3), (97, 20), (400, 1)):
            assert count_tokens(bpe, text, chunk, overlap) == len(bpe.encode(text))


def plain_code_length(text, train):
    """PPM code length with counts held in dictionaries, byte by byte."""
    raw, known = b"\0" * ORDER + text.encode(), {}
    for t in train:
        data = b"\0" * ORDER + t.encode()
        for i in range(ORDER, len(data)):
            for n in range(ORDER + 1):
                follow = known.setdefault(data[i - n:i], {})
                follow[data[i]] = follow.get(data[i], 0) + 1
    bits = 0.0
    for i in range(ORDER, len(raw)):
        for n in range(ORDER, -1, -1):
            follow = known.get(raw[i - n:i])
            if follow and raw[i] in follow:
                bits -= math.log2(follow[raw[i]] / (sum(follow.values()) + len(follow)))
                break
            if follow:
                bits -= math.log2(len(follow) / (sum(follow.values()) + len(follow)))
        else:
            bits += 8
    return bits


def test_code_lengths_are_exact():
    train = {"de": ["der die das und", "ein haus"], "en": ["the house and a dog", "is it"]}
    codes = {lang: np.concatenate([grams(padded(t), ORDER + 1) for t in texts]) for lang, texts in train.items()}
    every = np.unique(np.concatenate(list(codes.values())))
    counts = np.stack([(codes[lang][None] == every[:, None]).sum(1) for lang in ("de", "en")], axis=1).astype(float)
    trees = ContextTrees(["de", "en"], every, counts)
    for text in ("the dog", "das haus", "xyz", "é", "a"):
        assert trees.code_lengths(text) == pytest.approx([plain_code_length(text, train[lang]) for lang in ("de", "en")], rel=1e-5)


def test_languages_of_held_out_documents(spark, medium, odd_docs, odd_rows, no_docs):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    trees = fit_languages(docs.filter("doc_id % 5 > 0"))
    found = predict_languages(docs, trees).join(docs.select("doc_id", "lang"), "doc_id").filter("doc_id % 5 = 0").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97 and found.score.between(0, 1).all()
    odd = {str(r.doc_id): r.lang_pred for r in predict_languages(odd_docs, trees).collect()}
    assert odd["3"] == odd["4"] == odd["5"] == odd["14"] == UNKNOWN and odd["6"] != UNKNOWN
    assert predict_languages(no_docs, fit_languages(no_docs)).count() == 0
    assert {r.lang_pred for r in predict_languages(odd_docs, fit_languages(no_docs)).collect()} == {UNKNOWN}


@pytest.mark.parametrize("size", [1, 2, 3, 100, 1025, 70_000])
def test_slots_are_a_permutation(size):
    slots = permute(np.arange(size), size, 3)
    assert (np.sort(slots) == np.arange(size)).all()
    if size > 99:
        assert abs(np.corrcoef(slots, np.arange(size))[0, 1]) < 0.3 and (slots != permute(np.arange(size), size, 4)).any()


def test_shards_hold_every_document_in_order(spark, odd_docs, odd_rows, no_docs, tokenizer, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/docs")
    stored = spark.read.parquet(f"{tmp_path}/docs")
    found = write_training_order(stored, f"{tmp_path}/shards", tokenizer, record=16, shard_documents=4).collect()
    assert sorted(r.slot for r in found) == list(range(len(odd_rows)))
    bpe, texts = load(tokenizer), {}
    for r in found:
        first, last = r.first_token // 16, (r.first_token + r.n_tokens - 1) // 16
        ids = read_records(f"{tmp_path}/shards", r.shard, first, last - first + 1, record=16).ravel()
        ids = ids[r.first_token - first * 16:][:r.n_tokens]
        assert r.shard == r.slot // 4 and ids[-1] == bpe.end
        texts.setdefault(str(r.doc_id), set()).add(bpe._encoder.decode(ids[:-1].tolist()))
    assert texts == {str(i): {r[1] or "" for r in odd_rows if r[0] == i} for i in {r[0] for r in odd_rows}}
    assert write_training_order(no_docs, f"{tmp_path}/none", tokenizer).count() == 0
