"""Exact and near duplicates against plain Python over the same rows."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from quarry.llm.components import connected_components
from quarry.llm.content_sort import drop_exact_duplicates, exact_duplicates
from quarry.llm.simhash import (SLICE, bucket_links, candidate_keys, codeword, drop_near_duplicates, fingerprint, fingerprint_links,
                                near_duplicates)


def expected_copies(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    return sorted(((i, min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                   for t, ids in groups.items() for i in ids), key=str), len(groups)


def test_exact_duplicates_match_grouping_by_text(odd_docs, odd_rows):
    found = exact_duplicates(odd_docs).collect()
    expected, distinct = expected_copies(odd_rows)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == expected
    assert sum(r.kept for r in found) == distinct == drop_exact_duplicates(odd_docs).count()
    assert drop_exact_duplicates(odd_docs).columns == odd_docs.columns


def test_a_text_with_copies_in_many_partitions_is_one_group(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "if(id % 3 = 0, concat('text ', id), 'the same text') as text")
    copies = exact_duplicates(docs.repartition(7)).filter("group_size > 1")
    assert copies.count() == 3333
    assert [r.doc_id for r in copies.filter("kept").collect()] == [1]


def test_runs_that_cross_batches_and_partitions_are_whole(spark):
    rng = np.random.default_rng(12)
    texts = [("", None, "a", "a\t", "b " * 40, "b " * 40 + "c", "hot")[i] for i in rng.choice(7, 3000, p=[.1, .05, .1, .05, .1, .1, .5])]
    rows = [(None if i % 97 == 0 else i // 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = exact_duplicates(docs).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected, distinct = expected_copies(rows)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == expected
    assert sum(r.kept for r in found) == distinct


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_of_a_text_hashed_in_several_slices():
    text = " ".join(f"w{i * i % 9973}" for i in range(SLICE + 5000))
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_near_duplicates_match_plain_search(odd_docs, odd_rows):
    prints = [plain_fingerprint(r[1]) for r in odd_rows]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(prints))]
    ids = {g: min((odd_rows[i][0] for i in range(len(group)) if group[i] == g and odd_rows[i][0] is not None), default=None) for g in group}
    found = near_duplicates(odd_docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in found) == sorted(
        (str(r[0]), f"{p:016x}", str(ids[g])) for r, p, g in zip(odd_rows, prints, group))
    assert drop_near_duplicates(odd_docs).count() == len(set(group))


def test_fingerprint_of_long_and_short_texts():
    for text in ("", "One", "one TWO", "É é x", "a b c d " * 300):
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_every_word_decodes_to_a_codeword_within_three_bits():
    words = np.arange(1 << 23, dtype=np.uint32)
    index = codeword(words)
    # A perfect code: each of the 4096 codewords has the same number of words around it.
    assert (np.bincount(index, minlength=4096) == 2048).all()


def test_close_fingerprints_always_share_a_key():
    rng = np.random.default_rng(5)
    one = rng.integers(0, 2**64, 4000, dtype=np.uint64)
    other = one.copy()
    for i in range(len(one)):
        for bit in rng.choice(64, i % 4, replace=False):
            other[i] ^= np.uint64(1) << np.uint64(bit)
    left, right = defaultdict(set), defaultdict(set)
    for into, prints in ((left, one), (right, other)):
        for at, key in zip(*candidate_keys(prints)):
            into[at].add(int(key))
    assert all(left[i] & right[i] for i in range(len(one)))


def clustered_prints(size):
    rng = np.random.default_rng(9)
    centre = rng.integers(0, 2**64, dtype=np.uint64)
    flips = np.zeros(size, np.uint64)
    for _ in range(4):
        flips ^= np.uint64(1) << rng.integers(0, 24, size, dtype=np.uint64)
    return np.unique(np.concatenate([centre ^ flips, rng.integers(0, 2**64, size, dtype=np.uint64)]))


def plain_components(prints):
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    label = np.arange(len(prints))
    while True:
        after = np.array([label[row].min() for row in near])
        if (after == label).all():
            return label
        label = after


@pytest.mark.parametrize("block", [100_000, 64])
def test_crowded_buckets_lose_no_link(spark, block):
    prints = clustered_prints(1500)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    links = fingerprint_links(table, block)
    root = {r.node: r.root for r in connected_components(links).collect()}
    groups = defaultdict(set)
    for p, g in zip(prints.view(np.int64).tolist(), plain_components(prints)):
        groups[g].add(root.get(p, p))
    assert all(len(roots) == 1 for roots in groups.values())
    assert len({next(iter(r)) for r in groups.values()}) == len(groups)


def test_long_runs_give_a_forest():
    prints = np.arange(256, dtype=np.uint64)
    assert len(bucket_links(np.zeros(256, np.int64), prints)) == 255


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, i) for i in range(1001, 1100)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain + star + [(5, 5)], "a long, b long")).collect()}
    assert found == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1100)}


def test_empty_tables(no_docs):
    assert exact_duplicates(no_docs).count() == near_duplicates(no_docs).count() == 0
    assert drop_near_duplicates(no_docs).count() == drop_exact_duplicates(no_docs).count() == 0
