"""Similar texts against a comparison of every two."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitwall.llm import jaccard_join


def compared(texts, shingle_words, percent):
    sets, root = [], list(range(len(texts)))
    for text in texts:
        words = (text or "").lower().split()
        found = {tuple(words[i : i + shingle_words]) for i in range(len(words) - shingle_words + 1)}
        sets.append(found or ({tuple(words)} if words else set()))

    def first(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = first(a), first(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), first(i)) for i, s in enumerate(sets)}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of 3 to 300 words with edited copies."""
    random.seed(5)
    out = [None, "", "", " ", "a", "A", "a b c", "a b", "A  b", "x " * 9000]
    for kind in range(40):
        base = [f"w{random.randint(0, 50 * (1 + kind % 4))}" for _ in range(random.choice([3, 5, 8, 12, 20, 40, 100, 300]))]
        for _ in range(8):
            words = list(base)
            for _ in range(random.randint(0, max(1, len(words) // 25))):
                words[random.randrange(len(words))] = f"e{random.randint(0, 9)}"
            out.append(" ".join(words))
    return out


@pytest.mark.parametrize("shingle_words, percent, block", [(4, 85, None), (1, 60, None), (5, 80, 500)])
def test_groups_equal_a_comparison_of_all(spark, monkeypatch, texts, shingle_words, percent, block):
    if block:
        # Small enough that gatherings are compared in several blocks.
        monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    # "first" and "band" clash with names that the operator uses.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, first string, band int")
    rows = jaccard_join.similar_groups(docs.repartition(5), shingle_words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == compared(texts, shingle_words, percent)
    assert len(rows) == len(texts)


def test_empty_table(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_more_sets_take_more_selective_keys():
    assert [jaccard_join.allocate(256, 384, n, 85)[1] for n in (100, 10**10)] == [1, 2]
    assert jaccard_join.allocate(1, 2, 100, 85) is None


@pytest.mark.parametrize("weight", [1, 2])
def test_sets_within_the_differences_share_a_key(weight):
    random.seed(3)
    for _ in range(400):
        whole = np.array(random.sample(range(1 << 40), random.choice([20, 120])), np.uint64)
        a, b = whole[:-4], np.delete(whole, range(5))
        assert len(np.setxor1d(a, b)) == 9
        spare = random.randint(0, 4)
        plan = 9 // weight + 1 + weight * spare, weight, spare
        assert len(np.intersect1d(*[jaccard_join.segment_keys(x, 3, *plan) for x in (a, b)]))


def test_groups_with_neighbouring_subsets(spark, monkeypatch, texts):
    monkeypatch.setattr(jaccard_join, "COMPARE_COST", 1e9)  # as if there were very many sets
    assert jaccard_join.allocate(256, 384, 100, 85)[1] == 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = jaccard_join.similar_groups(docs, 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == compared(texts, 4, 85)
