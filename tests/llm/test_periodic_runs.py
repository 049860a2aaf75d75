"""Periodic runs and Lyndon arrays against plain versions."""

from __future__ import annotations

import random

import pytest

from pitwall.llm import periodic_runs


def every_run(words, least_length, least_repeats):
    runs, n = set(), len(words)
    for period in range(1, n // least_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period))
            if end > start and length >= max(least_length, least_repeats * period) and not shorter:
                runs.add((start, length, period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def longest_lyndon_word(symbols):
    words = [symbols[:end] for end in range(1, len(symbols) + 1)]
    return max((w for w in words if all(w < w[k:] for k in range(1, len(w)))), key=len)


def test_lyndon_groups_equal_every_prefix_tried():
    random.seed(1)
    for _ in range(300):
        symbols = random.choices(range(3), k=random.randint(1, 14))
        length, group = periodic_runs.lyndon_groups(symbols)
        words = [tuple(longest_lyndon_word(symbols[i:])) for i in range(len(symbols))]
        assert length.tolist() == [len(w) for w in words]
        assert len(set(zip(words, group.tolist()))) == len(set(words)) == len(set(group.tolist()))


@pytest.mark.parametrize("least_repeats", [3, 4])
def test_runs_equal_every_period_tried(least_repeats):
    random.seed(2)
    for _ in range(1000):
        words = random.choices("abcde"[: random.randint(1, 5)], k=random.randint(0, 60))
        if random.random() < 0.7 and len(words) > 8:
            start, period = random.randrange(len(words)), random.randint(1, 6)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        assert periodic_runs.find_runs(words, 6, least_repeats) == every_run(words, 6, least_repeats)


def test_collapsed_texts(spark):
    texts = [None, "", "a", "no  repeats\there", "say it " * 4 + "once", "x " * 30000, "a b a b a b a b c c c c c c", "a b a b a b a b c c c c c c"]
    # "runs" clashes with a column of the result.
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, runs int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()}
    assert got == {
        0: ([], ""),
        1: ([], ""),
        2: ([], "a"),
        3: ([], "no repeats here"),
        4: ([(0, 8, 2)], "say it once"),
        5: ([(0, 30000, 1)], "x"),
        6: ([(0, 8, 2), (8, 6, 1)], "a b c"),
        7: ([(0, 8, 2), (8, 6, 1)], "a b c"),
    }
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.find_runs(["a"] * 9, 6, 2)
