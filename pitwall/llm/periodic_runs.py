"""Periodic runs: stretches of a text whose words repeat with a fixed period.

Every run repeats a Lyndon word under the usual order of words or under the reversed
one.  Both Lyndon arrays come from the first phase of Baier's suffix sorter: it keeps
the suffixes in groups with a common prefix and, from the highest group down, appends
each group's prefix to that of the next lower suffix to the left.  What a suffix ends
with is its longest Lyndon prefix, and suffixes that share one share a group.  Roots
that follow each other are then extended both ways by longest common extensions.

Most stretches of a text can't hold a long run, since too many of their words are new;
these are left out beforehand.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.batches import sliced

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
RUNS_ARROW = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def lyndon_groups(symbols: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Longest Lyndon word at every position: its length, and a number that only equal words share."""
    places: dict[int, list[int]] = {}
    # Positions count from 1; 0 is a lower neighbour that every suffix has.
    for i, symbol in enumerate(symbols, 1):
        places.setdefault(symbol, []).append(i)
    members = [[0], *(places[symbol] for symbol in sorted(places))]
    length = [0] + [1] * len(places)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = [0] * (len(symbols) + 1)
    for number, held in enumerate(members):
        for i in held:
            group[i] = number
    # Points left over finished positions; an unfinished one points to itself.
    left = list(range(len(symbols) + 1))
    highest = len(members) - 1
    while highest:
        own = [i for i in members[highest] if group[i] == highest]
        for i in own:
            left[i] = i - 1
        times: dict[int, int] = {}
        for i in own:
            j = left[i]
            while left[j] != j:
                left[j] = j = left[left[j]]
            left[i] = j
            times[j] = times.get(j, 0) + 1
        times.pop(0, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for j, n in times.items():
            moved.setdefault((n, group[j]), []).append(j)
        for n, old in sorted(moved, reverse=True):
            new = len(members)
            members.append(moved[n, old])
            length.append(length[old] + n * length[highest])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for j in members[new]:
                group[j] = new
        highest = below[highest]
    groups = np.array(group[1:], np.int64)
    return np.array(length, np.int64)[groups], groups


def common_extension(symbols: np.ndarray, a: int, b: int, step: int = 1) -> int:
    """How many symbols agree from ``a`` and ``b > a`` on, going right (1) or left (-1)."""
    most = len(symbols) - b if step > 0 else a + 1
    done, size = 0, 16
    while done < most:
        size = min(2 * size, most - done)
        x, y = ((p + done * step + np.arange(size) * step) for p in (a, b))
        differ = np.flatnonzero(symbols[x] != symbols[y])
        if len(differ):
            return done + int(differ[0])
        done += size
    return done


def _stretches(symbols: np.ndarray, least_length: int, least_repeats: int) -> list[tuple[int, int]]:
    """Disjoint stretches that together hold every run whole.

    After its first period, each word of a run with period q last came at most q words
    before.  So a run shows as at least ``least_repeats - 1`` periods of such words.
    """
    n, order = len(symbols), np.argsort(symbols, kind="stable")
    since = np.full(n, n + 1)
    again = symbols[order[1:]] == symbols[order[:-1]]
    since[order[1:][again]] = np.diff(order)[again]
    found, period = [], 1
    while least_repeats * (period // 2 + 1) <= n:
        shortest = period // 2 + 1
        ends = np.flatnonzero(np.diff(np.concatenate([[0], since <= period, [0]])))
        # Periods in (period / 2, period]; the shortest of them needs the fewest words.
        needed = max(least_length - period, (least_repeats - 1) * shortest)
        for a, b in ends.reshape(-1, 2)[np.diff(ends)[::2] >= needed].tolist():
            found.append((max(0, a - period), b))
        period *= 2
    merged: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def find_runs(words: Sequence[Hashable], least_length: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    """All runs of a text as (start, length, smallest period), by start and period.

    A run is a stretch that no neighbour extends with the same period, of at least
    ``least_length`` words and ``least_repeats`` (3 or more) periods.
    """
    if least_repeats < 3:
        raise ValueError("runs of fewer than 3 periods are not supported")
    names: dict[Hashable, int] = {}
    symbols = np.array([names.setdefault(w, len(names)) for w in words], np.int64)
    runs = set()
    for first, last in _stretches(symbols, least_length, least_repeats):
        part = symbols[first:last]
        for ordered in (part, -part):
            length, group = lyndon_groups(ordered.tolist())
            at = np.arange(len(part))
            after, before = at + length, at - length
            # The first of equal roots in a row stands for all of them.
            follows = group[np.minimum(after, len(part) - 1)] == group
            starts = (before < 0) | (group[np.maximum(before, 0)] != group)
            for i in np.flatnonzero(follows & starts & (after < len(part))).tolist():
                period = int(length[i])
                back = common_extension(part, i - 1, i - 1 + period, -1) if i else 0
                size = back + period + common_extension(part, i, i + period)
                if size >= max(least_length, least_repeats * period):
                    runs.add((first + i - back, size, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse_runs(
    docs: DataFrame,
    least_length: int = 6,
    least_repeats: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Runs of every text, and the text with each run cut down to its first period.

    Words are separated by ASCII white space.  Returns ``<id>``, ``runs`` (structs of
    start, length and period in words, by start and period) and ``collapsed`` (the words
    that stay, joined by single spaces).  A null text is taken as empty: no runs and an
    empty string.  Repeated rows give a row each; other columns are ignored.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1):
            found, texts = [], []
            for text in batch.column(1).cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                runs = find_runs(words, least_length, least_repeats)
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(b" ".join(words))
            texts = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, RUNS_ARROW), texts], ["id", "runs", "collapsed"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(collapsed, f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_column)
