"""Which tokens of two vocabularies stand for the same stretch of text.

Texts are tokenised under a byte-level BPE vocabulary (A) and a SentencePiece model (B).
No token of either reaches from the end of a word into the white space after it, so a text's
tokens are those of its words, each with the white space before it, one after the other.
A word's tokens and their alignment are worked out once and remembered.

Corpus-wide counts of linked ids need a second pass.  Texts stay in chunks of a few MB
for it: ids are counted per chunk first, and a chunk gets back only the counts of its own
ids, so a pair that occurs in every document travels once per chunk.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import TEXT_BYTES, sliced
from pitwall.llm.pair_merges import ragged_take
from pitwall.runtime import run_dir

SPACE = "▁"
# How byte-level vocabularies of this family cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as that pattern has it.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space that starts with a space or a line feed, and what follows up to the next such place.
WORD = f"[ \n][{BLANK}]*[^{BLANK}]*(?:(?![ \n])[{BLANK}]+[^{BLANK}]*)*"
REMEMBERED = 200_000
# A pair of ids is stored as the A id times this, plus the B id; no vocabulary is larger.
PAIR = 1 << 20
# Texts aligned at a time take about a hundred times their bytes.
SLICE_BYTES = 1 << 20


def byte_level_tokens(definition: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE tokenizer file with its tokens as bytes, in order of merging."""
    parts = json.loads(definition)
    model, split = parts["model"], parts.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or not split.get("use_regex", True) or parts.get("normalizer"):
        raise ValueError("only byte-level vocabularies with the usual split pattern are supported")
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    order = [model["vocab"]["".join(m)] for m in merges]
    if order != sorted(order):
        raise ValueError("token ids must be in order of merging")
    # Bytes without a printable form are written as the characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in parts.get("added_tokens", []) if t.get("special")}
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


class Vocabulary:
    """The bytes of one side's tokens, by id."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)


class Aligner:
    """Tokenises texts both ways and aligns their tokens; one instance per task."""

    def __init__(self, byte_bpe: str, piece_bpe: bytes) -> None:
        import sentencepiece
        import tiktoken

        tokens = byte_level_tokens(byte_bpe)
        self.byte_bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.piece_bpe = sp = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe)
        spelled = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            spelled[i] = token
        self.a = Vocabulary(spelled)
        pieces = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
        if max(len(spelled), sp.vocab_size()) > PAIR:
            raise ValueError(f"vocabularies of more than {PAIR} tokens are not supported")
        self.b = Vocabulary([bytes([int(p[3:-1], 16)]) if sp.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])
        # With pieces that do reach over the end of a word, a text counts as one word.
        joined = any(re.search(f"[^{SPACE}{BLANK}][{SPACE}\n]", p) for p in pieces)
        self.words = re.compile(".+" if joined else WORD, re.DOTALL).findall
        # The model puts a space before what it gets: before the text's own start, or before a full stop.
        self.lead, self.skipped = ("", 1) if joined else (".", 0)
        self.lead_tokens = len(sp.encode(self.lead))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.notation: list[str] = []
        # Per word: tokens of both sides, groups and links; then its links with how often each occurs.
        self.counts, self.pairs, self.times = (array("q") for _ in range(3))

    def learn(self, words: list[str]) -> None:
        """Tokenise and align new words; one that either side doesn't spell right gets -1."""
        whole = [w.encode("utf-8", "surrogatepass") for w in words]
        a = [self.byte_bpe.encode_ordinary(w) for w in words]
        b = self.piece_bpe.encode([self.lead + w[self.skipped :] for w in words], num_threads=1)
        b = [ids[self.lead_tokens :] for ids in b]
        right = [x and y for x, y in zip(self.spelled(whole, a, self.a), self.spelled(whole, b, self.b))]
        self.known.update((w, -1) for w, ok in zip(words, right) if not ok)
        words, a, b = (list(compress(x, right)) for x in (words, a, b))
        if not words:
            return
        lengths = [np.array([len(x) for x in side]) for side in (a, b)]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        # A group ends where tokens of both sides do; the last one of a word ends with it.
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        at = np.searchsorted(ends_b, ends_a)
        last = np.flatnonzero(ends_b[at] == ends_a)
        (first_a, size_a), (first_b, size_b) = ((np.append(0, x[:-1] + 1), np.diff(x, prepend=-1)) for x in (last, at[last]))
        groups = np.diff(np.searchsorted(last, np.append(0, np.cumsum(lengths[0]))))
        notes = [f"{x}|{y}" for x, y in zip(a[first_a].tolist(), b[first_b].tolist())]
        links, repeated = size_a * size_b, {}
        listed_a, listed_b = a.tolist(), b.tolist()
        several = np.flatnonzero(links > 1)
        spans = (x[several].tolist() for x in (first_a, first_a + size_a, first_b, first_b + size_b))
        for g, p, q, r, s in zip(several.tolist(), *spans):
            own_a, own_b = listed_a[p:q], listed_b[r:s]
            notes[g] = f"{','.join(map(str, own_a))}|{','.join(map(str, own_b))}"
            if len(own_a) * len(own_b) >= 100:
                # Long groups mostly repeat a few tokens, whose links are counted together.
                repeated[g] = [np.unique(x, return_counts=True) for x in (own_a, own_b)]
                links[g] = len(repeated[g][0][0]) * len(repeated[g][1][0])
        start = np.cumsum(links) - links
        group = np.repeat(np.arange(len(links)), links)
        place_a, place_b = np.divmod(np.arange(len(group)) - start[group], size_b[group])
        pairs = a[first_a[group] + place_a] * PAIR + b[first_b[group] + place_b]
        times = np.ones(len(pairs), np.int64)
        for g, ((own_a, n), (own_b, m)) in repeated.items():
            own = slice(start[g], start[g] + links[g])
            pairs[own], times[own] = np.add.outer(own_a * PAIR, own_b).ravel(), np.outer(n, m).ravel()
        self.known.update(zip(words, range(len(self.notation), len(self.notation) + len(words))))
        end = np.cumsum(groups)
        self.notation.extend([";".join(notes[p:q]) for p, q in zip((end - groups).tolist(), end.tolist())])
        counts = np.stack([*lengths, groups, np.add.reduceat(links, end - groups)], 1)
        for kept, new in ((self.counts, counts), (self.pairs, pairs), (self.times, times)):
            kept.frombytes(new.astype(np.int64).tobytes())

    def spelled(self, whole: list[bytes], ids: list[list[int]], side: Vocabulary) -> list[bool]:
        """Whether the tokens of each word, put together, are the word."""
        flat = np.fromiter(chain.from_iterable(ids), np.int64)
        spelled = ragged_take(side.bytes, side.sizes, flat).tobytes()
        ends = np.append(0, np.cumsum(side.sizes[flat]))[np.cumsum([0, *map(len, ids)])].tolist()
        return [spelled[p:q] == word for p, q, word in zip(ends, ends[1:], whole)]

    def align(self, texts: list[str]) -> tuple[list[int], list[np.ndarray], list[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Align the texts that both sides spell right.

        Returns their indices; tokens of both sides, groups and links of each; the groups in
        writing; and the distinct links: text (counted among those returned), pair, times.
        """
        rows = [i for i, t in enumerate(texts) if t]
        if len(self.known) > REMEMBERED:
            self._forget()
        words = [self.words(" " + texts[i]) for i in rows]
        flat = list(chain.from_iterable(words))
        self.learn([w for w in dict.fromkeys(flat) if w not in self.known])
        numbers = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        sizes = np.array([len(w) for w in words], np.int64)
        if (numbers < 0).any():
            right = np.minimum.reduceat(numbers, np.cumsum(sizes) - sizes) >= 0
            numbers = numbers[np.repeat(right, sizes)]
            rows, sizes = [i for i, ok in zip(rows, right) if ok], sizes[right]
        none = np.empty(0, np.int64)
        if not rows:
            return [], [none] * 4, [], (none, none, none)
        first = np.append(0, np.cumsum(sizes))
        counts, pairs, times = (np.array(x, np.int64) for x in (self.counts, self.pairs, self.times))
        counts = counts.reshape(-1, 4)
        links = counts[:, 3]
        pairs, times = ragged_take(pairs, links, numbers), ragged_take(times, links, numbers)
        text = np.repeat(np.repeat(np.arange(len(rows)), sizes), links[numbers])
        both = text * PAIR**2 + pairs
        order = np.argsort(both)
        both = both[order]
        new = np.flatnonzero(np.append(True, np.diff(both) != 0))
        text, pairs, times = both[new] // PAIR**2, both[new] % PAIR**2, np.add.reduceat(times[order], new)
        totals = [np.add.reduceat(c[numbers], first[:-1]) for c in counts.T[:3]]
        totals.append(np.bincount(text, times, len(rows)).astype(np.int64))
        written = list(map(self.notation.__getitem__, numbers.tolist()))
        notes = [";".join(written[p:q]) for p, q in zip(first.tolist(), first[1:].tolist())]
        return rows, totals, notes, (text, pairs, times)


def align_tokens(
    docs: DataFrame, byte_bpe: str, piece_bpe: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Align the tokens of every text under two vocabularies, given as their files' contents.

    A is ``byte_bpe`` applied to a space and the text, B is ``piece_bpe``, which adds the
    space itself.  Byte offsets where tokens of both end cut them into groups; every A token
    is linked with every B token of its group.  Returns ``<id>, n_a, n_b, n_groups, n_links``,
    ``groups`` (such as ``a1,a2|b1;a3|b2,b3``), ``pairs`` and ``times`` (the distinct links and
    how often each occurs) and ``chunk``, which :func:`with_link_counts` needs.  Null and
    empty texts, and those that either vocabulary alters, have zeros and nothing else.
    Repeated rows give a row each; other columns are ignored.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_bpe, piece_bpe)
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for batch in sliced(batches, 1, SLICE_BYTES):
            at, found, notes, (text, pairs, times) = aligner.align(batch.column(1).to_pylist())
            columns = np.zeros((4, len(batch)), np.int64)
            columns[:, at] = found
            written = np.full(len(batch), "", object)
            written[at] = notes
            ends = pa.array(np.searchsorted(np.array(at, np.int64)[text], np.arange(len(batch) + 1)), pa.int32())
            links = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (pairs, times)]
            numbered = pa.array(np.full(len(batch), chunk))
            columns = [batch.column(0), *map(pa.array, columns), pa.array(written, pa.string()), *links, numbered]
            yield pa.RecordBatch.from_arrays(columns, ["id", *counts, "groups", "pairs", "times", "chunk"])
            held += 1
            chunk += held % (TEXT_BYTES // SLICE_BYTES) == 0

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{c} bigint' for c in counts)}, groups string, pairs array<bigint>, times array<bigint>, chunk bigint"
    return rows.mapInArrow(aligned, schema).withColumnRenamed("id", id_column)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Compare every text's links with the whole corpus.

    ``aligned`` is a stored table with ``pairs``, ``times`` and ``chunk`` of
    :func:`align_tokens`, which give way to ``n_best`` and ``count_sum``.  A pair of ids counts
    as many documents as have it linked; ``count_sum`` adds this up over a text's links,
    and ``n_best`` is how many of them have the highest count of their A id, ties included.
    """
    spark, folder = aligned.sparkSession, run_dir(aligned.sparkSession, "token_alignment")
    own = aligned.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(F.count("*").alias("n"))
    own.write.parquet(f"{folder}/chunks")
    own = spark.read.parquet(f"{folder}/chunks")
    counts = own.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.expr(f"pair div {PAIR}"))
    highest = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    known = own.select("chunk", "pair").join(counts, "pair")
    kept = [f for f in aligned.schema if f.name not in ("pairs", "times", "chunk")]

    def counted(texts: pa.Table, known: pa.Table) -> pa.Table:
        pair, n, best = (known.column(c).to_numpy() for c in ("pair", "n", "best"))
        order = np.argsort(pair)
        pairs, times = (texts.column(c).combine_chunks() for c in ("pairs", "times"))
        at = order[np.searchsorted(pair, pairs.flatten().to_numpy(), sorter=order)]
        times = times.flatten().to_numpy()
        ends = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))
        sums = [np.append(0, np.cumsum(times * x[at]))[ends] for x in (best, n)]
        added = [pa.array(np.diff(s).astype(np.int64)) for s in sums]
        return pa.table([*[texts.column(f.name) for f in kept], *added], names=[*[f.name for f in kept], "n_best", "count_sum"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "n_best bigint, count_sum bigint"])
    return aligned.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(counted, schema)
