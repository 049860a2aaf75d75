"""Packing tokenised documents into fixed-length training sequences.

:func:`token_pieces` tokenises whole texts and cuts only those longer than a
sequence.  :func:`pack` then fills sequences from the pieces' length histogram,
which has at most one row per possible length however large the corpus is:

1. for each length, longest first, an index of single, pair and triple length
   sums finds pieces that fill the gap exactly; a combination is used as many
   times as its lengths are available;
2. what is left goes best-fit into the smallest gap that holds it.

The plan says which ranks of each length go to which sequences and offsets.
Pieces are ranked within their length in blocks, so a length that holds a large
share of all pieces is spread over many tasks.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.batches import TEXT_BYTES, sliced
from pitwall.llm.pair_merges import PairMerges, ragged_take
from pitwall.runtime import run_dir

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
SYMBOLS = r"!-&(-/:;=-@\[-`{-~"
# Words made of these alone are cut by the vocabulary's own split pattern into
# runs of letters, single digits and runs of symbols.  Apostrophes (contractions)
# and "<" (special tokens) are left to the tokenizer.
SIMPLE_WORD = re.compile(f"[{LETTERS}0-9{SYMBOLS}]*")
PRETOKEN = re.compile(f"[{LETTERS}]+|[0-9]|[{SYMBOLS}]+")
LONGEST_WORD = 200
REMEMBERED = 150_000
ROWS_PER_BLOCK = 10_000


class WordTokenizer:
    """Token ids of texts for vocabularies whose tokens end at white space.

    Distinct words are tokenised once per Arrow batch.  The pair merges are
    those of the tokenizer file; words with anything but common letters, digits
    and symbols go through the tokenizer itself.
    """

    def __init__(self, definition: str) -> None:
        import json

        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_padding()
        self.library.no_truncation()
        model = json.loads(definition)["model"]
        vocabulary, end = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = PairMerges(
            [vocabulary[a] for a, _ in pairs],
            [vocabulary[b] for _, b in pairs],
            range(len(pairs)),
            [vocabulary[a + b] for a, b in pairs],
        )
        # Byte-level vocabularies write bytes without a printable form as the
        # characters from 256 on, in byte order.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(printable)]
        letter = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.inner = np.array([vocabulary[letter[b]] for b in range(256)])
        self.last = np.array([vocabulary[letter[b] + end] for b in range(256)])
        self.known: dict[str, bytes] = {}

    def _merge(self, pretokens: list[str]) -> list[bytes]:
        data = [p.encode() for p in pretokens]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        ids, counts = self.merges.apply(symbols, lengths)
        flat, ends = ids.astype("<u4").tobytes(), np.cumsum(counts) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def words(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit token ids of each distinct word."""
        found = [self.known.get(w) for w in words]
        new = [w for w, ids in zip(words, found) if ids is None]
        if not new:
            return found
        simple, other = [], []
        for w in new:
            (simple if len(w) <= LONGEST_WORD and SIMPLE_WORD.fullmatch(w) else other).append(w)
        cut = [PRETOKEN.findall(w.lower()) for w in simple]
        distinct = list(dict.fromkeys(p for parts in cut for p in parts))
        ids = dict(zip(distinct, self._merge(distinct))) if distinct else {}
        done = {w: b"".join([ids[p] for p in parts]) for w, parts in zip(simple, cut)}
        for w in other:
            done[w] = np.array(self.library.encode(w, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.known) < REMEMBERED:
            self.known.update(done)
        return [done[w] if ids is None else ids for w, ids in zip(words, found)]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts in order, and how many each text has."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        distinct = words.flatten().dictionary_encode()
        index = distinct.indices.to_numpy()
        ids = self.words(distinct.dictionary.to_pylist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = ragged_take(np.frombuffer(b"".join(ids), "<u4"), lengths, index)
        starts = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        return flat, np.add.reduceat(lengths[index], starts)


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those above ``capacity``.

    ``tokenizer`` is the content of a tokenizer file.  Returns one row per
    piece: ``<id>, piece int, start bigint, length bigint, ids_crc32 bigint`` and,
    on request, ``ids array<int>``.  A null or empty text is the end token alone.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        # Larger batches repeat more words; token lists take the room for them.
        for batch in sliced(batches, 1, TEXT_BYTES // 4 if with_ids else 4 * TEXT_BYTES):
            flat, lengths = words.ids(batch.column(1))
            ends = np.cumsum(lengths)
            flat = np.insert(flat, ends, end_id).astype("<u4")
            lengths = lengths + 1
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, lengths[row] - start)
            at = np.append(0, np.cumsum(length))
            data = memoryview(flat.tobytes())
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(flat.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return rows.mapInArrow(cut, schema + ", ids array<int>" * with_ids).withColumnRenamed("id", id_column)


class _Available:
    """How many pieces of each length are left, and which exact fillings exist."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts
        lengths = np.flatnonzero(counts)
        # Pair sums that may exist; availability only shrinks, so a sum found
        # impossible once stays so.
        self.pair_sum = np.zeros(len(counts), bool)
        for a in lengths:
            sums = a + lengths
            self.pair_sum[sums[sums < len(counts)]] = True

    def pair(self, total: int) -> tuple[int, ...] | None:
        if total < 2 or not self.pair_sum[total]:
            return None
        small = np.arange(1, total // 2 + 1)
        both = (self.counts[small] > 0) & (self.counts[total - small] > 0)
        if total % 2 == 0 and self.counts[total // 2] < 2:
            both[-1] = False
        if not both.any():
            return None
        a = int(small[both.argmax()])
        return total - a, a

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that add up to ``gap``."""
        if gap == 0:
            return ()
        if self.counts[gap] > 0:
            return (gap,)
        if found := self.pair(gap):
            return found
        first = np.arange(gap - 2, 0, -1)
        for a in first[(self.counts[first] > 0) & self.pair_sum[gap - first]]:
            self.counts[a] -= 1
            found = self.pair(gap - int(a))
            self.counts[a] += 1
            if found:
                return int(a), *found
        return None


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (piece lengths, how many such sequences) for a length histogram."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    available, plan = _Available(counts), []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            filling = available.filling(capacity - longest)
            counts[longest] += 1
            if filling is None:
                break
            lengths = (longest, *filling)
            copies = min(int(counts[x]) // lengths.count(x) for x in set(lengths))
            for x in lengths:
                counts[x] -= copies
            plan.append((lengths, copies))
    # Best fit for the rest, many equal sequences at a time.
    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def leave(lengths: tuple[int, ...], copies: int) -> None:
        if copies:
            gaps[capacity - sum(lengths)].append((lengths, copies))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            fitting = [g for g, held in gaps.items() if g >= length and held]
            if not fitting:
                each = capacity // length
                leave((length,) * each, left // each)
                leave((length,) * (left % each), min(1, left % each))
                break
            lengths, copies = gaps[min(fitting)].pop()
            used = min(copies, left)
            leave(lengths, copies - used)
            leave((*lengths, length), used)
            left -= used
    return plan + [x for held in gaps.values() for x in held]


def pack(pieces: DataFrame, capacity: int = 2048, length_column: str = "length", carried: Sequence[str] = ()) -> DataFrame:
    """Add ``sequence_id bigint`` and ``offset bigint`` to pieces of 1 to ``capacity`` tokens.

    Pieces of a sequence follow each other without gaps from offset 0.  The
    input is read three times, so pass a stored table.  Equal rows are
    interchangeable and get a place each; an empty input gives an empty result.
    All other columns are kept, so none may be called like the two new ones.
    Those in ``carried`` are not looked at to tell rows apart, which saves sorting by
    wide values that follow from the other columns.
    """
    spark = pieces.sparkSession
    histogram = {r[0]: r[1] for r in pieces.groupBy(length_column).count().collect()}
    if histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    slots, next_rank, sequence = [], defaultdict(int), 0
    for lengths, copies in plan_sequences(histogram, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, next_rank[length], sequence, offset))
            next_rank[length] += copies
            offset += length
        sequence += copies
    slots.sort()
    slot_key = np.array([(s[0] << 48) + s[1] for s in slots], np.int64)
    slot_sequence = np.array([s[2] - s[1] for s in slots], np.int64)
    slot_offset = np.array([s[3] for s in slots], np.int64)

    blocks = spark.createDataFrame(
        [(n, -(-c // ROWS_PER_BLOCK)) for n, c in histogram.items()], "_length bigint, _blocks bigint"
    )
    told_by = [c for c in pieces.columns if c not in carried and not pieces.schema[c].dataType.simpleString().startswith("map")]
    row = F.struct(*[F.col(c) for c in told_by])
    # At most one row per possible length, so the broadcast is bounded.
    keyed = pieces.join(F.broadcast(blocks), F.col(length_column) == F.col("_length")).withColumn(
        "_block", F.pmod(F.xxhash64(row), F.col("_blocks"))
    )
    sizes = keyed.groupBy("_length", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_length", "_block").orderBy(row)
    ranked = (
        keyed.withColumn("_rank", F.row_number().over(within) - 1)
        .join(sizes, ["_length", "_block"])
        .select(*pieces.columns, ((F.col("_length") * (1 << 48)) + F.col("_before") + F.col("_rank")).alias("_key"))
    )

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(key: pd.Series) -> pd.DataFrame:
        slot = np.searchsorted(slot_key, key, "right") - 1
        sequence = slot_sequence[slot] + (key.to_numpy() & ((1 << 48) - 1))
        return pd.DataFrame({"sequence_id": sequence, "offset": slot_offset[slot]})

    # Python gets the keys alone; token ids stay in Spark's rows.
    placed = ranked.withColumn("_place", place("_key"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = True, **columns: str
) -> DataFrame:
    """Tokenise, cut and pack documents: a row per piece with its token ids, sequence and offset.

    The ``ids`` of a sequence's pieces, in order of ``offset``, are the sequence.  A plan of
    the sequences with checksums needs no ids (``with_ids=False``), which shuffles far less.
    Tokenising is the costly part, so its result is written once to the session's
    shared folder and read back for packing.
    """
    path = f"{run_dir(docs.sparkSession, 'packing')}/pieces"
    token_pieces(docs, tokenizer, capacity, end_id, with_ids, **columns).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), capacity, carried=["ids"])
