"""Token counts of whole texts under a SentencePiece BPE model.

A text is cut where no piece of the vocabulary can reach across: before a run
of spaces and around line breaks.  The distinct pre-tokens of an Arrow batch
are held as ragged numpy arrays and merged rank by rank together
(:mod:`pitwall.llm.pair_merges`); a text's count is the sum of the symbols that
survive in its pre-tokens.  Characters outside the vocabulary count one token
per UTF-8 byte, as the model's byte fallback gives them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitwall.llm.batches import sliced
from pitwall.llm.pair_merges import PairMerges

SPACE = "▁"
PRETOKEN = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
# Pre-tokens above this many characters (unbroken runs such as encoded data) are
# left to the library: they would need one merging step per symbol.
LONGEST_PRETOKEN = 200
REMEMBERED = 150_000


class PieceCounter:
    """Counts tokens of texts as the model would; one instance per task."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.library
        normal = [
            i
            for i in range(sp.vocab_size())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))
        ]
        pieces = {sp.id_to_piece(i): sp.get_score(i) for i in normal}
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p) for p in pieces):
            raise ValueError("pieces of this vocabulary reach across words")
        if sp.normalize("  a\tﬁ ") != f"{SPACE * 3}a\tﬁ{SPACE}":
            raise ValueError("only models without text normalisation are supported")
        names = {p: i + 1 for i, p in enumerate(dict.fromkeys([*pieces, *"".join(pieces)]))}
        levels = {s: r for r, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        pairs = [
            (names[p[:k]], names[p[k:]], levels[score], names[p])
            for p, score in pieces.items()
            for k in range(1, len(p))
            if p[:k] in names and p[k:] in names
        ]
        self.merges = PairMerges(*zip(*pairs))
        self.symbol = np.zeros(0x110000, np.int64)
        self.plain = np.ones(len(names) + 1, np.int64)
        for p, i in names.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
                self.plain[i] = 1 if p in pieces else len(p.encode())
        self.known: dict[str, int] = {}

    def pretoken_counts(self, pretokens: list[str]) -> np.ndarray:
        """Surviving symbols of each distinct pre-token."""
        found = [self.known.get(p, -1) for p in pretokens]
        new = [p for p, n in zip(pretokens, found) if n < 0]
        if new:
            counts = dict(zip(new, self._merge(new)))
            found = [counts[p] if n < 0 else n for p, n in zip(pretokens, found)]
            if len(self.known) < REMEMBERED:
                self.known.update(counts)
        return np.array(found, np.int64)

    def _merge(self, pretokens: list[str]) -> list[int]:
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        long = np.flatnonzero(lengths > LONGEST_PRETOKEN)
        texts = list(pretokens)
        for i in long:
            texts[i] = ""
        lengths[long] = 0
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbol[points]
        # A character without a symbol never merges and falls back to its bytes.
        extra = np.where(symbols == 0, (points > 0x7F) * 1 + (points > 0x7FF) + (points > 0xFFFF), 0)
        extra = extra + (self.plain[symbols] - 1)
        ends = np.append(0, np.cumsum(extra))
        at = np.append(0, np.cumsum(lengths))
        counts = self.merges.apply(symbols, lengths)[1] + ends[at[1:]] - ends[at[:-1]]
        for i in long:
            counts[i] = self._long(pretokens[i])
        return counts.tolist()

    def _long(self, pretoken: str) -> int:
        # The library puts one space before every text.  A line break in front
        # keeps that space apart: one token for it and one for the break.
        return len(self.library.encode("\n" + pretoken.replace(SPACE, " "))) - 2

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; an empty text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # Runs of spaces and literal space marks are rare; their texts are cut by a
        # regular expression, all others by a plain split at single spaces.
        odd = pc.or_(pc.match_substring_regex(texts, f"^ |  |{SPACE}"), pc.equal(texts, ""))
        odd = odd.to_numpy(zero_copy_only=False)
        counts = np.zeros(len(texts), np.int64)
        rows = np.flatnonzero(~odd)
        if len(rows):
            broken = pc.replace_substring(texts.take(pa.array(rows)), "\n", " \n")
            words = pc.split_pattern(broken, " ")
            distinct = words.flatten().dictionary_encode()
            names = distinct.dictionary.to_pylist()
            # A word after a break carries the break instead of a space.
            each = self.pretoken_counts([w[1:] if w[:1] == "\n" else SPACE + w for w in names])
            each = each + np.fromiter((w[:1] == "\n" for w in names), np.int64, len(names))
            starts = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
            counts[rows] = np.add.reduceat(each[distinct.indices.to_numpy()], starts)
        for i in np.flatnonzero(odd).tolist():
            if text := texts[i].as_py():
                counts[i] = self.pretoken_counts(PRETOKEN.findall(SPACE + text.replace(" ", SPACE))).sum()
        return counts


def count_tokens(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``<id>, n_bytes long, n_tokens long``.

    ``model`` is the content of a SentencePiece BPE model file (its size is
    that of a vocabulary, so it travels with the task).  A null text counts as
    empty: no bytes and no tokens.  Repeated rows and ids give one row each;
    columns other than the two named ones are ignored.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in sliced(batches, 1):
            texts = batch.column(1)
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            tokens = pa.array(counter.count(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, tokens], ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(counted, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return out.withColumnRenamed("id", id_column)
