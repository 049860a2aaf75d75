"""Aligned tokens against the tokenizer libraries and a plain version."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitwall.llm import token_alignment
from pitwall.llm.token_alignment import PAIR

TEXTS = [
    None, "", "a", " a  b ", "The the, THE.. it's ÉTÉ ß don't!!", "\n", "x \n y\n\nz", "日本語 テスト 🎉", "q" * 900, " " * 40,
    "<|endoftext|> x <s>", "▁a ▁▁b", "tab\tcr\r\n 12.5", "a b　c", "ﬁ é \0", "0" * 25 + " 12345", "a" * 27 + " ====---", "the the the", "a",
]


def file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@pytest.fixture(scope="module")
def expected():
    import sentencepiece
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_str(file("byte_bpe_50k.json").decode()), sentencepiece.SentencePieceProcessor(model_proto=file("piece_bpe_32k.model"))
    a_side.encode_special_tokens = True
    spelled = {i: t for t, i in token_alignment.byte_level_tokens(file("byte_bpe_50k.json").decode()).items()}

    def align(text):
        a, b = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
        pieces = [b_side.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:-1], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(b_bytes) != b" " + text.encode():
            return (0, 0, 0, 0, ""), Counter()
        ends = [[sum(map(len, side[: k + 1])) for k in range(len(side))] for side in ([spelled[i] for i in a], b_bytes)]
        groups, links, before = [], Counter(), 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            own = [[i for i, e in zip(ids, of) if before < e <= end] for ids, of in zip((a, b), ends)]
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            links.update(x * PAIR + y for x in own[0] for y in own[1])
            before = end
        return (len(a), len(b), len(groups), links.total(), ";".join(groups)), links

    return align


def test_alignment_and_corpus_counts(spark, expected, scratch):
    random.seed(2)
    texts = TEXTS + ["".join(random.choices("ab  .\n1é日🎉\t'sTh", k=random.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, chunk int")
    files = file("byte_bpe_50k.json").decode(), file("piece_bpe_32k.model")
    token_alignment.align_tokens(docs.repartition(3), *files).write.parquet(f"{scratch}/aligned")
    aligned = spark.read.parquet(f"{scratch}/aligned")
    want = [expected(t or "") for t in texts]
    for r in aligned.collect():
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == want[r.doc_id][0]
        assert dict(zip(r.pairs, r.times)) == want[r.doc_id][1]

    held = Counter(pair for _, links in want for pair in links)
    most = {}
    for pair, n in held.items():
        most[pair // PAIR] = max(n, most.get(pair // PAIR, 0))
    counted = token_alignment.with_link_counts(aligned.withColumn("digest", F.sha2("groups", 256))).collect()
    assert len(counted) == len(texts)
    for r in counted:
        numbers, links = want[r.doc_id]
        assert r.digest == hashlib.sha256(numbers[4].encode()).hexdigest()
        assert r.count_sum == sum(n * held[pair] for pair, n in links.items())
        assert r.n_best == sum(n for pair, n in links.items() if held[pair] == most[pair // PAIR])


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    token_alignment.align_tokens(docs, file("byte_bpe_50k.json").decode(), file("piece_bpe_32k.model")).write.parquet(f"{scratch}/none")
    assert token_alignment.with_link_counts(spark.read.parquet(f"{scratch}/none")).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        token_alignment.byte_level_tokens(file("word_bpe_49k.json").decode())


def test_a_known_word_is_not_tokenised_again():
    aligner = token_alignment.Aligner(file("byte_bpe_50k.json").decode(), file("piece_bpe_32k.model"))
    once = aligner.align(["one two, three"])
    aligner.byte_bpe = None
    again = aligner.align(["three one two,", "one two, three"])
    assert again[0] == [0, 1] and again[2][1] == once[2][0]
