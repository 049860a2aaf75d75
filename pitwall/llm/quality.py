"""Document quality by positive-unlabelled learning.

Trusted good documents and unlabelled web text are enough: the unlabelled part is a
mixture of good and bad documents, and the share of good ones (the class prior) is
estimated.  The classifier minimises the non-negative unbiased risk: the loss on bad
documents is the unlabelled loss less the good documents' part of it, and where that
estimate turns negative, the step is taken back instead of fitted further.

The features are shares and ratios over the whole text, so they mean the same for
any language and length.  Fitting needs a bounded sample only; scoring is one pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 18
HIDDEN = 12
STEPS = 1500
BATCH = 512
RATE = 0.01
# Rows of each kind that a classifier is fitted on, drawn by a hash of the id.
SAMPLE_ROWS = 8_000
# Byte classes: A-Z, other letters, digits, sentence marks, other ASCII marks, line ends.
CLASSES = np.full(256, 1, np.int64)
for _class, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b".,;:'\"-()?", b"!#$%&*+/<=>@[\\]^_`{|}~", b"\n", b" \t\r\x0b\x0c")):
    CLASSES[list(_bytes)] = _class
MARKS = re.compile(rb"[!#$%&*+/<=>@[\\\]^`{|}~]{2,}")
LONELY_MARK = re.compile(rb"(?<=\s)[^\w\s\x80-\xff](?=\s)")
SENTENCE_END = re.compile(rb"[.!?](?=\s)")


def features(text: str | None) -> np.ndarray:
    """Numbers that describe the writing of a whole text; defined for empty texts too."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    n = len(raw) + 1
    shares = np.bincount(CLASSES[np.frombuffer(raw, np.uint8)], minlength=7) / n
    words = raw.split()
    m = len(words) + 1
    sizes = np.fromiter(map(len, words), np.int64, m - 1)
    repeated = sum(map(bytes.__eq__, words, words[1:])) / m
    lines = [x for x in raw.split(b"\n") if x]
    # Distinct words fall with length in any writing; the logarithms even that out.
    variety = np.log1p(len(set(words))) / np.log1p(len(words)) if words else 1.0
    same_lines = 1 - len(set(lines)) / len(lines) if lines else 0.0
    marked = len(MARKS.findall(raw)) / m
    lonely = len(LONELY_MARK.findall(raw)) / m
    ended = len(SENTENCE_END.findall(raw)) / m
    length = [np.log1p(len(raw)) / 10, np.log1p(len(words)) / 10, len(raw) / m / 10, float(not words)]
    return np.array([*shares, *length, variety, repeated, same_lines, (sizes <= 2).sum() / m, marked, lonely, ended])


@dataclass
class Classifier:
    """A small network over standardised features; plain arrays, so it travels with tasks."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def logits(self, rows: np.ndarray) -> np.ndarray:
        hidden = np.tanh(np.clip((rows - self.mean) / self.spread, -8, 8) @ self.weights[0] + self.weights[1])
        return hidden @ self.weights[2] + self.weights[3][0]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows), -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0) -> Classifier:
    """Fit on feature rows of good and unlabelled documents, given the share of good ones."""
    draw = np.random.default_rng(seed)
    spread = np.maximum(unlabelled.std(axis=0), 1e-3)
    model = Classifier(unlabelled.mean(axis=0), spread, [draw.normal(0, 0.3, (good.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.3, HIDDEN), np.zeros(1)])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]

    def slopes(rows: np.ndarray, by: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, given those of the logits."""
        inputs = np.clip((rows - model.mean) / model.spread, -8, 8)
        hidden = np.tanh(inputs @ model.weights[0] + model.weights[1])
        back = by[:, None] * model.weights[2] * (1 - hidden**2)
        return [inputs.T @ back, back.sum(axis=0), hidden.T @ by, np.array([by.sum()])]

    for step in range(1, STEPS + 1):
        p = good[draw.integers(len(good), size=BATCH)]
        u = unlabelled[draw.integers(len(unlabelled), size=BATCH)]
        sp, su = model.scores(p), model.scores(u)
        # Logistic loss: -log(s) for good documents, -log(1 - s) for bad ones.
        bad_risk = -np.log(1 - su + 1e-12).mean() + prior * np.log(1 - sp + 1e-12).mean()
        bad = [a - b for a, b in zip(slopes(u, su / BATCH), slopes(p, prior * sp / BATCH))]
        if bad_risk >= 0:
            total = [a + b for a, b in zip(slopes(p, prior * (sp - 1) / BATCH), bad)]
        else:
            total = [-b for b in bad]
        for i, g in enumerate(total):
            g = g + 1e-4 * model.weights[i]
            first, second = moments[i] = (0.9 * moments[i][0] + 0.1 * g, 0.999 * moments[i][1] + 0.001 * g * g)
            rate = RATE * min(1.0, 2 * (1 - step / STEPS))
            model.weights[i] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def _drawn(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` ids, those with the smallest hash."""
    return ids.toDF("id").distinct().orderBy(F.xxhash64("id"), "id").limit(rows)


def learn(
    docs: DataFrame,
    good: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    sample_rows: int = SAMPLE_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Classifier:
    """Fit a classifier on the documents whose ids are in ``good`` and ``unlabelled``.

    At most ``sample_rows`` of either are used, which also bounds the broadcast that
    picks them.  Without any good or unlabelled document there is nothing to learn
    from, and every text gets the prior as its score.
    """
    drawn = _drawn(good, sample_rows).withColumn("good", F.lit(True))
    drawn = drawn.unionByName(_drawn(unlabelled, sample_rows).withColumn("good", F.lit(False)))
    chosen = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).join(F.broadcast(drawn), "id")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("good"), batch.column("id").cast(pa.string()), pa.array(found, pa.binary())], ["good", "id", "found"])

    rows = sorted(chosen.mapInArrow(described, "good boolean, id string, found binary").collect())
    p, u = ([np.frombuffer(r.found) for r in rows if r.good == kind] for kind in (True, False))
    if p and u:
        return fit(np.array(p), np.array(u), prior)
    even = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    return Classifier(np.zeros(FEATURES), np.ones(FEATURES), [np.zeros((FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([even])])


def with_score(docs: DataFrame, model: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, score double``: how likely each whole text is good, from 0 to 1.

    Null texts are scored as empty ones; repeated rows give a row each.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([features(t.as_py()) for t in batch.column(1)]).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(found))], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, model: Classifier, least: float, text_column: str = "text") -> DataFrame:
    """Documents whose score is at least ``least``, with all their columns."""
    at = docs.columns.index(text_column)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([features(t.as_py()) for t in batch.column(at)]).reshape(-1, FEATURES)
            yield batch.filter(pa.array(model.scores(found) >= least))

    return docs.mapInArrow(kept, docs.schema)
