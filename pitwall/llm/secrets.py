"""Finding credentials in documents, with a random forest against false positives.

Every long run of key characters is a candidate.  So are every value assigned to a
name like ``password`` or ``token`` and every password inside an address, whatever their
length and characters.  Long words, paths, checksums, order numbers and placeholders are
found as well, so a random forest judges each candidate by its length and characters, how
often its character transitions occur in ordinary words, how much of it the dictionary
covers, where the document comes from and which words stand next to it.

The dictionary and the transitions are counted over whole corpora by
:func:`word_statistics`.  The forest learns from labelled findings.  Reviewed ones serve
best; :func:`made_up_findings` makes a first set out of a corpus' own sentences.
"""

from __future__ import annotations

import base64
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import sliced
from pitwall.runtime import ensure_checkpoint_dir

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# A value in quotes, or up to white space without the punctuation that ends it.
ASSIGNED = re.compile(
    r"(?:passw(?:or)?d|passphrase|pwd|secret|token|credential|bearer|authorization|(?:api|access|private|auth)[_-]?key)[\w-]{0,40}[\"']?"
    r"[ \t]{0,9}(?::=|=>|=|:)[ \t]{0,9}(?:(?:bearer|basic)[ \t]+)?"
    r"(?:\"([^\"\n]+)\"|'([^'\n]+)'|([^\s\"']+?)(?=[)\]}>.,;]{0,3}(?:[\s\"']|$)))",
    re.IGNORECASE,
)
# The password of an address such as ``scheme://user:password@host``.
ADDRESS = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")
WORD = re.compile(r"[^\W\d_]+")
# What is read on either side of a candidate for its neighbouring words.
REACH = 60
MASK = "[secret]"
TREES, DEPTH, LEAF = 40, 8, 4
# Documents whose sentences surround made-up findings.
EXAMPLE_DOCUMENTS = 3_000
LEAST_SECRET = 0.5
# A word or letter pair is ordinary if it makes up this share of all and occurs more than
# twice.  So there are at most 100,000 of either, however large the corpus.
ORDINARY_SHARE = 1e-5

DIGITS, HEX, UPPER = "0123456789", "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALNUM = UPPER + UPPER.lower() + DIGITS
# Well-known forms of keys: prefix, characters and lengths of the random part.
KEY_FORMS = [
    ("ghp_", ALNUM, (36,)),
    ("AKIA", UPPER + "234567", (16,)),
    ("sk_live_", ALNUM, (24,)),
    ("xoxb-", ALNUM, (24, 48)),
    ("", ALNUM, (20, 24, 32, 40)),
    ("", ALNUM + "+/_-", (32, 40, 60)),
]

# Logarithm of the share of a letter pair that isn't ordinary.
RARE = -12.0

Finding = tuple[str, str, str, str]  # value, text before, text after, path


@dataclass
class Detector:
    """Word statistics and trees; plain data, so it travels with tasks."""

    transitions: dict[str, float]
    dictionary: set[str]
    words: dict[str, float]
    trees: list[np.ndarray]

    def features(self, finding: Finding) -> list[float]:
        value, before, after, path = finding
        # Counts of characters and pairs, so that memory doesn't grow with a long value.
        n, counts, pairs = len(value), Counter(value), Counter(zip(value, value[1:]))
        kinds = {c: "d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in counts}
        share = {k: sum(m for c, m in counts.items() if kinds[c] == k) / n for k in "dus"}
        known = sum(m * self.transitions.get((a + b).lower(), RARE) for (a, b), m in pairs.items())
        words = (m.group() for m in WORD.finditer(value.lower()))
        covered = sum(len(w) for w in words if len(w) > 3 and (w in self.dictionary or any(w[i : i + 4] in self.dictionary for i in range(len(w) - 3))))
        weights = [self.words.get(w.lower(), 0.0) for w in WORD.findall(before)[-3:]]
        return [
            float(n),
            -sum(c / n * np.log2(c / n) for c in counts.values()),
            share["d"],
            share["u"],
            share["s"],
            sum(m for (a, b), m in pairs.items() if kinds[a] != kinds[b]) / n,
            float(all(c in "0123456789abcdefABCDEF-" for c in counts)),
            known / (n - 1) if n > 1 else RARE,
            covered / n,
            weights[-1] if weights else 0.0,
            max(weights, default=0.0),
            min(weights, default=0.0),
            max((self.words.get(w.lower(), 0.0) for w in WORD.findall(after)[:2]), default=0.0),
            self.words.get("path " + path, 0.0),
            float(bool(re.search(r"[=:]\s*[\"']?$", before))),
            float(before[-1:] in "\"'" and before != ""),
            float(bool(re.search(r"://[^\s:/@]*:$", before))),
        ]

    def scores(self, findings: Sequence[Finding]) -> np.ndarray:
        """Share of the forest that takes each finding for a secret."""
        if not findings:
            return np.empty(0)
        rows = np.array([self.features(f) for f in findings])
        votes = np.zeros(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = tree[at]
                right = rows[np.arange(len(rows)), node[:, 0].astype(np.int64)] > node[:, 1]
                at = np.where(node[:, 2] < 0, at, np.where(right, node[:, 3], node[:, 2]).astype(np.int64))
            votes += tree[at, 4]
        return votes / len(self.trees)


def grow_tree(rows: np.ndarray, labels: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """A tree on a bootstrap sample: rows of feature, threshold, left, right, share of secrets."""
    nodes: list[list[float]] = []

    def grow(at: np.ndarray, depth: int) -> int:
        own, share = len(nodes), float(labels[at].mean())
        nodes.append([0, 0, -1, -1, share])
        if depth == DEPTH or len(at) < 2 * LEAF or share in (0.0, 1.0):
            return own
        best = (share * (1 - share) * len(at) - 1e-9, -1, 0.0)
        for f in draw.choice(rows.shape[1], max(1, round(rows.shape[1] ** 0.5)), replace=False):
            order = at[np.argsort(rows[at, f], kind="stable")]
            values, left = rows[order, f], np.cumsum(labels[order])[:-1]
            n = np.arange(1, len(at))
            cost = left * (1 - left / n) + (left[-1] + labels[order[-1]] - left) * (1 - (left[-1] + labels[order[-1]] - left) / (len(at) - n))
            cost[(values[1:] == values[:-1]) | (n < LEAF) | (len(at) - n < LEAF)] = np.inf
            k = int(cost.argmin())
            if cost[k] < best[0]:
                best = (float(cost[k]), int(f), float(values[k]))
        if best[1] >= 0:
            right = rows[at, best[1]] > best[2]
            nodes[own][:2] = best[1:]
            nodes[own][2] = grow(at[~right], depth + 1)
            nodes[own][3] = grow(at[right], depth + 1)
        return own

    grow(draw.integers(len(rows), size=len(rows)), 0)
    return np.array(nodes)


def word_statistics(docs: DataFrame, text_column: str = "text") -> tuple[dict[str, float], set[str]]:
    """Logarithmic shares of the ordinary letter pairs, and the ordinary words of over 3 letters.

    Both are counted over all whole texts, without regard to case.  Null texts count as
    empty; repeated rows count as often as they occur.  An empty corpus has neither.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = F.explode(F.regexp_extract_all(F.lower(text_column), F.lit(r"\p{L}+"), F.lit(0)))
    seen = docs.select(words.alias("item")).groupBy("item").agg(F.count("*").alias("n")).checkpoint()
    letters = F.sequence(F.lit(1), F.length("item") - 1)
    pair = F.explode(F.transform(letters, lambda i: F.substring("item", i, F.lit(2))))
    pairs = seen.where(F.length("item") > 1).select(pair.alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))

    def ordinary(counted: DataFrame) -> dict[str, float]:
        total = counted.agg(F.sum("n")).first()[0] or 0
        return {r.item: float(np.log(r.n / total)) for r in counted.where((F.col("n") > 2) & (F.col("n") >= ORDINARY_SHARE * total)).collect()}

    return ordinary(pairs), {w for w in ordinary(seen) if len(w) > 3}


def learn(findings: Sequence[tuple[Finding, bool]], statistics: tuple[dict[str, float], set[str]], seed: int = 0) -> Detector:
    """Train on labelled findings, with the corpus' :func:`word_statistics`.

    Without findings nothing is known to be harmless, so every candidate counts as a secret.
    """
    near: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for (_, before, after, path), secret in findings:
        for w in {*(x.lower() for x in WORD.findall(before)[-3:] + WORD.findall(after)[:2]), "path " + path}:
            near[w][secret] += 1
    words = {w: float(np.log((s + 1) / (n + 1))) for w, (n, s) in near.items() if n + s >= 5}
    detector = Detector(*statistics, words, [])
    if not findings:
        detector.trees = [np.array([[0, 0, -1, -1, 1.0]])]
        return detector
    rows, labels = np.array([detector.features(f) for f, _ in findings]), np.array([float(s) for _, s in findings])
    draw = np.random.default_rng(seed)
    detector.trees = [grow_tree(rows, labels, draw) for _ in range(TREES)]
    return detector


def made_up_findings(docs: DataFrame, documents: int = EXAMPLE_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text", path_column: str | None = None, seed: int = 0) -> list[tuple[Finding, bool]]:
    """Labelled findings for a corpus without reviewed ones.

    Made-up credentials, and the harmless strings most often taken for them, are put
    between words of at most ``documents`` documents, those with the smallest hash of
    their id.  Each document gives two of either.
    """
    ids = docs.select(F.col(id_column).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(documents)
    path = F.lit("") if path_column is None else F.coalesce(F.col(path_column).cast("string"), F.lit(""))
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), path.alias("path")).join(F.broadcast(ids), "id")
    middle = F.expr(f"substring(text, 1 + char_length(text) div 2, {2 * REACH})").alias("words")
    draw, out = np.random.default_rng(seed), []
    for _, words, path in sorted(tuple(r) for r in chosen.where("text is not null").select("id", middle, "path").collect()):
        before, after = words[:REACH], words[REACH:]
        for make, secret in ((named_secret, True), (unnamed_secret, True), (look_alike, False), (look_alike, False)):
            lead, value, quote = make(draw, WORD.findall(words) or ["none"])
            out.append(((value, f"{before} {lead}"[-REACH:], f"{quote} {after}"[:REACH], path), secret))
    return out


NAMES = ("token", "api_key", "secret", "password", "access_key", "auth_token", "client_secret", "private_key", "credential", "apikey", "passwd", "bearer")
HARMLESS_NAMES = ("sha", "commit", "checksum", "etag", "digest", "md5", "revision", "uuid", "order", "page", "session", "file", "build", "id")
QUOTES, MARKS = ('"', '"', "'", ""), (" = ", "=", ": ")
MadeUp = tuple[str, str, str]  # what stands right before a value, the value, what ends it


def _pick(draw: np.random.Generator, options: Sequence):
    return options[int(draw.integers(len(options)))]


def _random(draw: np.random.Generator, letters: str, *lengths: int) -> str:
    return "".join(letters[i] for i in draw.integers(len(letters), size=_pick(draw, lengths)))


def _key(draw: np.random.Generator) -> str:
    prefix, letters, lengths = _pick(draw, KEY_FORMS)
    return prefix + _random(draw, letters, *lengths)


def named_secret(draw: np.random.Generator, words: Sequence[str]) -> MadeUp:
    """A key or password assigned to the name of a credential."""
    password = _random(draw, ALNUM + "!$%&*?@#.", 6, 8, 10, 12, 14)
    value = _pick(draw, (_random(draw, HEX, 32, 40, 64), _random(draw, HEX, 40).upper(), _key(draw), _key(draw), password))
    name, quote = _pick(draw, NAMES), _pick(draw, QUOTES)
    mark = _pick(draw, MARKS + (" ",) * (len(value) > 15))
    return f"{_pick(draw, (name, name.upper()))}{mark}{quote}", value, quote


def unnamed_secret(draw: np.random.Generator, words: Sequence[str]) -> MadeUp:
    """A key in running text, the password of an address, or a login sent as a header."""
    kind = int(draw.integers(5))
    if kind == 0:
        scheme = _pick(draw, ("postgres", "mysql", "redis", "amqp", "mongodb", "https", "ftp"))
        return f"{scheme}://{_pick(draw, words)}:", _random(draw, ALNUM + "!$%&*?#.", 6, 8, 12, 20), "@"
    if kind == 1:
        login = f"{_pick(draw, words)}:{_random(draw, ALNUM, 6, 8, 12)}"
        return "Authorization: Basic ", base64.b64encode(login.encode()).decode(), ""
    quote = _pick(draw, ("", "", '"', "`"))
    return quote, _key(draw), quote


def look_alike(draw: np.random.Generator, words: Sequence[str]) -> MadeUp:
    """A harmless string of the sorts most often taken for credentials."""
    name, mark, quote = _pick(draw, NAMES), _pick(draw, MARKS), _pick(draw, QUOTES)
    several = list(words[: int(draw.integers(1, 7))])
    placeholders = ("none", "null", "true", "required", "****", "xxxxxx", f"<{name}>", "${" + name.upper() + "}")
    kind = int(draw.integers(11))
    if kind == 0:  # a random value that is no credential
        return f"{_pick(draw, HARMLESS_NAMES)}{mark}{quote}", _pick(draw, (_random(draw, HEX, 32, 40, 64), _random(draw, DIGITS, 16, 20))), quote
    if kind == 1:  # a number in running text
        return "", _random(draw, DIGITS, 16, 16, 18, 22), ""
    if kind == 2:  # words joined with a number
        return quote, ("-".join(words[:4]) + "-" + _random(draw, DIGITS, 2, 4)).rjust(16, "x"), quote
    if kind == 3:  # long words, or words joined to a name or path
        return "", _pick(draw, "-_/").join(several).rjust(16, _pick(draw, "-_/")), ""
    if kind == 4:  # an ordinary word after the name of a credential
        word = _pick(draw, words)
        return f"{_pick(draw, (name, name.capitalize(), 'Authorization'))}{mark}{quote}", _pick(draw, (word, word.lower(), *placeholders)), quote
    if kind == 5:  # a long name that a value is assigned to
        return "", "_".join([*words[:2], name]).rjust(16, "_"), mark
    if kind == 6:  # a placeholder where a credential would stand
        filler = _pick(draw, "x01a") * int(draw.integers(16, 40))
        return f"{name}{mark}{quote}", _pick(draw, (f"your_{name}_here_123", filler, f"example-{name}-000", DIGITS * 2)), quote
    if kind == 7:  # a checksum or an identifier in running text
        parts = [_random(draw, HEX, n) for n in (8, 4, 4, 4, 12)]
        return quote, _pick(draw, ("-".join(parts), _random(draw, HEX, 32, 40, 64))), quote
    if kind == 8:  # a placeholder for the password of an address
        return f"{_pick(draw, ('postgres', 'mysql', 'https'))}://{_pick(draw, ('user', *words[:1]))}:", _pick(draw, (name, *placeholders)), "@"
    if kind == 9:  # a name in capitals and small letters
        return "", "".join(w.capitalize() for w in several).rjust(16, "X") + _random(draw, DIGITS, 0, 1, 2), ""
    # a path with numbers
    return _pick(draw, ("", "/", "https://")), "/".join([w.lower() for w in several] + [_random(draw, DIGITS, 1, 4), _pick(draw, words)]).rjust(16, "/"), ""


def candidates(text: str | None, path: str | None) -> list[tuple[int, Finding]]:
    """Start and surroundings of every candidate in a whole text.

    Of candidates that overlap, the one that starts first counts, and of those the longest.
    """
    text = text or ""
    spans = [m.span() for m in CANDIDATE.finditer(text)]
    if "=" in text or ":" in text:
        spans += [m.span(m.lastindex) for pattern in (ASSIGNED, ADDRESS) for m in pattern.finditer(text)]
    found, end = [], 0
    for a, b in sorted(spans, key=lambda span: (span[0], -span[1])):
        if a >= end:
            found.append((a, (text[a:b], text[max(0, a - REACH) : a], text[b : b + REACH], path or "")))
            end = b
    return found


def scan(docs: DataFrame, detector: Detector, id_column: str = "doc_id", text_column: str = "text", path_column: str | None = None) -> DataFrame:
    """``<id>, start bigint, length bigint, value, score double, is_secret`` per candidate.

    ``start`` counts characters from 0.  Null and empty texts have no candidates; a
    null path is an empty one.  Repeated rows are scanned as often as they occur.
    """
    path = F.lit("") if path_column is None else F.col(path_column).cast("string")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), path.alias("path"))
    names = ["id", "start", "length", "value", "score", "is_secret"]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1):
            each = [candidates(t.as_py(), p.as_py()) for t, p in zip(batch.column(1), batch.column(2))]
            row = np.repeat(np.arange(len(each)), [len(x) for x in each])
            found = [x for some in each for x in some]
            scores = detector.scores([f for _, f in found])
            columns = [
                batch.column(0).take(pa.array(row)),
                pa.array([s for s, _ in found], pa.int64()),
                pa.array([len(f[0]) for _, f in found], pa.int64()),
                pa.array([f[0] for _, f in found], pa.string()),
                pa.array(scores, pa.float64()),
                pa.array(scores >= LEAST_SECRET, pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start bigint, length bigint, value string, score double, is_secret boolean"
    return rows.mapInArrow(scanned, schema).withColumnRenamed("id", id_column)


def masked(docs: DataFrame, detector: Detector, text_column: str = "text", path_column: str | None = None) -> DataFrame:
    """Documents with every secret replaced by a mask; all rows and columns are kept.

    Null and empty texts stay as they are, and a null path is an empty one.  Equal rows
    are masked alike.
    """

    def mask(text: str | None, path: str | None) -> str | None:
        found = candidates(text, path)
        for (start, finding), score in reversed(list(zip(found, detector.scores([f for _, f in found])))):
            if score >= LEAST_SECRET:
                text = text[:start] + MASK + text[start + len(finding[0]) :]
        return text

    at, path_at = docs.columns.index(text_column), docs.columns.index(path_column) if path_column else None

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, at):
            paths = [None] * len(batch) if path_at is None else batch.column(path_at).to_pylist()
            texts = pa.array([mask(t.as_py(), p) for t, p in zip(batch.column(at), paths)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(rewritten, docs.schema)
