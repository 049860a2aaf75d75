"""Document fingerprints that don't depend on the order of a text's passages.

A text is cut after line breaks and longer sentences, and where these are rare, at places
that the letters around them choose.  Every passage is hashed to a
wide vector of bits, and the fingerprint is the sum of these vectors, each lane
modulo a power of two.  So equal texts have equal fingerprints in any order of
their passages, fingerprints of parts add up to that of the whole, and removing a
passage subtracts its vector.  As random signs, the lanes also estimate how much
of two texts is shared.

Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASSAGE_ENDS = [
    # After a line break, or a sentence of at least 24 characters; shorter ones, which many
    # texts share, mostly stay with what follows: only some last letters end a passage.
    r"(?<=\n)|(?<=[.!?])(?!\n)(?<=[^\n.!?]{24}.)|(?<=[a-eh-nA-EH-N][.!?])(?!\n)",
    # Between some words, after 50 characters without a sentence mark.
    r"(?<=[nt] )(?=[a-dA-D])(?<=[^\n.!?]{50}..)|(?<=[яςةה] )(?<=[^\n.!?]{50}..)",
    # After the marks of scripts that are written without spaces.
    r"(?<=[、。，！？])(?!\n)",
    # Before a word that comes three times in a row, since no letters tell such places apart.
    r"(?<= )(?=(\S{1,20}+ )\1\1)",
]
# One look at the last character rules out most places.
PASSAGE_END = rf"(?<=[\n .!?、。，！？])(?:{'|'.join(PASSAGE_ENDS)})"
HASHES = 3
# Four lanes share a number: each counts to 2^14 and has a spare bit for the carry.
LANE_BITS, LANES = 15, 4
ONES = sum(1 << LANE_BITS * i for i in range(LANES))
FULL = ONES * ((1 << LANE_BITS - 1) - 1)
COUNT = 1 << LANE_BITS - 1


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as ``array<bigint>``: the number of passages, then the lanes.

    A null or empty text has no passages and an all-zero fingerprint.
    """
    def summed(passages: Column) -> Column:
        lanes = [_lanes(passages, seed) for seed in range(HASHES)]
        return F.concat(F.array(F.size(passages).cast("bigint") % COUNT), *lanes)

    # A one-element array binds the passages to a name, so that the text is split once.
    passages = F.filter(F.split(F.coalesce(text, F.lit("")), PASSAGE_END), lambda p: p != "")
    return F.get(F.transform(F.array(passages), summed), F.lit(0))


def _lanes(passages: Column, seed: int) -> Column:
    """Sums of the bits of the passages' hashes, lane by lane."""
    shifts = F.array(*[F.lit(k) for k in range(LANE_BITS)])

    def add(total: Column, value: Column) -> Column:
        def lane(sum_: Column, shift: Column) -> Column:
            bits = F.call_function("shiftrightunsigned", value, shift).bitwiseAND(F.lit(ONES))
            return (sum_ + bits).bitwiseAND(F.lit(FULL))

        return F.zip_with(total, shifts, lane)

    hashes = F.transform(passages, lambda p: F.xxhash64(F.lit(seed), p))
    return F.aggregate(hashes, F.array_repeat(F.lit(0).cast("bigint"), LANE_BITS), add)


def combined(a: Column, b: Column) -> Column:
    """Fingerprint of all passages of both."""
    return F.transform(F.zip_with(a, b, lambda x, y: x + y), _wrapped)


def without(whole: Column, part: Column) -> Column:
    """Fingerprint of the whole with the passages of a part removed."""
    spare = F.lit(FULL + ONES)
    return F.transform(F.zip_with(whole, part, lambda x, y: x + spare - y), _wrapped)


def _wrapped(number: Column, at: Column) -> Column:
    return F.when(at == 0, F.pmod(number, F.lit(COUNT))).otherwise(number.bitwiseAND(F.lit(FULL)))


def as_text(fingerprint_: Column) -> Column:
    """The fingerprint in lower-case hexadecimal digits, of fixed length."""
    return F.lower(F.array_join(F.transform(fingerprint_, lambda x: F.lpad(F.hex(x), 15, "0")), ""))


def signed_lanes(fingerprint_: Column) -> Column:
    """Each lane as its passages' sum of random signs."""
    one = (1 << LANE_BITS - 1) - 1
    lanes = F.flatten(
        F.transform(
            F.slice(fingerprint_, 2, HASHES * LANE_BITS),
            lambda x: F.array(*[F.shiftright(x, LANE_BITS * i).bitwiseAND(F.lit(one)) for i in range(LANES)]),
        )
    )
    return F.transform(lanes, lambda c: F.pmod(2 * c - F.get(fingerprint_, F.lit(0)) + COUNT // 2, F.lit(COUNT)) - COUNT // 2)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common passages of two texts, from their :func:`signed_lanes`.

    1 for equal fingerprints, near 0 for texts without a common passage; with 180
    lanes the standard error is about 0.07.
    """
    def summed(of) -> Column:
        return F.aggregate(F.zip_with(a, b, of), F.lit(0).cast("bigint"), lambda s, x: s + x)

    apart, size = summed(lambda x, y: (x - y) * (x - y)), summed(lambda x, y: x * x + y * y)
    return F.when(size > 0, F.greatest(F.lit(0.0), 1 - apart / size)).otherwise(1.0)
