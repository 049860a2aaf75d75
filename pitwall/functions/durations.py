"""Duration expressions.

All of them are plain Catalyst expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed whole number ("-1", "+2", "03") and a plain unsigned decimal ("27.345", "30").
_SIGNED_INT = r"^[+-]?[0-9]+\z"
_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"


def interval_seconds(value: Column | str) -> Column:
    """A day-time interval as fractional seconds, keeping sub-second digits.

    A direct cast of an interval to a floating type is not allowed and a cast to
    an integer truncates, so the value goes through a microsecond-exact decimal.
    """
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("decimal(18,6)").cast("double")


def interval_ms(value: Column | str) -> Column:
    """A day-time interval as milliseconds, exact to the microsecond."""
    col = F.col(value) if isinstance(value, str) else value
    return (col.cast("decimal(18,6)") * 1000).cast("decimal(18,3)")


def ms_to_seconds(ms: Column | str) -> Column:
    """Integer milliseconds to fractional seconds (NULL stays NULL)."""
    col = F.col(ms) if isinstance(ms, str) else ms
    return col / F.lit(1000.0)


def parse_lap_time_text(text: Column | str) -> Column:
    """Parse ``M:SS.mmm`` or ``H:MM:SS.mmm`` text to seconds.

    The text is split on ``:``.  With two parts the value is ``60*M + S``, with
    three parts ``3600*H + 60*M + S``.  Hours and minutes are whole numbers with
    an optional sign that applies to that part only (``-1:30`` is -30.0); the
    seconds part is a plain decimal.  There is no range check (``1:75.0`` is
    135.0).  Any other shape, an empty text, NULL or a malformed part gives NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    parts = F.split(col, ":")
    n = F.size(parts)
    p0, p1, p2 = (F.get(parts, i) for i in range(3))

    def whole(p: Column) -> Column:
        # As a double, since the product of a very long number doesn't fit an integer.
        return F.when(p.rlike(_SIGNED_INT), p.try_cast("bigint")).cast("double")

    def decimal(p: Column) -> Column:
        return F.when(p.rlike(_PLAIN_DECIMAL), p.try_cast("double"))

    two = whole(p0) * 60 + decimal(p1)
    three = whole(p0) * 3600 + whole(p1) * 60 + decimal(p2)
    return F.when(n == 2, two).when(n == 3, three).cast("double")


def plain_int(text: Column | str) -> Column:
    """Integer of a plain digit string; NULL for anything else."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(r"^[0-9]+\z"), col.try_cast("int"))
