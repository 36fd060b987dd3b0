"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c="value") -> Column:
    """NaN means a missing number: turn it into SQL null."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def digits_to_int(c="year") -> Column:
    """The integer a label spells when it is only ASCII digits, else null.

    Signs, decimal points, exponents and white space give null; leading zeros
    are allowed.
    """
    c = col_(c)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("int"))


def safe_div(a, b) -> Column:
    """a / b, null when either is null or b is 0."""
    return F.try_divide(col_(a), col_(b))


def number_text(c) -> Column:
    """A trimmed text cell as a number: 'NN%' is NN/100, a decimal is itself,
    anything else ('Y', 'N', words) is null."""
    t = F.trim(col_(c))
    num = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    pct = F.when(t.rlike(num + r"%$"), F.regexp_extract(t, num, 0).try_cast("double") / 100.0)
    plain = F.when(t.rlike(num + r"$"), t.try_cast("double"))
    return F.coalesce(pct, plain)


def percent_share(c) -> Column:
    """A share written as 'NN%' as a fraction; other text is null."""
    t = col_(c)
    num = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    return F.when(t.rlike(num + r"%$"), F.regexp_extract(t, num, 0).try_cast("double") / 100.0)


def literal_array(values, cast: str = "string") -> Column:
    """A literal array, used to fan rows out with explode (not a join)."""
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{cast}>")


def isin_or_false(c, values) -> Column:
    values = list(values)
    if not values:
        return F.lit(False)
    return col_(c).isin(values)
