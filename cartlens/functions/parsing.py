"""Column expressions that turn landed CSV text into typed values.

Every function here builds a JVM-side Catalyst expression, so typing runs
inside whole-stage codegen with no Python in the row path. The rules are
exact: a value either satisfies the documented text form or becomes NULL;
nothing is guessed.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value", compared exactly (no trimming, case kept).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Exact event-time layout: yyyy-MM-dd HH:mm:ss, zero padded, nothing around it.
STRICT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_STRICT_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Lenient layout: four-digit year, one- or two-digit month and day, then
# optionally a space or 'T' and h:m, h:m:s or h:m:s.fraction.
_LENIENT_TS_RE = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]+)?)?)?$"
)

# ASCII decimal number: optional sign, digits with an optional point, optional exponent.
_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Pieces of a number: sign, integer digits, fraction digits, exponent.
_NUMBER_PARTS_RE = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"
# Plain integers short enough to cast directly; the common case.
_PLAIN_INT_RE = r"^[0-9]{1,18}$"

# Surrounding white space, Unicode-aware.
_EDGE_SPACE_RE = r"(?U)^\s+|\s+$"

_MAX_LONG_DIGITS = 19
# Larger exponents than a cell has digits all mean the same: too large, or not whole.
_MAX_EXPONENT = 100_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _by_column_name(build):
    """Reuse the expression built for a column name.

    The typing expressions are large trees, and each node built from Python
    is a call into the JVM; building them once per column name (and JVM)
    keeps planning fast when many reports type the same columns.
    """
    cache: dict = {}

    @functools.wraps(build)
    def wrapper(c: Column | str) -> Column:
        if not isinstance(c, str):
            return build(c)
        key = (c, id(SparkContext._gateway))
        if key not in cache:
            cache[key] = build(c)
        return cache[key]

    return wrapper


def is_missing(c: Column | str) -> Column:
    """True when the cell is NULL or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present(c: Column | str) -> Column:
    """The cell text, or NULL when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (any Unicode space)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE_RE, "")


def _let(value: Column, body) -> Column:
    """Evaluate `value` once and hand it to `body` (a one-element transform).

    Keeps an intermediate result from being copied into every place that
    uses it, which would bloat generated code past the JVM method limit.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _integer_from_digits(q: Column) -> Column:
    digits, scale, sign = q["digits"], q["scale"], q["sign"]
    whole_len = F.length(digits) - scale
    # Whole when no significant digit sits right of the point.
    integral = (scale <= 0) | ((F.length(digits) > scale) & F.right(digits, scale).rlike("^0+$"))
    # Integer digits: pad with zeros for a left shift, else drop the zero tail.
    whole = F.when(scale <= 0, F.concat(digits, F.repeat(F.lit("0"), -scale))).otherwise(
        F.substring(digits, F.lit(1), whole_len)
    )
    return F.when(digits == "", F.lit(0).cast("long")).when(
        scale.isNotNull() & integral & (whole_len <= _MAX_LONG_DIGITS),
        F.concat(sign, whole).try_cast("long"),
    )


def _integer_from_parts(p: Column) -> Column:
    # Fraction digits that matter (trailing zeros removed).
    frac_sig = F.regexp_replace(p["frac"], "0+$", "")
    # All significant digits, leading zeros removed; empty means the value is zero.
    digits = F.regexp_replace(F.concat(p["whole"], frac_sig), "^0+", "")
    # How many of `digits` sit right of the point once the exponent applies.
    scale = F.length(frac_sig) - p["exp"]
    return _let(
        F.struct(p["sign"].alias("sign"), digits.alias("digits"), scale.alias("scale")),
        _integer_from_digits,
    )


def _exact_integer(t: Column) -> Column:
    exp_text = F.regexp_extract(t, _NUMBER_PARTS_RE, 4)
    parts = F.struct(
        F.regexp_extract(t, _NUMBER_PARTS_RE, 1).alias("sign"),
        F.regexp_extract(t, _NUMBER_PARTS_RE, 2).alias("whole"),
        F.regexp_extract(t, _NUMBER_PARTS_RE, 3).alias("frac"),
        F.when(exp_text == "", F.lit(0))
        .otherwise(F.greatest(F.least(exp_text.try_cast("int"), F.lit(_MAX_EXPONENT)), F.lit(-_MAX_EXPONENT)))
        .alias("exp"),
    )
    return _let(parts, _integer_from_parts)


def _integer_from_text(c: Column) -> Column:
    t = trim_space(present(c))
    return F.when(t.rlike(_NUMBER_RE), _let(t, _exact_integer))


@_by_column_name
def parse_integer(c: Column | str) -> Column:
    """Text to a 64-bit integer, exactly, or NULL.

    After trimming, the text must be an ASCII decimal number (sign, point and
    exponent optional) whose value is a whole number within 64 bits:
    '101' and '101.0' give 101, '1e3' gives 1000, '12.5', 'abc', '1e30' and
    Unicode digits give NULL. Integrality is decided on the digits, never
    through a float, so long ids stay exact. Plain digit text (nearly every
    cell) takes one anchored match and a cast, NULL stays NULL, and only
    other cells go through trimming and the digit analysis.
    """
    c = _col(c)
    return F.when(c.rlike(_PLAIN_INT_RE), c.cast("long")).when(
        c.isNotNull(), _let(c, _integer_from_text)
    )


@_by_column_name
def parse_amount(c: Column | str) -> Column:
    """Money text to a double, or NULL.

    After trimming, the text must be an ASCII decimal number (sign, point and
    exponent optional): '271.66', '-5' and '1e3' parse; '271,66',
    '1 299.00', '12.5.0' and the missing tokens give NULL. Non-finite results
    give NULL.
    """
    t = trim_space(present(c))
    value = F.when(t.rlike(_NUMBER_RE), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def _real_year(t: Column) -> Column:
    # Year 0000 does not exist in the calendar used for event times.
    return F.substring(t, 1, 4) != "0000"


@_by_column_name
def parse_timestamp_strict(c: Column | str) -> Column:
    """Exactly yyyy-MM-dd HH:mm:ss and a real calendar time, else NULL.

    No trimming and no time zone: the result is a TIMESTAMP_NTZ. The regex
    gate rejects every other layout (date only, 'T', fractions, unpadded
    fields, offsets); the cast then rejects impossible dates such as
    2024-02-30 or hour 24.
    """
    c = _col(c)
    return F.when(
        c.rlike(_STRICT_TS_RE) & _real_year(c), c.try_cast("timestamp_ntz")
    )


@_by_column_name
def parse_timestamp_lenient(c: Column | str) -> Column:
    """Best-effort event time, else NULL.

    After trimming: year-month-day (one- or two-digit month and day),
    optionally followed by a space or 'T' and h:m, h:m:s or h:m:s.fraction,
    forming a real calendar time. Other layouts (for example 31.12.2024)
    give NULL.
    """
    t = trim_space(present(c))
    return F.when(t.rlike(_LENIENT_TS_RE) & _real_year(t), t.try_cast("timestamp_ntz"))


def is_strict_timestamp(c: Column | str) -> Column:
    """True when the cell is present and in the exact timestamp layout."""
    return parse_timestamp_strict(c).isNotNull()


def violates_format(c: Column | str, fmt: str = STRICT_TIMESTAMP_FORMAT) -> Column:
    """True for present cells that are not in the exact timestamp layout."""
    if fmt != STRICT_TIMESTAMP_FORMAT:
        raise ValueError(f"unsupported timestamp format {fmt!r}; expected {STRICT_TIMESTAMP_FORMAT!r}")
    return ~is_missing(c) & parse_timestamp_strict(c).isNull()
