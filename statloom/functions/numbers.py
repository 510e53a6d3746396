"""Numeric expressions. Undefined results are null, never NaN or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    covar_pop,
    floor,
    least,
    length,
    lit,
    log10,
    regexp_extract,
    repeat,
    replace,
    rtrim,
    signum,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from statloom.functions.expressions import ColumnOrName, column

_NUMBER_IN_TEXT = r"-?(?:[0-9]++(?:,[0-9]++)*+(?:\.[0-9]+)?|\.[0-9]+)"
_PLAIN_NUMBER = r"\A *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) *\z"
_DECIMAL = r"\A *([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))? *\z"


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    number = column(value)
    return (number > -math.inf) & (number < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    number = column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two values, returning null if either is non-finite or the denominator is zero."""
    return try_divide(finite(numerator), finite(denominator))


def log_scale(value: ColumnOrName) -> Column:
    """Return the base-10 logarithm, or null for non-positive or non-finite values."""
    return log10(finite(value))


def inverse_logit(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def extract_number(text: ColumnOrName) -> Column:
    """Extract the first number, ignoring thousands separators: ``$1,234.5`` gives 1234.5."""
    matched = regexp_extract(column(text), _NUMBER_IN_TEXT, 0)
    return replace(matched, lit(",")).try_cast("double")


def to_number(text: ColumnOrName) -> Column:
    """Strictly parse a plain decimal string. A direct cast would also accept ``3d`` or ``NaN``."""
    return regexp_extract(column(text), _PLAIN_NUMBER, 1).try_cast("double")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a decimal string that represents a 64-bit integer, such as ``03``, ``2.0`` or ``.3e1``.

    The decimal point is shifted with string operations, so fractions are never rounded to integers.
    """
    text = column(text)
    sign, int_part, frac_part, exp = (
        regexp_extract(text, _DECIMAL, n) for n in (1, 2, 3, 4)
    )
    digits = rtrim(concat(int_part, frac_part), lit("0"))
    shift = when(exp == "", 0).otherwise(exp.try_cast("int")).cast("long")
    zeros = length(int_part) + shift - length(digits)
    return (
        when(text.rlike(r"\A[+-]?[0-9]+\z"), text)
        .when((digits == "") & text.rlike(_DECIMAL), "0")
        .when(
            (digits != "") & zeros.between(0, 18),
            concat(sign, digits, _zero_padding(zeros)),
        )
        .try_cast("long")
    )


def equal_width_bin(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the 1-based equal-width bin index over [low, high]. The last bin includes ``high``."""
    bin_index = floor(try_divide(n_bins * (value - low), high - low))
    return least(coalesce(bin_index, lit(0)) + 1, lit(n_bins)).cast("int")


def is_non_constant(value: Column) -> Column:
    """Aggregate: whether any values differ. Avoids variance, which rounding can make nonzero."""
    return coalesce(F.min(value) < F.max(value), lit(False))


def sample_sd(value: Column) -> Column:
    """Aggregate: the sample standard deviation, exactly 0 for a constant column."""
    return when(is_non_constant(value), stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson's r over non-null pairs, or null if either side is constant over them."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        is_non_constant(x) & is_non_constant(y),
        when(F.abs(r) > 1, signum(r)).otherwise(r),
    )


def _zero_padding(count: Column) -> Column:
    return repeat(lit("0"), count.cast("int"))
