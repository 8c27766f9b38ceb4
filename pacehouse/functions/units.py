"""Fixed-point unit conversions with decimal rounding and exact sums.

Reports show kilometres and minutes to 2 decimal places and elevation gain in kilometres to 4. Each value is
scaled to a whole number and stored as a double: decametres, centiminutes and decimetres. These sum exactly
up to 2**53, so totals do not depend on row order. Doubles are cheaper to sum than decimals and, unlike
integers, do not overflow on a single extreme outlier.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

DECAMETRES_PER_KM = 100
DECIMETRES_PER_KM = 10_000
CENTIMINUTES_PER_MINUTE = 100


def quantize(value: Column, step: Fraction) -> Column:
    """Round ``value / step`` to a whole number, with decimal ties rounded away from zero.

    The value is compared with the midpoint on its original scale, so 2.675 in steps of 0.01 gives 268
    even though the nearest double is slightly below 2.675.
    """
    magnitude = F.abs(value.cast("double"))
    lower = F.rint(magnitude * step.denominator / step.numerator - 0.5)
    midpoint = (lower + 0.5) * step.numerator / step.denominator
    # Adding zero normalizes -0.0 to 0.0.
    return F.signum(value) * (lower + (magnitude >= midpoint).cast("double")) + 0.0


def to_decametres(metres: str) -> Column:
    return quantize(F.col(metres), Fraction(10))


def to_decimetres(metres: str) -> Column:
    return quantize(F.col(metres), Fraction(1, 10))


def to_centiminutes(seconds: str) -> Column:
    # Whole seconds never fall halfway between two centiminutes, so the tie-breaking rule does not matter.
    return F.rint(F.col(seconds) / 0.6)


def to_kilometres(decametres: Column) -> Column:
    return decametres / DECAMETRES_PER_KM


def pace(centiminutes: Column, decametres: Column) -> Column:
    """Compute minutes per km to 2 decimals. Returns 0 unless distance is positive; otherwise null if time is null."""
    hundredths = quantize(F.try_divide(centiminutes, decametres), Fraction(1, 100))
    return F.when(decametres > 0, hundredths / 100).otherwise(0.0)
