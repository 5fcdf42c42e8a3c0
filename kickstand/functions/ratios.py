"""Integer ratios, rounded without floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rounded_ratio(numerator: str, denominator: str, digits: int) -> Column:
    """Return the ratio rounded half away from zero to ``digits`` places, or null if undefined.

    Uses decimal division. In floating point, 201 / 200 is just below 1.005 and could round down.
    """
    dividend, divisor = (
        f"CAST({operand} AS decimal(20))" for operand in (numerator, denominator)
    )
    return expr(f"double(round(try_divide({dividend}, {divisor}), {digits}))")
