"""Ratio helper shared by every efficiency measure.

Spark runs in ANSI mode, where ``/`` by zero raises; pandas-style division
would instead give infinities and NaN, which sort at opposite ends in Spark and
pandas. All ratios therefore go through :func:`ratio`, which never yields NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str, *, zero_div: str = "null") -> Column:
    """``numerator / denominator`` as DOUBLE, not rounded.

    A zero or NULL denominator gives NULL, so such rows rank after every
    value. With ``zero_div="inf"`` a non-zero numerator over zero gives signed
    infinity instead (``0/0`` stays NULL).
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    quotient = F.try_divide(num.cast("double"), den.cast("double"))
    if zero_div == "null":
        return F.when(den != 0, quotient)
    if zero_div == "inf":
        return (
            F.when(den != 0, quotient)
            .when(num > 0, F.lit(float("inf")))
            .when(num < 0, F.lit(float("-inf")))
        )
    raise ValueError("zero_div must be 'null' or 'inf'")
