"""Text rendering of numbers for report lines and interchange files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_decimal(x: Column) -> Column:
    """A double in its shortest round-trip decimal form with at least one
    decimal: 151.1, -33.87, 8.0. Spark's string cast already gives that
    form except that it switches to scientific notation for very large or
    small magnitudes; those are re-rendered as plain decimals."""
    s = x.cast("string")
    sign, digits = F.regexp_extract(s, "^-?", 0), F.regexp_replace(s, "^-|[.]0?(?=E)|[.]|E.*$", "")
    power = F.regexp_extract(s, "E(-?[0-9]+)$", 1).try_cast("int")
    # Places after the first digit that come before the decimal point.
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."),
                     F.rpad(F.substring(whole, power + 2, F.length(whole)),
                            F.greatest(F.length(whole) - power - 1, F.lit(1)), "0"))
    small = F.concat(F.lit("0."), F.lpad(digits, F.length(digits) - power - 1, "0"))
    return F.when(s.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(s)


def rounded_text(x: Column, decimals: int) -> Column:
    """Round half up from the shortest decimal form and print exactly
    ``decimals`` digits after the point (2.675 -> 2.68, 9.3 -> 9.30)."""
    rounded = F.round(x.cast("string").try_cast("decimal(38,18)"), decimals).cast("string")
    # Beyond 1e20, doubles are whole numbers.
    return F.coalesce(rounded, F.concat(F.regexp_replace(shortest_decimal(x), "[.]0$", ""),
                                        F.lit("." + "0" * decimals if decimals else "")))
