"""Scalar column expressions.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def snake_case(name: str) -> str:
    """Header to snake case: lower case, each run of characters other than letters
    and digits becomes one underscore, leading and trailing underscores dropped.

    ``'Disbursed (mill NOK)'`` -> ``'disbursed_mill_nok'``; names already in that
    form are unchanged.
    """
    return re.sub(r"[\W_]+", "_", name.lower()).strip("_")


def clamp_negative_to_zero(amount: Column) -> Column:
    """A negative gross amount counts as 0; null stays null.

    ``greatest(x, 0)`` would turn a null into 0, so this is a plain CASE.
    """
    return F.when(amount < 0, F.lit(0)).otherwise(amount)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when either side is null or
    the denominator is 0 (ANSI division would raise instead)."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(value, digits)


def decimal_comma_text(value: Column) -> Column:
    """A number already rounded to one decimal as text with a decimal comma and no
    thousands separator; whole numbers carry no decimals.

    ``6.3 -> '6,3'``, ``7.0 -> '7'``, ``-0.4 -> '-0,4'``; null stays null.
    """
    whole = value == F.floor(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(whole, F.floor(value).cast("bigint").cast("string"))
        .otherwise(F.regexp_replace(F.format_string("%.1f", value), r"\.", ","))
    )


def whole_number_text(value: Column) -> Column:
    """A number already rounded to 0 decimals as text without decimals (``56.0 -> '56'``)."""
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.floor(value).cast("bigint").cast("string")
    )


def round_numeric_columns(df: DataFrame, digits: int, keep: tuple[str, ...] = ("year",)) -> DataFrame:
    """Round every numeric column half to even, leaving key columns such as the year."""
    cols = [
        round_half_even(F.col(f"`{f.name}`"), digits).alias(f.name)
        if isinstance(f.dataType, NumericType) and f.name not in keep
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


COMMA_NUMBER = r"^[-+\u2212]?([0-9]{1,3}([. '\u00a0\u202f][0-9]{3})+|[0-9]+)(,[0-9]+)?$"


def number_from_comma_text(text: Column) -> Column:
    """Text such as ``-1.234,5`` as plain text that casts to a number (``-1234.5``); null stays null.

    Thousands may be parted by a point, a blank or an apostrophe.  Anything else - ``1.5``, say, which could be
    meant as one and a half - is an error instead of a wrong or missing number.
    """
    trimmed = F.trim(text)
    plain = F.translate(F.regexp_replace(trimmed, r"[. '\u00a0\u202f+]", ""), ",\u2212", ".-")
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(trimmed.rlike(COMMA_NUMBER), plain)
        .otherwise(F.raise_error(F.concat(F.lit("not a number with a decimal comma: "), text)).cast("string"))
    )
