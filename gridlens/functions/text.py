"""Display text and text keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _special(c: Column, suffix: str) -> Column | None:
    """Text for the non-finite doubles, as Python prints them."""
    return (
        F.when(F.isnan(c), F.lit("nan" + suffix))
        .when(c == F.lit(float("inf")), F.lit("inf" + suffix))
        .when(c == F.lit(float("-inf")), F.lit("-inf" + suffix))
    )


def format_measure(c: Column | str, unit: str, decimals: int = 2, grouping: bool = True) -> Column:
    """A number as report text, e.g. ``1,234.57 MW``.

    ``format_number`` rounds the exact binary value half-to-even, so 2.675
    prints as ``2.67`` and 0.125 as ``0.12``.  Null stays null.
    """
    c = _col(c)
    text = F.format_number(c, decimals)
    if not grouping:
        text = F.regexp_replace(text, ",", "")
    suffix = f" {unit}" if unit else ""
    return F.coalesce(_special(c, suffix), F.concat(text, F.lit(suffix)))


def format_percent(c: Column | str, decimals: int = 2) -> Column:
    """A ratio as a percentage without grouping, e.g. ``116.41%``; infinities give ``inf%``."""
    c = _col(c)
    scaled = c * F.lit(100.0)
    text = F.regexp_replace(F.format_number(scaled, decimals), ",", "")
    return F.coalesce(_special(c, "%"), F.concat(text, F.lit("%")))


def rank_label(rank: Column | str = "rank", total: Column | str = "total_regions") -> Column:
    """``#rank / total``, e.g. ``#2 / 12``; null when the rank is null."""
    return F.concat(F.lit("#"), _col(rank).cast("string"), F.lit(" / "), _col(total).cast("string"))


def _normal_form(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower()
    )


@F.pandas_udf(T.StringType())
def region_normal_form(values: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, lower case.

    Spark has no Unicode normalisation function, so this runs as an
    Arrow-batched UDF; callers apply it to distinct values only.
    """
    return _normal_form(values)
