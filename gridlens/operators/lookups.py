"""Lookups of current rows by region and time, in key order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.summaries import select_region


def lookup(df: DataFrame, region: str | None = None, limit: int | None = None) -> DataFrame:
    """Rows of one region (``None`` or ``""`` for all) in (region, timestamp) order, optionally capped.

    With a cap Spark plans a distributed top-n (``TakeOrderedAndProject``);
    a region filter reaches the scan of the stored table.
    """
    rows = select_region(df, region, empty_means_all=True).orderBy(
        F.col("region").asc(), F.col("timestamp").asc()
    )
    return rows.limit(limit) if limit is not None else rows


def in_time_range(
    current: DataFrame,
    region: str | None = None,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
) -> DataFrame:
    """Current readings of a region with ``start <= timestamp < end``, in time order.

    ``None`` bounds are open.  Strings are read as UTC times.
    """
    rows = select_region(current, region)
    ts = F.col("timestamp")
    if start is not None:
        rows = rows.where(ts >= _instant(start))
    if end is not None:
        rows = rows.where(ts < _instant(end))
    return rows.orderBy(ts.asc(), F.col("region").asc())


def writes_in_time_range(stored: DataFrame, start: dt.datetime | str | None = None, end: dt.datetime | str | None = None) -> DataFrame:
    """Stored writes whose keys lie in ``start <= key < end``; the bounds reach the scan.

    A key is its write's time truncated to the millisecond, so bounds are rounded
    up to whole milliseconds: then all writes of a key are kept, or none.
    """
    for bound, keep in ((start, F.col("timestamp").__ge__), (end, F.col("timestamp").__lt__)):
        if bound is not None:
            micros = F.unix_micros(_instant(bound))
            stored = stored.where(keep(F.timestamp_micros(micros + F.pmod(-micros, F.lit(1000)))))
    return stored


def _instant(value: dt.datetime | str):
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value.replace(" ", "T").rstrip("Z") + "Z"), "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)
