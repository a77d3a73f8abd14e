"""The alert rules, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Production above this multiple of consumption is overproduction.
OVERPRODUCTION_RATIO = 1.5
#: The one status that raises no equipment alert.
HEALTHY_STATUS = "ok"

OVERPRODUCTION = "overproduction"
EQUIPMENT_FAULT = "equipment_fault"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_overproduction(ratio: float = OVERPRODUCTION_RATIO) -> Column:
    """``production > ratio * consumption``, strictly; false when either is null.

    The multiplied form cannot divide by zero, and exactly ``ratio`` times is normal.
    """
    return F.coalesce(F.col("production") > F.lit(ratio) * F.col("consumption"), F.lit(False))


def is_status_fault(ok: str = HEALTHY_STATUS) -> Column:
    """A non-null status other than exactly ``ok`` (``OK`` and ``ok `` alert)."""
    status = F.col("equipment_status")
    return status.isNotNull() & (status != F.lit(ok))


def is_anomalous(ratio: float = OVERPRODUCTION_RATIO, ok: str = HEALTHY_STATUS) -> Column:
    """Either alert rule holds."""
    return is_overproduction(ratio) | is_status_fault(ok)


def anomaly_type(ratio: float = OVERPRODUCTION_RATIO) -> Column:
    """``overproduction`` when that rule holds (it wins over a fault), else ``equipment_fault``."""
    return F.when(is_overproduction(ratio), F.lit(OVERPRODUCTION)).otherwise(F.lit(EQUIPMENT_FAULT))


def anomaly_description() -> Column:
    """``Status: `` and the status; null when the status is null."""
    return F.concat(F.lit("Status: "), F.col("equipment_status"))


def is_overconsumption(ratio: float = OVERPRODUCTION_RATIO) -> Column:
    """``consumption > ratio * production``, strictly; null operands never qualify."""
    return F.coalesce(F.col("consumption") > F.lit(ratio) * F.col("production"), F.lit(False))


def outside_band(c: Column | str, low: float, high: float) -> Column:
    """True when a value lies outside ``[low, high]``; false when it is null."""
    c = _col(c)
    return F.coalesce((c < F.lit(low)) | (c > F.lit(high)), F.lit(False))
