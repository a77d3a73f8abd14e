"""Arithmetic on the reading measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOMINAL_VOLTAGE = 230.0
NOMINAL_FREQUENCY = 50.0
MW_PER_HZ = 5000.0

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value is kept."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def finite_or_null(value: Column | str) -> Column:
    """NaN and infinite values become null."""
    value = nan_to_null(value)
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def efficiency(production: Column | str = "production", consumption: Column | str = "consumption") -> Column:
    """Row efficiency ``production / consumption``.

    Zero consumption with non-zero production gives +inf or -inf by the sign of
    production; 0/0 and null operands give null.  Averaging these values with
    ``avg`` follows IEEE arithmetic (+inf with -inf gives NaN).
    """
    p, c = _col(production), _col(consumption)
    by_sign = F.when(p > 0, F.lit(_INF)).when(p < 0, F.lit(-_INF))
    return F.when(c == 0, by_sign).otherwise(F.try_divide(p, c))


def net_balance(production: Column | str = "production", consumption: Column | str = "consumption") -> Column:
    """``production - consumption``; negative values are deficits."""
    return _col(production) - _col(consumption)


def voltage_deviation(voltage: Column | str = "avg_voltage", nominal: float = NOMINAL_VOLTAGE) -> Column:
    """Signed deviation from the nominal voltage."""
    return _col(voltage) - F.lit(nominal)


def expected_frequency(
    production: Column | str = "production",
    consumption: Column | str = "consumption",
    nominal: float = NOMINAL_FREQUENCY,
    mw_per_hz: float = MW_PER_HZ,
) -> Column:
    """Grid frequency implied by the imbalance: ``50 + (production - consumption) / 5000``."""
    return F.lit(nominal) + net_balance(production, consumption) / F.lit(mw_per_hz)


def non_negative(c: Column | str) -> Column:
    """Clamp a measure at 0.0; null stays null (``greatest`` would turn it into 0)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def hundredths(c: Column | str) -> Column:
    """A two-decimal measure as an exact integer count of hundredths."""
    return F.round(_col(c) * F.lit(100.0)).cast("long")


def bin_index(c: Column | str, width: float) -> Column:
    """Half-open bin ``floor(v / width)`` computed exactly on hundredths.

    Measures carry two decimals, so values sit on bin edges; dividing doubles
    would put some of them in the bin below.  Both the value and the width are
    taken as integer hundredths and divided with integer floor division.
    """
    width_h = int(round(width * 100))
    if width_h <= 0 or abs(width * 100 - width_h) > 1e-6:
        raise ValueError(f"bin width must be a positive multiple of 0.01, got {width}")
    v = hundredths(c)
    return ((v - F.pmod(v, F.lit(width_h))) / F.lit(width_h)).cast("long")


def bin_edge(index: Column | str, width: float) -> Column:
    """Lower edge of bin ``index`` for a width in hundredths, as a double."""
    width_h = int(round(width * 100))
    return (_col(index) * F.lit(width_h)).cast("double") / F.lit(100.0)


def derived_status(production: Column | str = "production", status: Column | str = "equipment_status") -> Column:
    """``outage`` when production is exactly 0, otherwise the reported status unchanged."""
    return F.when(_col(production) == 0, F.lit("outage")).otherwise(_col(status))


def forecasted_production(
    forecasted_consumption: Column | str = "forecasted_consumption",
    production: Column | str = "production",
    consumption: Column | str = "consumption",
    eps: float = 0.001,
) -> Column:
    """``forecasted_consumption * (production / (consumption + eps))``, with exactly this bracketing.

    Null when an operand is null or the denominator is 0.
    """
    share = F.try_divide(_col(production), _col(consumption) + F.lit(eps))
    return _col(forecasted_consumption) * share
