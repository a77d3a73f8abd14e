"""Column builders: pure expressions that run inside whole-stage code generation."""

from gridlens.functions.calendar import (
    daily_factor,
    date_start,
    hour_of_day,
    hour_start,
    is_weekend,
    month_start,
    season_factor,
    truncate_ms,
    utc_date,
    weekend_factor,
)
from gridlens.functions.measures import (
    bin_edge,
    bin_index,
    derived_status,
    efficiency,
    expected_frequency,
    forecasted_production,
    nan_to_null,
    net_balance,
    non_negative,
    voltage_deviation,
)
from gridlens.functions.parsing import empty_to_null, parse_local_timestamp, parse_number
from gridlens.functions.rules import (
    anomaly_description,
    anomaly_type,
    is_anomalous,
    is_overconsumption,
    is_overproduction,
    is_status_fault,
    outside_band,
)
from gridlens.functions.text import format_measure, format_percent, rank_label, region_normal_form

__all__ = [
    "anomaly_description",
    "anomaly_type",
    "bin_edge",
    "bin_index",
    "daily_factor",
    "derived_status",
    "date_start",
    "efficiency",
    "empty_to_null",
    "expected_frequency",
    "format_measure",
    "format_percent",
    "forecasted_production",
    "hour_of_day",
    "hour_start",
    "is_anomalous",
    "is_overconsumption",
    "is_overproduction",
    "is_status_fault",
    "is_weekend",
    "month_start",
    "nan_to_null",
    "net_balance",
    "non_negative",
    "outside_band",
    "parse_local_timestamp",
    "parse_number",
    "rank_label",
    "region_normal_form",
    "season_factor",
    "truncate_ms",
    "utc_date",
    "voltage_deviation",
    "weekend_factor",
]
