"""Display forms of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlens.functions.text import format_measure, format_percent


def formatted_region_report(summary: DataFrame) -> DataFrame:
    """Regional summary as report text: ``1,234.57 MW``, ``229.94 V`` and ``116.41%``.

    Numbers are rounded half-to-even from their exact binary value; mean
    frequency is passed through unformatted.
    """
    return summary.select(
        "region",
        format_measure("avg_production", "MW").alias("avg_production"),
        format_measure("avg_consumption", "MW").alias("avg_consumption"),
        format_measure("avg_voltage", "V").alias("avg_voltage"),
        "avg_frequency",
        format_percent("efficiency_ratio").alias("efficiency"),
    )
