"""Duration bands of the trip reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_band_quarters(minutes: Column) -> Column:
    """Four bands: below 5, [5, 15), [15, 30), 30 and over; NULL stays NULL."""
    return (
        F.when(minutes < 5, "<5 min")
        .when(minutes < 15, "5-15 min")
        .when(minutes < 30, "15-30 min")
        .when(minutes >= 30, ">=30 min")
    )


def duration_band_tipping(minutes: Column) -> Column:
    """Three bands: below 10, [10, 40], above 40; NULL stays NULL."""
    return (
        F.when(minutes < 10, "<10 min")
        .when(minutes <= 40, "10-40 min")
        .when(minutes > 40, ">40 min")
    )
