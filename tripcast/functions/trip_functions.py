"""Column expressions over trip records.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. Trip times arrive as ``timestamp_ntz`` wall-clock values;
the functions here read them as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes of the meter feed and their labels. Other codes have no label.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Distance bands of the fact table (the distance is in miles as recorded; the
# labels say km and no conversion is made).
DISTANCE_SHORT = "0-2 km"
DISTANCE_MEDIUM = "2-5 km"
DISTANCE_LONG = ">5 km"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_utc_timestamp(c: str | Column) -> Column:
    """A wall-clock time as the instant it names in UTC (session zone UTC)."""
    return _col(c).cast("timestamp")


def pickup_date(c: str | Column) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_col(c))


def trip_duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Drop-off minus pickup in minutes, each end cut to whole seconds.

    Zero and negative durations are kept.
    """
    return (F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))) / F.lit(60.0)


def hour_of_day(c: str | Column) -> Column:
    """Hour 0-23."""
    return F.hour(_col(c))


def day_of_week(c: str | Column) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(c))


def hour_start(c: str | Column) -> Column:
    """The time floored to the start of its hour."""
    return F.date_trunc("hour", _col(c))


def tip_percent(tip: str | Column, fare: str | Column) -> Column:
    """Tip as a percentage of the fare, rounded half-up to two places.

    A zero or NULL fare, or a NULL tip, gives NULL. Not clamped.
    """
    return F.round(F.try_divide(_col(tip), _col(fare)) * F.lit(100), 2)


def distance_bin(distance: str | Column) -> Column:
    """``0-2 km`` up to 2, ``2-5 km`` up to 5, else ``>5 km`` (NULL and NaN too)."""
    d = _col(distance)
    return F.when(d <= 2, DISTANCE_SHORT).when(d <= 5, DISTANCE_MEDIUM).otherwise(DISTANCE_LONG)


def payment_label(code: str | Column) -> Column:
    """Label of a payment type code; unknown codes and NULL give NULL."""
    c = _col(code)
    expr = None
    for k, label in PAYMENT_LABELS.items():
        expr = F.when(c == k, label) if expr is None else expr.when(c == k, label)
    return expr


def zone_text(zone_id: str | Column) -> Column:
    """Zone id as decimal text."""
    return _col(zone_id).cast("string")


def passes_trip_validation(passengers: str | Column, distance: str | Column) -> Column:
    """The cleaning predicate: passengers and distance above 0; NaN passes.

    It is NULL when either value is NULL, which a filter treats as false; kept
    as a plain comparison so that the Parquet scan can skip row groups by it.
    """
    return (_col(passengers) > 0) & (_col(distance) > 0)


def fails_trip_validation(passengers: str | Column, distance: str | Column) -> Column:
    """True exactly for the rows the cleaning predicate drops, NULLs included."""
    return ~F.coalesce(passes_trip_validation(passengers, distance), F.lit(False))


def trip_reject_reason(passengers: str | Column, distance: str | Column) -> Column:
    """Comma-joined names of the failing checks, NULL when the row passes."""
    bad_p = ~F.coalesce(_col(passengers) > 0, F.lit(False))
    bad_d = ~F.coalesce(_col(distance) > 0, F.lit(False))
    return (
        F.when(bad_p & bad_d, "passenger_count,trip_distance")
        .when(bad_p, "passenger_count")
        .when(bad_d, "trip_distance")
    )


def fill_passenger_count(c: str | Column) -> Column:
    """NULL or NaN becomes 0, then the fraction is dropped toward zero."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(0)).otherwise(x.cast("int")).cast("int")
