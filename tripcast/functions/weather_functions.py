"""Column expressions over landed weather documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.schemas import WEATHER_DOCUMENT_SCHEMA

# Weather categories of the dimension table: the label for clear skies, the
# label for the wet conditions listed below, and the label for everything else.
CATEGORY_CLEAR = "Clair"
CATEGORY_WET = "Pluvieux/Orageux"
CATEGORY_OTHER = "Autre"
WET_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")

# Weather groups of the reports: clear, rainy (the wet conditions), snowy, other.
GROUP_CLEAR = "Clear"
GROUP_RAINY = "Rainy"
GROUP_SNOWY = "Snowy"
GROUP_OTHER = "Other"


# Only standard JSON counts: no single quotes, no bare NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# First and last second of the years a timestamp can show.
TIMESTAMP_SECONDS = (-62_135_596_800, 253_402_300_799)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(body: str | Column) -> Column:
    """True for a NULL, empty or white-space-only text."""
    b = _col(body)
    return b.isNull() | b.rlike(r"^\s*$")


def is_one_json_object(body: str | Column) -> Column:
    """True when the text is exactly one complete JSON object.

    The parser stops at the end of the value it reads, so content after the
    object could pass. Within an array, whatever does not close the array is
    rejected; within an object, whatever does not close that. A text that holds
    one element in both is one object.
    """
    b = _col(body)
    values = F.from_json(F.concat(F.lit("["), b, F.lit("]")), T.ArrayType(T.StringType()), STRICT_JSON)
    member = F.from_json(F.concat(F.lit('{"x": '), b, F.lit("}")), "x string", STRICT_JSON).getField("x")
    return F.coalesce(b.rlike(r"^\s*\{") & (F.size(values) == 1) & member.isNotNull(), F.lit(False))


def parse_document(body: str | Column) -> Column:
    """The declared document fields; a text that is not one object gives NULLs."""
    b = _col(body)
    return F.when(is_one_json_object(b), F.from_json(b, WEATHER_DOCUMENT_SCHEMA, STRICT_JSON))


def observation_time(dt: str | Column) -> Column:
    """Epoch seconds as a timestamp; NULL outside the years 1 to 9999."""
    seconds = _col(dt)
    return F.when(seconds.between(*TIMESTAMP_SECONDS), F.timestamp_seconds(F.least(seconds, F.lit(TIMESTAMP_SECONDS[1]))))


def first_condition(weather: str | Column) -> Column:
    """``main`` of the first element of the ``weather`` array, NULL if absent."""
    return F.get(_col(weather), 0).getField("main")


def weather_category(condition: str | Column) -> Column:
    """Category of a condition; anything unlisted, ``Snow`` and NULL are ``Autre``."""
    c = _col(condition)
    return (
        F.when(c == "Clear", CATEGORY_CLEAR)
        .when(c.isin(*WET_CONDITIONS), CATEGORY_WET)
        .otherwise(CATEGORY_OTHER)
    )


def weather_group(condition: str | Column) -> Column:
    """Report group of a condition; NULL stays NULL."""
    c = _col(condition)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c == "Clear", GROUP_CLEAR)
        .when(c.isin(*WET_CONDITIONS), GROUP_RAINY)
        .when(c == "Snow", GROUP_SNOWY)
        .otherwise(GROUP_OTHER)
    )


def wind_band(speed: str | Column) -> Column:
    """``<5 m/s``, ``5-10 m/s`` (both ends included) or ``>10 m/s``; NULL stays NULL."""
    s = _col(speed)
    return F.when(s < 5, "<5 m/s").when(s <= 10, "5-10 m/s").when(s > 10, ">10 m/s")
