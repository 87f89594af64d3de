"""Profile of the field paths of landed weather documents.

Each document is walked once, to any depth, by a small Python function over
Arrow batches: built-in expressions would need one plan step per nesting level
and drop members whose name repeats. It returns a document's different paths
and kinds only; counting and merging them are ordinary aggregations per path.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.weather_functions import is_one_json_object

KINDS = {bool: "boolean", int: "integer", float: "number", str: "string", list: "array"}


class Members(list):
    """An object's (name, value) pairs, repeated names included."""


def document_fields(body: str) -> list[dict]:
    """The different (path, kind) pairs of a JSON object; a null value has no kind."""
    found, todo = set(), [("", json.loads(body, object_pairs_hook=Members, strict=False))]
    while todo:
        path, value = todo.pop()
        if isinstance(value, Members):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value]
        elif isinstance(value, list):
            inner = [(f"{path}[]", v) for v in value]
        else:
            continue
        found.update((p, "object" if isinstance(v, Members) else KINDS.get(type(v))) for p, v in inner)
        todo += inner
    # A lone half of a surrogate pair is valid in JSON but has no UTF-8 form.
    return [{"path": path, "kind": kind} for path, kind in {(p.encode("utf-8", "replace").decode(), k) for p, k in found}]


def weather_field_profile(landed: DataFrame) -> DataFrame:
    """Per field path: documents with a non-null value there, and the kind of its values."""

    @F.pandas_udf("array<struct<path:string,kind:string>>")
    def fields_of(bodies: pd.Series) -> pd.Series:
        return bodies.map(document_fields)

    documents = landed.filter(is_one_json_object("body"))
    values = documents.select("file_name", F.explode(fields_of("body")).alias("field")).select("file_name", "field.*")
    per_path = values.groupBy("path").agg(
        F.count_distinct(F.when(F.col("kind").isNotNull(), F.col("file_name"))).alias("files"),
        F.collect_set("kind").alias("kinds"),
    )
    kinds = F.col("kinds")
    only_numbers = F.forall(kinds, lambda k: k.isin("integer", "number"))
    kind = (
        F.when(F.size(kinds) == 0, "null")
        .when(F.size(kinds) == 1, F.get(kinds, 0))
        .when(only_numbers, "number")
        .otherwise("mixed")
    )
    return per_path.select(F.col("path").alias("field_path"), F.col("files").cast("long"), kind.alias("kind"))
