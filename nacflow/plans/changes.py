"""What changed in fetched REST documents, field by field."""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from nacflow.operators.ordered import earlier, in_parts

CHANGE = StructType().add("field", StringType()).add("old_value", StringType()).add("new_value", StringType())


def leaves(document: str) -> dict[str, str]:
    """Path -> text of every plain value below the key that names the resource type; nulls are left out."""
    top = json.loads(document, parse_int=str, parse_float=str, parse_constant=str)
    found, open_nodes = {}, [("", value) for value in top.values()]
    while open_nodes:
        path, value = open_nodes.pop()
        if isinstance(value, (dict, list)):
            below = value.items() if isinstance(value, dict) else enumerate(value)
            open_nodes += [(f"{path}.{key}" if path else str(key), v) for key, v in below]
        elif value is not None:
            found[path] = str(value).lower() if isinstance(value, bool) else value
    return found


@F.pandas_udf(ArrayType(CHANGE))
def differences(before: pd.Series, after: pd.Series) -> pd.Series:
    def compare(old: str, new: str) -> list[dict]:
        was, is_now = leaves(old), leaves(new)
        return [{"field": f, "old_value": was.get(f), "new_value": is_now.get(f)}
                for f in sorted(was.keys() | is_now.keys()) if was.get(f) != is_now.get(f)]
    return pd.Series([compare(*pair) for pair in zip(before, after)], dtype=object)


def changed_fields(fetches: DataFrame, key: str, order: Sequence[str], body: str = "body",
                   partitions: int | None = None) -> DataFrame:
    """One row per field whose value differs from the same object's fetch before, with the later fetch's columns.

    ``body`` is a JSON object of any depth, wrapped in the name of its type, as
    ``{"ERSEndPoint": {...}}``.  A field is the path to a plain value, its keys
    joined by dots and list elements counted from 0.  Absent and null are the
    same, and so are values of equal text; the order of keys doesn't matter.
    An object's first fetch gives no rows.  Bodies that aren't JSON objects, such as
    error pages, and rows without a key are passed over.  ``order`` must be unique per object.

    An object fetched very often is spread over several tasks, and only bodies
    whose text changed are parsed.
    """
    usable = fetches.where(F.col(key).isNotNull() & F.ltrim(body).startswith("{") & F.try_parse_json(body).isNotNull())
    parts = in_parts(usable, [key], order, partitions)
    paired = earlier(parts, [key], order, previous_body=("last", F.col(body)))
    kept = [c for c in fetches.columns if c != body]
    return (paired.where(F.col("previous_body") != F.col(body))
            .select(*kept, F.explode(differences("previous_body", body)).alias("change")).select(*kept, "change.*"))
