"""File exports for tools outside the cluster.

CSV: one header row per part file, minimal quoting (only fields holding the
separator, a quote or a line break are quoted; inner quotes are doubled),
NULL as an empty field, timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.
JSON lines: one object per record with NULL fields kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": TS_FORMAT,
    "timestampNTZFormat": TS_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV folder back with every column as text.

    An unquoted empty field is NULL and a quoted empty field (``""``) is the
    empty string, so NULL and empty text survive the round trip.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (spark.read.schema(schema)
            .options(header="true", quote='"', escape='"', multiLine="true", nullValue="\u0000",
                     emptyValue="", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            .csv(path))


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("ignoreNullFields", "false").option("timestampNTZFormat", TS_FORMAT) \
        .option("timestampFormat", TS_FORMAT).json(path)
