"""Landed bulk-import files: every record of every file, and a typed table per import type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.sources.tables import load_table

MARK = "\x1e"
HEADER_TYPE = (r"(?i):\s*(String|Boolean|Integer|Int|Long|Number|List|Enumeration|Subnets|Date|Required|Optional)\b.*$")

# Columns and types of each import layout.
LAYOUTS = {
    "networkdevicegroups": {"name": "string", "description": "string", "type": "string", "is_root": "boolean"},
    "networkdevices": {
        "name": "string", "description": "string", "ip_address": "string", "network_device_groups": "string",
        "authentication_protocol": "string", "snmp_version": "string", "snmp_polling_interval": "int",
        "sga_pac_issue_date": "string", "tacacs_connect_mode_options": "string", "coaport": "int"},
    "internalusers": {
        "user_name": "string", "first_name": "string", "last_name": "string", "email": "string", "user_details": "string",
        "enable_user": "boolean", "user_identity_groups": "string", "expiry_date": "date"},
    "endpoints": {
        "macaddress": "string", "endpointpolicy": "string", "identitygroup": "string", "description": "string",
        "user_name": "string", "staticassignment": "boolean", "staticgroupassignment": "boolean"},
    "sgts": {"icon": "int", "name": "string", "value": "int", "description": "string"},
    "trustsec-matrix": {"source_sgt": "string", "destination_sgt": "string", "sgacl_name": "string", "rule_status": "string"},
}


def split_outside_quotes(text: Column, separator: str) -> Column:
    """The pieces of ``text`` between matches of ``separator`` that stand outside double quotes."""
    pieces = F.split(F.replace(text, F.lit(MARK), F.lit(MARK + "0")), '"')
    cut = F.transform(pieces, lambda p, i: F.when(i % 2 == 0, F.regexp_replace(p, separator, MARK + "1")).otherwise(p))
    return F.transform(F.split(F.array_join(cut, '"'), MARK + "1"), lambda p: F.replace(p, F.lit(MARK + "0"), F.lit(MARK)))


def _unquoted(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(r'(?s)^".*"\z') & (F.length(field) > 1), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _plain_name(header: Column) -> Column:
    """``SNMP:Polling Interval:Integer:600-86400 seconds`` -> ``snmp_polling_interval``."""
    name = F.regexp_replace(F.regexp_replace(header, HEADER_TYPE, ""), r"\(.*?\)", "")
    return F.btrim(F.regexp_replace(F.lower(name), "[^0-9a-z]+", "_"), F.lit("_"))


def _computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns``, computed once per row however often later steps name them.

    The optimizer would copy a long expression to each place that uses it, but not through a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def import_records(files: DataFrame) -> DataFrame:
    """One row per record of the CSV text in ``content``, its values by plain column name.

    Line ends may be LF, CRLF or CR; quoted fields may hold commas, quotes and
    line breaks; blank lines don't count.  ``record_no`` counts from 1 after the
    header.  No record is dropped: a malformed one has a ``reason`` (an open quote, a wrong
    number of fields, or a required value that is empty) and its text in
    ``record``.  A repeated column name gets its position appended (``name#3``).
    Files that are null, empty or hold only a header have no records.
    """
    text = F.regexp_replace("content", "^\ufeff", "")
    found = _computed(files.select("file_id", "import_type", "file_name", "content"), records=F.filter(
        split_outside_quotes(text, r"\r\n|\n|\r"), lambda r: F.trim(r) != "")).drop("content")
    headed = _computed(found, header=F.transform(split_outside_quotes(F.get("records", F.lit(0)), ","), _unquoted))
    plain = _computed(headed, plain=F.transform("header", _plain_name))
    named = _computed(
        plain, needed=F.transform("header", lambda h: h.rlike(r"(?i):\s*Required\b")),
        names=F.transform("plain", lambda n, i: F.when(F.array_position("plain", n) <= i, F.concat(
            n, F.lit("#"), (i + 1).cast("string"))).otherwise(n)))
    rows = named.select("file_id", "import_type", "file_name", "names", "needed",
                        F.posexplode(F.slice("records", F.lit(2), F.size("records"))).alias("at", "record"))
    rows = _computed(rows, values=F.transform(split_outside_quotes(F.col("record"), ","), _unquoted))
    filled = F.transform("names", lambda n, i: F.get("values", i))
    empty = F.filter("names", lambda n, i: F.get("needed", i) & (F.coalesce(F.trim(F.get("values", i)), F.lit("")) == ""))
    counts = F.concat(F.size("values").cast("string"), F.lit(" fields instead of "), F.size("names").cast("string"))
    reason = (F.when((F.length("record") - F.length(F.replace("record", F.lit('"'), F.lit("")))) % 2 == 1, F.lit("open quote"))
              .when(F.size("values") != F.size("names"), counts)
              .when(F.size(empty) > 0, F.concat(F.lit("no value for "), F.array_join(empty, ", "))))
    return rows.select("file_id", "import_type", "file_name", (F.col("at") + 1).alias("record_no"),
                       F.map_from_arrays("names", filled).alias("fields"), reason.alias("reason"), "record")


def import_table(records: DataFrame, import_type: str) -> DataFrame:
    """The well-formed records of one import type with the typed columns of its layout.

    Empty text and values that their type can't hold are null.
    """
    def typed(name: str, kind: str) -> Column:
        value = F.nullif(F.trim(F.try_element_at("fields", F.lit(name))), F.lit(""))
        if kind == "date":
            return F.try_to_timestamp(value, F.lit("MM/dd/yyyy")).cast("date").alias(name)
        return value.try_cast(kind).alias(name)
    return records.where((F.col("import_type") == import_type) & F.col("reason").isNull()).select(
        "file_id", "record_no", *[typed(*column) for column in LAYOUTS[import_type].items()])


def import_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """All records of the landed bulk-import files."""
    return import_records(load_table(spark, root, "import_files"))
