"""Landed REST response bodies to tables.

Response bodies come in several shapes: paged ``SearchResult`` lists, a
``response`` list, a bare list, single ``{TypeName: {...}}`` documents,
name/value ``OperationResult`` version documents, and error bodies.  These
jobs flatten them into resource rows, replace list entries by their detail
documents, count configured objects per type, extract software versions,
and export or snapshot the flattened rows.

Raw JSON elements are kept as strings (``from_json`` keeps nested objects as
their JSON text), so one parse handles every resource type without a
per-type schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nacflow.session import run_folder
from nacflow.sinks.files import read_csv_text, write_csv
from nacflow.sources.tables import load_table

WRAPPERS = ["SearchResult", "OperationResult", "ERSResponse"]
RESOURCE_COLUMNS = ["host", "resource_type", "id", "name", "description"]


def responses(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "ers_responses")


def usable_bodies(df: DataFrame) -> DataFrame:
    """Status-200 responses whose body parses as JSON, repeated fetches counted once."""
    return (df.filter((F.col("status") == 200) & F.try_parse_json("body").isNotNull())
            .dropDuplicates(["host", "url", "body"]))


def resource_elements(bodies: DataFrame) -> DataFrame:
    """One row per listed resource element (raw JSON text), whatever the body shape."""
    page = F.from_json("body", "struct<SearchResult: struct<resources: array<string>>>")
    wrapped = F.from_json("body", "struct<response: array<string>>")
    bare = F.when(F.ltrim("body").startswith("["), F.from_json("body", "array<string>"))
    top = F.when(F.ltrim("body").startswith("{"), F.from_json("body", "map<string,string>"))
    only_key, only_value = F.get(F.map_keys(top), 0), F.get(F.map_values(top), 0)
    single = F.when((F.size(top) == 1) & ~only_key.isin(*WRAPPERS) & F.ltrim(only_value).startswith("{"),
                    F.array(only_value))
    elements = F.coalesce(page["SearchResult"]["resources"], wrapped["response"], bare, single)
    return bodies.select("host", "resource_type", "url", "fetched_at",
                         F.explode(elements).alias("element"))


def flatten(elements: DataFrame) -> DataFrame:
    """Resource rows: id, name (or hostname) and description; link fields dropped."""
    def g(path):
        return F.get_json_object("element", path)

    return elements.select(
        "host", "resource_type", g("$.id").alias("id"),
        F.coalesce(g("$.name"), g("$.hostname")).alias("name"),
        g("$.description").alias("description")).distinct()


def flatten_resources(df: DataFrame) -> DataFrame:
    return flatten(resource_elements(usable_bodies(df)))


def ers_flatten_resources(spark: SparkSession, root: str) -> DataFrame:
    """Every landed REST body flattened into resource rows."""
    return flatten_resources(responses(spark, root))


_ELEMENTS_SQL = """
WITH b AS (SELECT DISTINCT host, url, body, resource_type FROM ers_responses
           WHERE status = 200 AND json_valid(body)),
e AS (
  SELECT host, resource_type, unnest(CASE
      WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
      WHEN json_type(body, '$.SearchResult.resources') = 'ARRAY' THEN json_extract(body, '$.SearchResult.resources[*]')
      WHEN json_type(body, '$.response') = 'ARRAY' THEN json_extract(body, '$.response[*]')
      WHEN json_type(body) = 'OBJECT' AND len(json_keys(body)) = 1
           AND json_keys(body)[1] NOT IN ('SearchResult', 'OperationResult', 'ERSResponse')
           AND json_type(json_extract(body, '$.' || json_keys(body)[1])) = 'OBJECT'
        THEN [json_extract(body, '$.' || json_keys(body)[1])]
      ELSE [] END) AS element
  FROM b)
"""

ERS_FLATTEN_RESOURCES_SQL = _ELEMENTS_SQL + """
SELECT DISTINCT host, resource_type, json_extract_string(element, '$.id') AS id,
       coalesce(json_extract_string(element, '$.name'), json_extract_string(element, '$.hostname')) AS name,
       json_extract_string(element, '$.description') AS description
FROM e
"""

DETAIL_SCHEMA = (
    "struct<NetworkDevice: struct<id: string, name: string, profileName: string, coaPort: int, "
    "authenticationSettings: struct<networkProtocol: string>, "
    "NetworkDeviceIPList: array<struct<ipaddress: string, mask: int>>, NetworkDeviceGroupList: array<string>>>")


def network_device_details(df: DataFrame, drop_id: bool = False) -> DataFrame:
    """Listed network devices replaced by their fetched detail documents.

    Listed ids and details are joined on (host, id); listed ids without a
    detail document are left out.  ``drop_id`` removes the id column, as for
    payloads that are posted back to another deployment.
    """
    bodies = usable_bodies(df)
    listed = (resource_elements(bodies.filter(F.col("resource_type") == "networkdevice")
                                .filter(F.col("body").contains('"SearchResult"')))
              .select("host", F.get_json_object("element", "$.id").alias("id")).distinct())
    doc = F.from_json("body", DETAIL_SCHEMA)["NetworkDevice"]
    details = (bodies.select("host", "fetched_at", doc.alias("d")).filter(F.col("d").isNotNull()
                                                                        & F.col("d.id").isNotNull())
               .groupBy("host", F.col("d.id").alias("id")).agg(F.max_by("d", F.struct("fetched_at")).alias("d")))
    out = listed.join(details, ["host", "id"], "inner").select(
        "host", "id", F.col("d.name").alias("name"), F.col("d.profileName").alias("profile_name"),
        F.col("d.coaPort").alias("coa_port"),
        F.col("d.authenticationSettings.networkProtocol").alias("network_protocol"),
        F.transform("d.NetworkDeviceIPList",
                    lambda x: F.concat(x["ipaddress"], F.lit("/"), x["mask"].cast("string"))).alias("ip_addresses"),
        F.col("d.NetworkDeviceGroupList").alias("device_groups"))
    return out.drop("id") if drop_id else out


def ers_resource_details(spark: SparkSession, root: str) -> DataFrame:
    """Listed network devices replaced by their detail documents, as typed columns."""
    return network_device_details(responses(spark, root))


ERS_RESOURCE_DETAILS_SQL = """
WITH b AS (SELECT DISTINCT host, url, body, resource_type FROM ers_responses
           WHERE status = 200 AND json_valid(body)),
l AS (SELECT DISTINCT host, unnest(json_extract_string(body, '$.SearchResult.resources[*].id')) AS id FROM b
      WHERE resource_type = 'networkdevice' AND json_type(body, '$.SearchResult.resources') = 'ARRAY'),
d AS (SELECT DISTINCT host, json_extract(body, '$.NetworkDevice') AS nd FROM b
      WHERE json_type(body, '$.NetworkDevice') = 'OBJECT')
SELECT l.host, l.id, json_extract_string(nd, '$.name') AS name,
       json_extract_string(nd, '$.profileName') AS profile_name,
       CAST(json_extract(nd, '$.coaPort') AS INTEGER) AS coa_port,
       json_extract_string(nd, '$.authenticationSettings.networkProtocol') AS network_protocol,
       [json_extract_string(x, '$.ipaddress') || '/' || json_extract_string(x, '$.mask')
        FOR x IN json_extract(nd, '$.NetworkDeviceIPList[*]')] AS ip_addresses,
       json_extract_string(nd, '$.NetworkDeviceGroupList[*]') AS device_groups
FROM l JOIN d ON l.host = d.host AND l.id = json_extract_string(d.nd, '$.id')
"""


def resource_counts(df: DataFrame) -> DataFrame:
    """Declared object count per (host, resource_type), with a note for failures."""
    ok = F.col("status") == 200
    parsed = F.try_parse_json("body").isNotNull()
    total = F.from_json("body", "struct<SearchResult: struct<total: bigint>>")["SearchResult"]["total"]
    listed = F.coalesce(
        F.size(F.from_json("body", "struct<response: array<string>>")["response"]),
        F.when(F.ltrim("body").startswith("["), F.size(F.from_json("body", "array<string>"))))
    listed = F.when(listed >= 0, listed)
    top = F.when(F.ltrim("body").startswith("{"), F.from_json("body", "map<string,string>"))
    single = top.isNotNull() & total.isNull() & ~F.map_contains_key(top, "response")
    agg = df.groupBy("host", "resource_type").agg(
        F.max(F.when(ok & parsed, total)).alias("_pages"),
        F.max(F.when(ok & parsed, listed)).alias("_lists"),
        F.max(F.when(ok & parsed & single, F.lit(1))).alias("_single"),
        F.bool_or(ok).alias("_ok"), F.bool_or(F.col("status") == 404).alias("_404"))
    return agg.select(
        "host", "resource_type",
        F.coalesce("_pages", "_lists", "_single", F.lit(0)).cast("bigint").alias("total"),
        F.when(F.col("_ok"), F.lit(None).cast("string")).when(F.col("_404"), "not configured")
        .otherwise("failed").alias("note"))


def ers_resource_counts(spark: SparkSession, root: str) -> DataFrame:
    """Declared object count per resource type and host, with failure notes."""
    return resource_counts(responses(spark, root))


ERS_RESOURCE_COUNTS_SQL = """
WITH r AS (SELECT *, status = 200 AND json_valid(body) AS good FROM ers_responses)
SELECT host, resource_type,
       CAST(coalesce(
         max(CASE WHEN good THEN CAST(json_extract(body, '$.SearchResult.total') AS BIGINT) END),
         max(CASE WHEN good AND json_type(body, '$.response') = 'ARRAY' THEN json_array_length(body, '$.response')
                  WHEN good AND json_type(body) = 'ARRAY' THEN json_array_length(body) END),
         max(CASE WHEN good AND json_type(body) = 'OBJECT' AND json_extract(body, '$.SearchResult.total') IS NULL
                       AND json_extract(body, '$.response') IS NULL THEN 1 END),
         0) AS BIGINT) AS total,
       CASE WHEN bool_or(status = 200) THEN NULL WHEN bool_or(status = 404) THEN 'not configured'
            ELSE 'failed' END AS note
FROM r GROUP BY host, resource_type
"""


def software_versions(df: DataFrame) -> DataFrame:
    """Version and patch level per appliance from name/value version documents."""
    values = F.from_json("body", "struct<OperationResult: struct<resultValue: "
                                 "array<struct<name: string, value: string>>>>")["OperationResult"]["resultValue"]
    docs = usable_bodies(df).select("host", "fetched_at", values.alias("kv")).filter(F.col("kv").isNotNull())
    latest = docs.groupBy("host").agg(F.max_by("kv", F.struct("fetched_at")).alias("kv"))

    def named(name: str) -> Column:  # its first entry; entries without a name are ignored
        return F.get(F.filter("kv", lambda entry: entry["name"] == name), F.lit(0))["value"]

    version, patch = named("version"), named("patch information")
    parts = F.split(version, r"\.")
    out = latest.select("host", version.alias("version"), patch.alias("patch"),
                        *[F.get(parts, i).try_cast("int").alias(n)
                          for i, n in enumerate(["major", "minor", "maintenance", "build"])])
    semver = F.concat_ws(".", F.col("major"), F.col("minor"), F.coalesce("patch", F.lit("0")))
    return out.withColumn("semver", F.when(F.col("major").isNotNull() & F.col("minor").isNotNull(), semver))


def node_versions(spark: SparkSession, root: str) -> DataFrame:
    """Software version, patch and semantic version per appliance."""
    return software_versions(responses(spark, root))


NODE_VERSIONS_SQL = """
WITH v AS (
  SELECT host, arg_max(body, fetched_at) AS body FROM ers_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body, '$.OperationResult.resultValue') = 'ARRAY'
  GROUP BY host),
kv AS (SELECT host,
         list_filter(json_extract(body, '$.OperationResult.resultValue[*]'),
                     lambda x: json_extract_string(x, '$.name') = 'version') AS vs,
         list_filter(json_extract(body, '$.OperationResult.resultValue[*]'),
                     lambda x: json_extract_string(x, '$.name') = 'patch information') AS ps
       FROM v),
t AS (SELECT host, json_extract_string(vs[1], '$.value') AS version, json_extract_string(ps[1], '$.value') AS patch
      FROM kv)
SELECT host, version, patch,
       TRY_CAST(split_part(version, '.', 1) AS INTEGER) AS major,
       TRY_CAST(split_part(version, '.', 2) AS INTEGER) AS minor,
       TRY_CAST(split_part(version, '.', 3) AS INTEGER) AS maintenance,
       TRY_CAST(split_part(version, '.', 4) AS INTEGER) AS build,
       split_part(version, '.', 1) || '.' || split_part(version, '.', 2) || '.' || coalesce(patch, '0') AS semver
FROM t
"""

RESOURCE_SCHEMA = StructType([StructField(c, StringType(), True) for c in RESOURCE_COLUMNS])


def snapshot_export(resources: DataFrame, path: str) -> None:
    """Write resource rows as one Parquet folder per resource type, replacing the previous snapshot."""
    resources.write.mode("overwrite").option("maxRecordsPerFile", 5_000_000).partitionBy("resource_type").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESOURCE_SCHEMA).parquet(path).select(*RESOURCE_COLUMNS)


def ers_snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the flattened resources as one folder per resource type and read it back."""
    path = run_folder(spark, "ers_snapshot")
    snapshot_export(flatten_resources(responses(spark, root)), path)
    return read_snapshot(spark, path)


ERS_SNAPSHOT_EXPORT_SQL = ERS_FLATTEN_RESOURCES_SQL


def resources_as_records(df: DataFrame, resource_type: str) -> tuple[DataFrame, list[str]]:
    """Elements of one resource type as key->JSON-text maps, plus the union of keys.

    The key list is metadata (one entry per distinct field name), so it is
    collected; the rows themselves stay distributed.
    """
    elements = resource_elements(usable_bodies(df.filter(F.col("resource_type") == resource_type)))
    records = elements.select("element").distinct().select(F.from_json("element", "map<string,string>").alias("m"))
    keys = [r[0] for r in records.select(F.explode(F.map_keys("m"))).distinct().collect()]
    keys = [k for k in keys if k != "link"]
    front = [k for k in ("id", "name", "description") if k in keys]
    return records, front + sorted(k for k in keys if k not in front)


def export_resources_csv(df: DataFrame, resource_type: str, path: str) -> list[str]:
    records, keys = resources_as_records(df, resource_type)
    write_csv(records.select(*[F.col("m")[k].alias(k) for k in keys]), path)
    return keys


def ers_resources_csv(spark: SparkSession, root: str, resource_type: str = "networkdevice") -> DataFrame:
    """Export one resource type to CSV with the union of keys as header and read it back."""
    path = run_folder(spark, "ers_csv")
    keys = export_resources_csv(responses(spark, root), resource_type, path)
    return read_csv_text(spark, path, keys)
