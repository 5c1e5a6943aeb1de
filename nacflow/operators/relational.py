"""Relational building blocks: latest rows, winners per key, paging, top-k,
top-percent with ties, conditional pivots, column widths, exact medians,
unions of differing frames and skew-safe ranks within groups.

All of them are expressed so that Catalyst can plan partial (map-side)
aggregation and avoid single-partition windows over whole tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nacflow.session import materialize


def _cols(cols) -> list:
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def latest_with_ties(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows whose ``ts`` equals their key's maximum; ties all stay, NULL keys drop.

    Implemented as an aggregate joined back on (key, ts) rather than a window,
    so a hot key is pre-aggregated map-side and the join spreads by both columns.
    """
    keyed = df.filter(F.col(key).isNotNull())
    latest = keyed.groupBy(key).agg(F.max(ts).alias(ts))
    return keyed.join(latest, [key, ts], "left_semi")


def top_k(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """First ``n`` rows by ``order``; planned as TakeOrderedAndProject (per-task top-n)."""
    return df.orderBy(*order).limit(n)


def page(df: DataFrame, order: Sequence[Column], offset: int, size: int,
         position: str = "position") -> DataFrame:
    """Skip ``offset`` rows in ``order`` and take ``size``; adds a 1-based position.

    Each task keeps only its best ``offset + size`` rows; the position is
    numbered on the bounded page only.
    """
    taken = df.orderBy(*order).offset(offset).limit(size)
    w = Window.orderBy(*order)
    return taken.withColumn(position, (F.row_number().over(w) + F.lit(offset)).cast("bigint"))


def kth_largest(df: DataFrame, col: str, k_expr: Column) -> DataFrame:
    """One-row frame holding the k-th largest non-NULL value of ``col``.

    Works on the value histogram (one row per distinct value, pre-aggregated
    map-side), so the window runs over distinct values, not over all rows.
    """
    hist = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(col).desc()
    running = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (hist.withColumn("_above", F.sum("_n").over(running))
              .withColumn("_total", F.sum("_n").over(everything)))
    return ranked.filter(F.col("_above") >= k_expr).agg(F.max(col).alias("threshold"))


def top_percent_with_ties(df: DataFrame, col: str, percent: float) -> DataFrame:
    """Rows whose ``col`` is at least the k-th largest value, k = ceil(n * percent / 100)."""
    k = F.ceil(F.col("_total") * F.lit(percent) / F.lit(100))
    threshold = kth_largest(df, col, k)
    return df.filter(F.col(col) >= threshold.scalar())


def count_if_columns(cond_by_name: dict[str, Column]) -> list[Column]:
    """``count_if`` aggregates named after their keys (a pivot with fixed values)."""
    return [F.count_if(cond).alias(name) for name, cond in cond_by_name.items()]


def pivot_counts(df: DataFrame, keys, col: str, values: dict[str, str]) -> DataFrame:
    """One count column per listed value; empty cells are 0, never NULL."""
    return df.groupBy(*_cols(keys)).agg(
        *count_if_columns({name: F.col(col) == F.lit(v) for name, v in values.items()}))


def column_widths(df: DataFrame, columns: Sequence[str] | None = None,
                  name_col: str = "column_name", value_col: str = "max_length") -> DataFrame:
    """Longest value (in characters) of each text column, measured in one scan."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    widths = df.agg(*[F.max(F.length(c)).cast("int").alias(c) for c in columns])
    return widths.unpivot([], list(columns), name_col, value_col)


def histogram_medians(hist: DataFrame, keys, value: str, count: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Middle values per key from (key, value, count) rows in one pipeline.

    Rows with a NULL ``value`` stay in (so ``extra`` aggregates such as sums
    of other counts see them) but do not count toward the median.  The window
    and the final aggregate share the same clustering, so after the
    histogram's shuffle there is one more exchange by key and no join.
    """
    keys = _cols(keys)
    weight = F.when(F.col(value).isNotNull(), F.col(count)).otherwise(F.lit(0))
    running = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    h = (hist.withColumn("_w", weight).withColumn("_cum", F.sum("_w").over(running))
         .withColumn("_tot", F.sum("_w").over(whole)))
    lo_pos = F.floor((F.col("_tot") + 1) / 2)
    hi_pos = F.floor(F.col("_tot") / 2) + 1
    usable = F.col(value).isNotNull() & (F.col("_w") > 0)
    return h.groupBy(*keys).agg(
        F.min(F.when(usable & (F.col("_cum") >= lo_pos), F.col(value))).alias("_lo"),
        F.min(F.when(usable & (F.col("_cum") >= hi_pos), F.col(value))).alias("_hi"),
        F.max("_tot").alias("_count"), *extra)


def median_half_up(lo: str = "_lo", hi: str = "_hi") -> Column:
    """Median of two middle integers, rounded half-up to a whole number."""
    return F.floor((F.col(lo) + F.col(hi) + 1) / 2).cast("bigint")


def project(df: DataFrame, show: Sequence[str] | None = None,
            hide: Sequence[str] | None = None, noid: bool = False) -> DataFrame:
    """Keep ``show`` columns or drop ``hide`` columns (exact names; unknown names ignored)."""
    if show and hide:
        raise ValueError("show and hide cannot be combined")
    if show:
        df = df.select(*[c for c in show if c in df.columns])
    elif hide:
        df = df.drop(*[c for c in hide if c in df.columns])
    if noid and "id" in df.columns:
        df = df.drop("id")
    return df


def browse(df: DataFrame, columns: Sequence[str] | None = None,
           order: Sequence[Column] = (), limit: int | None = None) -> DataFrame:
    """Plain listing: select, order, optional limit."""
    out = df.select(*columns) if columns else df
    if order:
        out = out.orderBy(*order)
    if limit is not None:
        out = out.limit(limit)
    return out


def union_records(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames whose columns differ; a missing column is NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def rank_within(df: DataFrame, key: str, order: Sequence[str], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Dense 1-based position of each row within its ``key`` group by ``order``.

    Safe for hot keys: rows are range-partitioned on (key, order), so one
    large group spreads over several tasks.  The partitioned rows are written
    once, because a second range shuffle may sample other bounds.  Each part
    numbers its own rows per key, and a small table of per-(key, part) counts
    gives it the number of rows of that key in earlier parts.  ``order`` must be
    unique within a key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, key, *order).withColumn("_part", F.spark_partition_id()), "ranks")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", key).orderBy(*order)))
    counts = ranged.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(before.select(key, "_part", "_offset"), [key, "_part"], "inner")
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
