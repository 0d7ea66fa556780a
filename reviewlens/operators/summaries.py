"""Generic summaries: ranked counts, top-k, complete cross tables, profiles."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def ranked(df: DataFrame, order: list[Column], rank_name: str = "rank", limit: int | None = None) -> DataFrame:
    """Add a 1-based rank by ``order`` (which must be a total order).

    ``df`` is an aggregate (one row per group).  With ``limit``, Spark keeps a
    distributed top-k before numbering the few remaining rows.
    """
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    return df.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def counted_ranked(df: DataFrame, key: str, count_name: str, rank_name: str = "rank",
                   limit: int | None = None) -> DataFrame:
    """Count rows per ``key`` (null is a group) and rank by count desc, key asc, nulls last."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(key).asc_nulls_last()]
    return ranked(counts, order, rank_name, limit).select(key, count_name, rank_name)


def distinct_values(df: DataFrame, key: str, position: str = "position") -> DataFrame:
    """Distinct non-null values of ``key`` with their rank in ascending order."""
    values = df.where(F.col(key).isNotNull()).select(key).distinct()
    return ranked(values, [F.col(key).asc()], position)


def complete_grid(counts: DataFrame, row_key: str, col_key: str, value: str, domain: list) -> DataFrame:
    """Long cross table over every occurring (row value, column value) pair, 0 where absent.

    ``counts`` holds one row per occurring pair.  ``domain`` lists the values
    the column key may take (a short, known list such as the agents or the
    outcomes); values that do not occur are left out.  One aggregation spreads
    the counts over the domain, so neither a cross join nor a driver-side pass
    over the data is needed.
    """
    col_type = dict(counts.dtypes)[col_key]
    sums = [
        F.sum(F.when(F.col(col_key) == F.lit(v).cast(col_type), F.col(value))).alias(f"_c{i}")
        for i, v in enumerate(domain)
    ]
    wide = counts.groupBy(row_key).agg(*sums)
    cells = F.array(*[
        F.struct(F.lit(v).cast(col_type).alias(col_key),
                 F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("bigint").alias(value))
        for i, v in enumerate(domain)
    ])
    long = wide.select(row_key, F.inline(cells))
    # The grid has one row per row value times column value: small, so one
    # window over each column value finds the values that occur.
    occurs = F.max(F.col(value)).over(Window.partitionBy(col_key))
    return long.withColumn("_occurs", occurs).where(F.col("_occurs") > 0).drop("_occurs")


def crosstab(df: DataFrame, row_key: str, col_key: str, value: str, domain: list) -> DataFrame:
    """Count rows per (row_key, col_key), null keys dropped, over every occurring pair."""
    df = df.where(F.col(row_key).isNotNull() & F.col(col_key).isNotNull())
    counts = df.groupBy(row_key, col_key).agg(F.count(F.lit(1)).alias(value))
    return complete_grid(counts, row_key, col_key, value, domain)


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Row count, column count, column names and likely key columns of a table."""
    columns = df.columns
    keys = [c for c in columns if c == "id" or c.endswith("_id")]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        "row_count",
        F.lit(len(columns)).cast("bigint").alias("column_count"),
        F.array(*[F.lit(c) for c in columns]).cast("array<string>").alias("columns"),
        F.array(*[F.lit(c) for c in keys]).cast("array<string>").alias("key_candidates"),
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def exact_percentiles(df: DataFrame, group: str, value: str, shares: dict[str, float], count: str, width: float) -> DataFrame:
    """Per ``group`` the number of non-null values as ``count``, and exact percentiles as the columns that ``shares`` names.

    Between two values a percentile is interpolated.  Values are counted in ranges of ``width``; only the
    ranges that hold a wanted rank are sorted, each on its own, so no task sees all values of a group.
    """
    ranges = df.groupBy(group, F.floor(F.col(value) / width).alias("_range")).agg(F.count(value).alias("_n"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.select(group, "_range", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           F.sum("_n").over(Window.partitionBy(group)).alias("_all"))
    wanted = {name: share * (F.col("_all") - 1) for name, share in shares.items()}
    holds = [(F.ceil(at) >= F.col("_before")) & (F.floor(at) < F.col("_before") + F.col("_n")) for at in wanted.values()]
    of_range = F.row_number().over(Window.partitionBy(group, "_range").orderBy(value))
    rows = df.withColumn("_range", F.floor(F.col(value) / width)).join(placed.where(reduce(or_, holds)), [group, "_range"])
    numbered = rows.withColumn("_rank", F.col("_before") + of_range - 1)

    def at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("_rank") == rank, F.col(value)))

    found = numbered.groupBy(group).agg(*[
        (at_rank(F.floor(at)) + (at_rank(F.ceil(at)) - at_rank(F.floor(at))) * F.max(at - F.floor(at))).alias(name) for name, at in wanted.items()])
    return ranges.groupBy(group).agg(F.sum("_n").alias(count)).join(found, group, "left")
