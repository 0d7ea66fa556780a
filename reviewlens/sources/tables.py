"""Reading the source tables and keeping complete local copies of them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.versions import latest_version, write_version

# The nine source tables of the study, in load order.
SOURCE_TABLES = (
    "repository",
    "pull_request",
    "pr_reviews",
    "pr_review_comments_v2",
    "pr_timeline",
    "pr_commit_details",
    "detector_results",
    "tagged_comments",
    "annotations",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named source table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


@dataclass
class Tables:
    """Lazily reads the named tables of one data folder, once per name."""

    spark: SparkSession
    base_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "base_dir"):
            raise AttributeError(name)
        return self[name]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (any Hadoop scheme)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete_copy(spark: SparkSession, path: str) -> bool:
    """A Parquet folder is complete when its writer committed ``_SUCCESS``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def cached_table(spark: SparkSession, source: DataFrame, copy_dir: str) -> DataFrame:
    """Read the complete copy kept in ``copy_dir``, or write one from ``source`` first.

    A complete copy is never compared with the source nor rewritten.  A copy
    without its commit marker (a stopped write) is ignored and a new complete
    copy is written beside it, so nothing is deleted.
    """
    path = latest_version(spark, copy_dir) or write_version(source, copy_dir)
    return spark.read.parquet(path)


def cache_source_tables(spark: SparkSession, base_dir: str, cache_dir: str,
                        names: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Keep a complete copy of every source table; one row per table with its rows."""
    counts = []
    for name in names:
        copy = cached_table(spark, read_table(spark, base_dir, name), f"{cache_dir.rstrip('/')}/{name}")
        counts.append(copy.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
