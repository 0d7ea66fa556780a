"""Where jobs write their intermediate and output tables.

Writes go to the shared folder the cluster names in ``spark.checkpoint.dir``
(or the context's checkpoint directory), never to a machine-local folder.
Intermediates take a fresh sub-folder per run; jobs that resume or reuse earlier
work keep one folder per source folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder.

    A local-mode session (one machine, no cluster) without one gets a fresh
    temporary folder as its checkpoint directory; a cluster session must name
    its shared folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder shared by the cluster")
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a named job under the shared folder."""
    return f"{shared_dir(spark)}/reviewlens/{name}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a named job over one source folder, the same in every run, so a run can go on where one stopped."""
    return f"{shared_dir(spark)}/reviewlens/{name}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:24]}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under the shared folder and read it back.

    Used for intermediate tables that several branches of one plan consume:
    they are computed once instead of once per branch, and their lineage is cut,
    so a lost executor does not recompute everything upstream.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """:func:`materialize` several independent tables, their jobs running side by side."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(materialize, df, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}
