"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, and its result is written before the next
one starts, so a lost executor never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm.language import identified
from reviewlens.llm.near_duplicates import one_of_each
from reviewlens.llm.packing import pack_documents
from reviewlens.llm.quality import good_documents
from reviewlens.plans.workspace import materialize
from reviewlens.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written mostly in one known language."""
    return identified(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all that have none."""
    return one_of_each(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token sequences, packed; one row per piece."""
    return pack_documents(docs)


STAGES = [("quality", quality), ("language", language), ("near duplicates", near_duplicates), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
