"""Prepares the collected documents for training, from raw text to sharded output.

Each stage takes ``(spark, docs, tables_dir)``, works on all that the stage before it kept and
returns documents. Stages are written as Parquet and read again, so that a lost executor costs
one stage at most and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raidscope.llm.decontamination import clean_documents
from raidscope.llm.mixing import mix_documents
from raidscope.llm.near_duplicates import one_of_each
from raidscope.llm.quality_rules import passing_documents
from raidscope.llm.sharding import with_shard
from raidscope.sources.checkpoint import work_folder
from raidscope.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return passing_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of exact or near copies."""
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return clean_documents(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix by target weights: a document appears as often as it is taken, or not at all."""
    return mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed documents with the shard that each belongs to."""
    return with_shard(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the collected documents and return the last one's result."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
