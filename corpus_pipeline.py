"""Prepares a training corpus: each stage reads what the one before it kept.

STAGES lists (name, function) pairs; a function takes (spark, docs, data_dir) and
returns a DataFrame. run() writes each stage's documents to shared storage before the
next one reads them, so a lost executor never sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import language_id
from starmart.llm.decontamination import without_items
from starmart.llm.jaccard_join import near_duplicates
from starmart.llm.mixing import mixed_corpus
from starmart.llm.queries import SHARDS, documents
from starmart.llm.sharding import place
from starmart.session import fresh_dir
from starmart.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language the network recognises; those without letters or of no clear language go."""
    return language_id.in_known_language(docs, language_id.train(language_id.examples(docs)))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id."""
    others = near_duplicates(docs).where("doc_id <> class_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(others, F.col("doc_id") == F.col("copy_id"), "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return without_items(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix of sources takes it."""
    return mixed_corpus(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return place(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs, folder = documents(spark, data_dir), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
