"""Training-data queries over the tables of a data folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import language_id
from starmart.llm.decontamination import find_items
from starmart.llm.exact_dedup import find_copies
from starmart.llm.jaccard_join import near_duplicates
from starmart.llm.lexical_search import search
from starmart.llm.licence_scan import page_files, scan_licences
from starmart.llm.lm_scoring import score_documents
from starmart.llm.main_text import extract_text
from starmart.llm.mixing import plan_mix
from starmart.llm.secret_scan import find_secrets
from starmart.llm.sharding import place
from starmart.llm.substring_dedup import remove_repeats
from starmart.sources.tables import read_table

SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a trigram model of all other documents finds each document."""
    return score_documents(documents(spark, data_dir))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, out of 256."""
    return place(documents(spark, data_dir).select("doc_id"), SHARDS)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words in passages of 35 or more that occur elsewhere too, and a digest of what is left."""
    cleaned = remove_repeats(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mix of all sources takes, how many of their words, and when in training."""
    plan = plan_mix(documents(spark, data_dir))
    return plan.select("row.doc_id", "size", "source_size", "target", "taken", "positions")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return find_items(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its class of near duplicates and the number of documents similar to it."""
    return near_duplicates(documents(spark, data_dir)).select("doc_id", "class_id", "n_links")


def page_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of each web page, stated on it or inherited from the pages above it."""
    pages = page_files(read_table(spark, data_dir, "pages"))
    return scan_licences(pages).select("page_id", "path", "licence", "score", "licence_from")


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined, by start and then by kind as listed in the formats."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, ("assign", "access", "hex", "random"))), s["kind"])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank(s), s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: numbers of secrets in known formats, a digest of their places, and the places of all secrets."""
    found = find_secrets(documents(spark, data_dir))
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, ("assign", "access", "hex")), F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.concat("known", "random")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the document that stays of those with its text, and their number."""
    return find_copies(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of the labelled ones; the others are marked as held out."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    net = language_id.train(language_id.examples(docs.where(~held_out)))
    return language_id.predict_language(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return search(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page, without menus, adverts and other furniture."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
