"""The operators over landed tables: one function per result, taking the session
and the folder that holds ``documents.parquet``, ``pages.parquet`` and so on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from billscope.llm import (decontamination, language_model, mixing, near_duplicates, phrases, private_data,
                           quality_classifier, repeats, url_filters, warc, wrappers)

#: Which pages may be used, by host and start of the path.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of the corpus that looks
    back two words."""
    return language_model.language_model_scores(_table(spark, folder, "documents"), order=3)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the passage's place."""
    return decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates and whether it stands for it."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.extract_main_text(_table(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back, without the payloads."""
    return warc.archive_round_trip(spark, _table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and what is left."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be used, by URL_RULES and its host's company."""
    return url_filters.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data, and of words that reveal it, in every document."""
    return private_data.private_data_report(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return mixing.words_taken(mixing.mix_sources(_table(spark, folder, "documents"), block_words=32))


def document_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is clean, learnt from the labelled ones."""
    return quality_classifier.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every language that belong together."""
    return phrases.collocations(_table(spark, folder, "documents"))
