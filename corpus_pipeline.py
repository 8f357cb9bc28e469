"""From raw documents to training blocks: reject poor documents, keep one of each
group of near duplicates, drop documents that hold benchmark passages, remove
personal data, and mix the sources to their target weights.

    python -c "import corpus_pipeline as p; p.run(spark, '/data/landed').write.parquet('/data/blocks')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billscope.llm.decontamination import benchmark_matches
from billscope.llm.isolation import quality_rules
from billscope.llm.mixing import mix_sources, mixed_blocks
from billscope.llm.near_duplicates import near_duplicates
from billscope.llm.private_data import sanitise
from billscope.sinks.tables import store_table


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    verdicts = quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (similarity 0.8)."""
    groups = near_duplicates(docs, percent=80)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def remove_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked in their texts."""
    return sanitise(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of words in the order of their output shards."""
    return mixed_blocks(mix_sources(docs), docs)


#: Name and function of each stage; all but the last return documents.
STAGES = [
    ("quality rules", keep_clean),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", drop_leaks),
    ("personal data", remove_private_data),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``.  Each stage's result
    is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = store_table(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)
