"""From raw documents to packed training sequences, one saved table after another.

Each stage is a function of (spark, docs, sf_dir): it takes the table that the stage
before it kept and returns what it keeps itself.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfold.llm.exact_dedup import drop_exact_duplicates
from tickfold.llm.packing import pack_documents
from tickfold.llm.quality_model import keep_good_quality
from tickfold.llm.quality_rules import keep_by_rules
from tickfold.llm.simhash import drop_near_duplicates
from tickfold.llm.texts import read_bytes, tokenizer_file
from tickfold.session import work_path


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def check_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    The rules learn from all documents, as the classifier before has removed the bad examples.
    """
    labels, everything = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("labels", "documents"))
    return keep_by_rules(docs, labels, everything)


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces and give each its place in a training sequence."""
    return pack_documents(docs, read_bytes(tokenizer_file("word_bpe_49k.json")).decode())


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", check_rules),
    ("exact dedup", dedup_exact),
    ("SimHash near-dedup", dedup_near),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
