"""The jobs of this package over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm import exact_dedup, license_scan, packing, piece_bpe, quality_model, quality_rules, set_sketch, simhash, token_files, toxicity
from tickfold.llm.texts import read_bytes, tokenizer_file
from tickfold.session import work_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet")


def _word_tokenizer() -> str:
    return read_bytes(tokenizer_file("word_bpe_49k.json")).decode()


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens: one row per piece."""
    return packing.pack_documents(_documents(spark, root), _word_tokenizer())


def encoded_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents as SentencePiece ids and decoded again, as digests."""
    return piece_bpe.piece_digests(_documents(spark, root), read_bytes(tokenizer_file("piece_bpe_32k.model")))


def licenses_found(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts in all documents."""
    return license_scan.scan_licenses(_documents(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, learnt from the labels."""
    return toxicity.score_toxicity(_documents(spark, root), _labels(spark, root))


def token_files_read_back(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to compressed token files, and what the files give back."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, root), _word_tokenizer(), path)
    return token_files.read_token_files(spark, path, with_ids=False)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from the labels."""
    return quality_model.score_quality(_documents(spark, root), _labels(spark, root))


def quality_rule_results(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each document, and whether the quality rules keep it."""
    return quality_rules.apply_rules(_documents(spark, root), _labels(spark, root)).drop("score")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each text, equal texts being those equal without white space."""
    return exact_dedup.exact_duplicates(_documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by three differing bits or fewer."""
    found = simhash.near_duplicates(_documents(spark, root))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that have 85 % of their word shingles or more in common."""
    return set_sketch.similar_documents(_documents(spark, root))
