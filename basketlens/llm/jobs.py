"""Jobs over a folder of delivered tables: ``(spark, folder)`` to a DataFrame.

Tokenizer files are found in the folder that TOKENIZER_DIR names, unless a
path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm import bpe, chunk_dedup, decontaminate, line_dedup, packing, quality, repeats, simhash, token_counts, topk


def byte_level_vocabulary() -> str:
    """Path of the byte-level BPE vocabulary in the session's tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; sizes and digests of both."""
    return bpe.encoding_digests(_table(spark, folder, "documents"), tokenizer or byte_level_vocabulary())


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that long strings of earlier documents cover."""
    return repeats.removal_digests(_table(spark, folder, "documents"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest rows of every fiftieth embedding, by exact integer inner product."""
    return topk.nearest_to_every_fiftieth(_table(spark, folder, "embeddings"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that earlier ones hold, or nearly hold."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return decontaminate.contamination(docs, _table(spark, folder, "benchmark")).drop("text")


def count_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.token_counts(_table(spark, folder, "documents"), tokenizer or byte_level_vocabulary())


def remove_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages that earlier ones hold."""
    return chunk_dedup.drop_repeated_chunks(_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Places of all documents' token ids in as few training sequences as possible."""
    return packing.packing_digests(_table(spark, folder, "documents"), tokenizer or byte_level_vocabulary())
