"""Corpus preprocessing pipeline from raw documents to token IDs.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the corpus tables. Every stage except the last filters
``docs`` without changing its schema or values. All stages return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.llm.jobs import get_default_tokenizer_path
from streetbook.llm.language.language_id import (
    filter_languages,
    train_language_profiles,
)
from streetbook.llm.overlap.decontamination import decontaminate
from streetbook.llm.overlap.near_duplicates import drop_near_duplicates
from streetbook.llm.quality.quality_rules import (
    filter_by_quality_rules,
    learn_quality_rules,
)
from streetbook.llm.tables import read_corpus, working_space
from streetbook.llm.tokens.bpe import encode_texts, read_vocabulary
from streetbook.sources.scratch import resolve_output_folder, write_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in a single language learned from ``lang``.

    Null texts and texts without letters are dropped; a null ``lang`` does not exclude a row. If
    there is no usable training data, all rows are kept.
    """
    profiles = train_language_profiles(docs)
    return filter_languages(docs, profiles) if profiles.languages else docs


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are very short, repetitive or rejected by rules learned from ``labels``.

    Null and empty texts are dropped. Duplicate rows get the same result.
    """
    return filter_by_quality_rules(
        docs, learn_quality_rules(docs, read_corpus(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded text's SHA-256 for each row.

    Null and empty texts produce no tokens.
    """
    encoded_df = encode_texts(
        docs, read_vocabulary(get_default_tokenizer_path()), decoded=True
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's result under ``output``."""
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with working_space(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
