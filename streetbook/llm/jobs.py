"""Corpus jobs. Each takes ``(spark, data_dir)`` and runs one operator on a table."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.llm.language.language_id import (
    identify_languages,
    train_language_profiles,
)
from streetbook.llm.language.language_model import score_with_ngrams
from streetbook.llm.overlap.decontamination import find_contamination
from streetbook.llm.overlap.near_duplicates import cluster_near_duplicates
from streetbook.llm.quality.quality_classifier import (
    score_quality,
    train_quality_scorer,
)
from streetbook.llm.quality.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
)
from streetbook.llm.tables import read_corpus
from streetbook.llm.tokens.bpe import encode_texts, read_vocabulary
from streetbook.llm.web.html_extraction import extract_main_text
from streetbook.llm.web.url_filter import ALLOW, BLOCK, classify_urls
from streetbook.llm.web.warc import (
    summarize_archived_pages,
    read_warc_chunks,
    write_warc,
)
from streetbook.sources.scratch import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"

# Default crawl policy: a domain blocklist and (verdict, host, path) rules that override it.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    blocklist: Sequence[str] = BLOCKED_DOMAINS,
    rules: Sequence[Sequence[str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, falling back to a blocklist."""

    def create_literal_df(
        values: Sequence, element_type: str, column_name: str
    ) -> DataFrame:
        array_col = F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
        return spark.range(1, numPartitions=1).select(
            F.explode(array_col).alias(column_name)
        )

    rule_exprs = "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    classified_df = classify_urls(
        read_corpus(spark, data_dir, "pages"),
        create_literal_df(blocklist, "string", "domain"),
        create_literal_df(rules, "array<string>", "rule").selectExpr(*rule_exprs),
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "listed_domain"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles trained on two thirds of the corpus."""
    documents_df = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(3)
    )
    predictions_df = identify_languages(
        documents_df, train_language_profiles(documents_df.filter("NOT held_out"))
    )
    n_languages = F.size("shares").cast("bigint").alias("n_languages")
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", n_languages
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read them back and summarize the contents."""
    output_dir = resolve_output_folder(spark, output, "warc")
    archives = write_warc(read_corpus(spark, data_dir, "pages"), output_dir)
    return summarize_archived_pages(read_warc_chunks(archives)).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on heuristic labels."""
    documents_df = read_corpus(spark, data_dir, "documents")
    scorer = train_quality_scorer(documents_df)
    return score_quality(documents_df, scorer).select("doc_id", "score", "kept")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token IDs and decoded text."""
    vocabulary = read_vocabulary(tokenizer or get_default_tokenizer_path())
    encoded_df = encode_texts(
        read_corpus(spark, data_dir, "documents"), vocabulary, decoded=True
    )
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item list."""
    documents_df = read_corpus(spark, data_dir, "documents")
    return find_contamination(
        documents_df, read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on four fifths of the corpus."""
    return score_with_ngrams(
        read_corpus(spark, data_dir, "documents"), ~_is_held_out(5)
    ).scores


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest ID in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected using quality rules learned from labelled data."""
    documents_df, labels_df = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return apply_quality_rules(
        documents_df, learn_quality_rules(documents_df, labels_df)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rule"),
    )


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        warc_round_trip,
        page_texts,
        document_languages,
        quality_verdicts,
        quality_scores,
        language_model_scores,
        near_duplicate_classes,
        benchmark_leaks,
        token_digests,
    )
}


def get_default_tokenizer_path() -> str:
    """Return the tokenizer file path, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


def _is_held_out(n_folds: int) -> Column:
    """Check whether a document is in the one fold out of ``n_folds`` excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)
