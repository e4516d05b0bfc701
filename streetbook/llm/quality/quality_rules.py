"""Filter out low-quality documents using interpretable rules learned from labelled data."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetbook.llm.quality.decision_lists import DecisionList, learn_decision_list
from streetbook.llm.quality.text_statistics import compute_text_metrics, text_counts
from streetbook.llm.text.batches import unique_column_name, with_struct_fields

logger = logging.getLogger(__name__)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Learn rules over ``text`` metrics that identify documents whose ``quality`` is 0.

    ``labels`` has columns ``doc_id`` and ``quality``. Up to ``max_examples`` labelled documents are
    sampled by id hash, and about a dozen metrics for each are collected to the driver. Labels with
    a null or unknown id or a null quality are ignored, documents with conflicting labels count as
    good, and duplicate rows count once. The base checks in :func:`apply_quality_rules` take
    precedence, so examples that fail them are excluded. If no low-quality examples remain, the
    rule list is empty.
    """
    targets_df = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("poor"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sort_keys = (F.xxhash64("doc_id"), "doc_id")
    sampled_targets_df = targets_df.orderBy(*sort_keys).limit(max_examples)
    labelled_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_targets_df), "doc_id"
    )
    counts_df = labelled_df.select(
        "doc_id", "poor", text_counts("text").alias("counts")
    ).distinct()

    metrics = compute_text_metrics(F.col("counts"))
    eligible_df = counts_df.filter(~_fails_base_checks(F.col("counts")))
    sample_df = eligible_df.orderBy(*sort_keys, "counts").limit(max_examples)
    table = sample_df.select(
        "poor", *(value.alias(name) for name, value in metrics.items())
    ).toArrow()
    examples = {name: table[name].to_numpy() for name in metrics}
    rules = learn_decision_list(examples, table["poor"].to_numpy())
    logger.info(
        "quality rules from %d examples: %s",
        len(table),
        "; ".join(map(str, rules.rules)),
    )
    return rules


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the :func:`text_counts` fields for ``text``, plus ``base_failed``, ``rule`` and ``kept``.

    Regardless of the learned rules, ``base_failed`` is true if a text has fewer than ten words
    (including null and empty texts) or over 20% of its words are in repeated n-grams. ``rule`` is
    the first learned rule that rejects the text, or null. ``kept`` is true if the text passes both
    checks. All rows are preserved, including duplicates, and existing columns with these names are
    overwritten. Empty input produces empty output.
    """
    temp_col = unique_column_name(documents, "counts")
    counts_df = with_struct_fields(
        documents.withColumn(temp_col, text_counts("text")), F.col(temp_col)
    )
    return counts_df.withColumns(_build_verdict_columns(F.col(temp_col), rules)).drop(
        temp_col
    )


def filter_by_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that :func:`apply_quality_rules` marks as kept, with the input schema."""
    temp_col = unique_column_name(documents, "counts")
    counts_df = documents.withColumn(temp_col, text_counts("text"))
    return counts_df.filter(
        _build_verdict_columns(F.col(temp_col), rules)["kept"]
    ).drop(temp_col)


def _fails_base_checks(counts: Column) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | too_repetitive


def _build_verdict_columns(counts: Column, rules: DecisionList) -> dict[str, Column]:
    base_failed = _fails_base_checks(counts)
    rule = rules.first_match(compute_text_metrics(counts))
    return {
        "base_failed": base_failed,
        "rule": rule,
        "kept": ~base_failed & rule.isNull(),
    }
