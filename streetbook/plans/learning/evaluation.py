"""Train/holdout splitting and model accuracy reporting."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetbook.sources.scratch import write_table

logger = logging.getLogger(__name__)

_HOLDOUT_MODULUS = 5


def is_held_out(key: str, seed: int) -> Column:
    """Return true for a pseudorandom 20% of keys, stable across runs and retries for a given seed."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HOLDOUT_MODULUS)) == 0


def report_accuracy(
    holdout: DataFrame, label_col: str, prediction_col: str, baseline: Column, path: str
) -> None:
    """Write and log the accuracy of ``prediction_col`` and ``baseline`` against ``label_col``."""
    metrics = holdout.agg(
        F.count("*").alias("n_held_out"),
        F.avg(F.col(prediction_col).eqNullSafe(F.col(label_col)).cast("int")).alias(
            "accuracy"
        ),
        F.avg(baseline.eqNullSafe(F.col(label_col)).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    logger.info("%s: %s", path, write_table(metrics, path).first().asDict())
