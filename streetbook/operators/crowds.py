"""Detect skewed keys that have too many rows for a regular join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from streetbook.sources.scratch import materialize


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return key values with over ``threshold`` rows, or None in the usual case of no skew."""
    skewed_keys = materialize(
        df.groupBy(*keys).count().filter(f"count > {threshold}").select(*keys)
    )
    return None if skewed_keys.isEmpty() else skewed_keys
