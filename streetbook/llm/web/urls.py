"""Column expressions for extracting URL components."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streetbook.llm.text.batches import ascii_lower

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Return the lowercased host from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Return the path up to ``?`` or ``#``; empty if ``url`` is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)
