"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SYLLABLES = {
    "aa": "ka ta na ma ki ti ni mi ko to".split(),
    "bb": "bru dru gru schü plö flö ßu zwe".split(),
    "cc": "эль ор ви да ле ря по су".split(),
}
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(rng: random.Random, n_words: int, language: str = "aa") -> list[str]:
    lengths = rng.choices([1, 2, 3, 4], k=n_words)
    return ["".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths]


def generate_prose(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate random sentences of up to 12 words, separated by spaces or newlines."""
    all_words = words(rng, n_words, language)
    sentences = []
    for start in range(0, n_words, 12):
        ending = rng.choice([". ", ". ", ".\n"])
        sentences.append(" ".join(all_words[start : start + 12]).capitalize() + ending)
    return "".join(sentences).strip()


def make_edge_case_texts() -> list[str | None]:
    """Return edge-case texts: null, blank, non-alphabetic, special characters and repetition.

    The last two are a single word and a document that each exceed the batch chunk size.
    """
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "123 ... 456",
        "x",
        "A\x00b\x1cC\x85d\xa0É 🏠 ΟΔΟΣ İ 漢字",
        "same line\nsame line\n\n \nsame line\r\nsame line",
        "la la la la la la la la la la la la",
        "k" * 70_000,
        generate_prose(random.Random(99), 200_000),
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bare_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame from ``texts``, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named columns with the sentinel value ``mine`` to test for name collisions."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("mine")))


def collect_sorted(df: DataFrame, sort_col: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_col).to_pylist()


def write_corpus(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_corpus_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()
