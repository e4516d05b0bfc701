"""Test the corpus jobs and pipeline on sample data, edge cases and empty tables."""

from __future__ import annotations

import hashlib
import html
import random
import re
import zlib
from itertools import compress
from statistics import mean

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from streetbook import cli
from streetbook.llm import jobs
from streetbook.sql import load_sql_statements
from tests.llm.corpora import (
    SCHEMAS,
    collect_sorted,
    make_edge_case_texts,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, read_table_rows


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    texts = make_edge_case_texts()[:-1] * 2
    urls = [None, "", "org/", "x://org", "HTTP://A.ORG/es/", "x://example.org/en/12"]
    urls += [
        "x://b.com/de/?a",
        "x://free-bets.example.com/fr/",
        "x://m.free-bets.example.com/",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, text, [None, "aa"][n % 2], None, None) for n, text in enumerate(texts)
        ],
        pages=[(n, urls[n % len(urls)], text) for n, text in enumerate(texts)],
        benchmark=[
            (10, "Same line"),
            (9, "la " * 11),
            (2, "line, same"),
            (3, None),
            (None, "x"),
        ],
        labels=[(0, 0, 0), (7, None, None), (None, 1, 1)],
    )


@pytest.mark.parametrize("name", ["url_verdicts", "warc_round_trip", "benchmark_leaks"])
def test_job_matches_reference_sql(spark, sample, odd_corpus, name):
    for data_dir in (sample, odd_corpus):
        result_df = jobs.JOBS[name](spark, data_dir)
        expected = run_corpus_sql(load_sql_statements()[name], data_dir)
        assert result_df.columns == expected.column_names
        assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", jobs.JOBS)
def test_job_preserves_row_ids_on_edge_case_and_empty_inputs(
    spark, odd_corpus, tmp_path, name
):
    assert sorted(
        row[0] for row in jobs.JOBS[name](spark, odd_corpus).collect()
    ) == list(range(18))
    assert jobs.JOBS[name](spark, write_corpus(tmp_path)).collect() == []


def test_cli_runs_job_with_parameter_overrides(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    policy_args = ["--set", 'blocklist=["com", "net", "org"]', "--set", "rules=[]"]
    cli.main(
        ["run", "url_verdicts", sample, *policy_args, "--result", f"{tmp_path}/out"],
        jobs.JOBS,
    )
    assert {row.verdict for row in spark.read.parquet(f"{tmp_path}/out").collect()} == {
        "block"
    }


def test_language_id_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample, tmp_path
):
    rows = sorted(read_table_rows(sample, "documents"), key=lambda row: row["doc_id"])
    predictions = collect_sorted(jobs.document_languages(spark, sample))
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1 for row in rows]
    assert [row["held_out"] for row in predictions] == held_out
    is_correct = [
        prediction["lang_pred"] == row["lang"]
        for prediction, row in zip(predictions, rows)
    ]
    assert mean(compress(is_correct, held_out)) > 0.99

    relabelled = [
        row | {"lang": "xx"} if is_held_out else row
        for row, is_held_out in zip(rows, held_out)
    ]
    data_dir = write_corpus(tmp_path, documents=relabelled)
    assert collect_sorted(jobs.document_languages(spark, data_dir)) == predictions


def test_quality_predictions_match_held_out_labels(spark, sample, tmp_path):
    labels = read_table_rows(sample, "labels")
    data_dir = write_corpus(
        tmp_path, documents=read_table_rows(sample, "documents"), labels=labels[0::2]
    )
    for job in (jobs.quality_scores, jobs.quality_verdicts):
        predictions = {row.doc_id: row.kept for row in job(spark, data_dir).collect()}
        for quality in (0, 1):
            held_out_ids = [
                label["doc_id"] for label in labels[1::2] if label["quality"] == quality
            ]
            assert (
                mean(predictions[doc_id] == quality for doc_id in held_out_ids) > 0.93
            )


def test_page_texts_match_sample_articles(spark, sample):
    expected = []
    for page in read_table_rows(sample, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, sample), expected)


def test_token_digests_match_tokenizers_library(spark, sample):
    reference = Tokenizer.from_file(jobs.get_default_tokenizer_path())
    expected = []
    for row in read_table_rows(sample, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(jobs.token_digests(spark, sample), expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample
):
    rows = jobs.language_model_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, 80) for _ in range(40)]
    question = generate_prose(rng, 14)
    low_quality_texts = [" | ".join(words(rng, 50)) for _ in range(10)]
    rejects_by_stage = {
        "language_id": [
            None,
            "1 2 3 4 5 6 7 8 9 10 11 12",
            generate_prose(rng, 80, "cc"),
        ],
        "quality_rules": [
            *low_quality_texts,
            generate_prose(rng, 5),
            clean_texts[0][:60] * 9,
        ],
        "near_dedup": [clean_texts[1], clean_texts[2].upper().lower() + " Kata mina."],
        "decontamination": [f"{generate_prose(rng, 60)} {question}"],
    }
    texts = clean_texts + [
        text for rejects in rejects_by_stage.values() for text in rejects
    ]
    data_dir = write_corpus(
        tmp_path / "data",
        documents=[
            (n, text, "aa" if n < 40 else None, "s", 0) for n, text in enumerate(texts)
        ],
        labels=[
            (texts.index(text), int(text in clean_texts), 0)
            for text in clean_texts[:20] + low_quality_texts[:6]
        ],
        benchmark=[(1, question)],
    )
    tokenized_rows = collect_sorted(
        corpus_pipeline.run_pipeline(spark, data_dir, str(tmp_path))
    )

    remaining_rows = read_table_rows(data_dir, "documents")
    for stage_name, rejects in rejects_by_stage.items():
        del remaining_rows[40 : 40 + len(rejects)]
        assert (
            collect_sorted(spark.read.parquet(f"{tmp_path}/{stage_name}"))
            == remaining_rows
        )
    assert [row["doc_id"] for row in tokenized_rows] == list(range(40))
    assert all(row["n_tokens"] == len(row["token_ids"]) > 80 for row in tokenized_rows)


def test_stages_handle_nulls_duplicates_long_texts_and_conflicting_columns(
    spark, odd_corpus
):
    rows = [
        (n or None, text, "aa", None, None)
        for n, text in enumerate(make_edge_case_texts())
    ] * 2
    docs_df = create_df(spark, SCHEMAS["documents"], rows)
    docs_df = with_conflicting_columns(
        docs_df, "language", "counts", "row", "rank", "leaks", "token_ids", "kept"
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = spark.createDataFrame(stage(spark, docs_df, odd_corpus).toArrow())
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
    assert [row.doc_id for row in tokenize(spark, docs_df, odd_corpus).collect()] == [9]


def test_language_filter_keeps_all_documents_when_none_are_labelled(spark, odd_corpus):
    docs_df = create_df(
        spark, SCHEMAS["documents"], [(1, "kata mina", None, None, None)]
    )
    assert_same_rows(
        corpus_pipeline.filter_by_language(spark, docs_df, odd_corpus), docs_df
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path)).collect() == []
