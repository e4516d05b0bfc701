"""Check that the models beat their baselines on held-out data without label leakage."""

from __future__ import annotations

from collections import Counter
from itertools import product
from statistics import mean

import pytest
from pyspark.ml import PipelineModel

from streetbook.plans.addresses.requests import normalize_addresses
from streetbook.plans.learning.candidates import (
    generate_candidates,
    build_street_entries,
    street_name_variants,
)
from streetbook.plans.learning.matching import learn_address_matching
from streetbook.plans.learning.street_types import (
    TypeModel,
    predict_street_type,
    extract_street_features,
)
from streetbook.sources.scratch import materialize
from streetbook.sources.tables import read_release
from streetbook.sql import load_sql_statements
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    to_multiset,
    create_df,
    run_sql,
    read_table_rows,
    write_tables,
)


def test_street_type_model_beats_majority_class_baseline(spark, data_root, tmp_path):
    predictions = predict_street_type(
        spark, str(data_root / "sf0.01"), str(tmp_path)
    ).collect()
    held_out = [row for row in predictions if row.held_out]
    train_label_counts = Counter(
        row.known_type for row in predictions if row.known_type and not row.held_out
    )
    assert 0.15 <= len(held_out) / (len(held_out) + train_label_counts.total()) <= 0.25
    assert all(
        row.predicted_type in train_label_counts and 0 <= row.confidence <= 1
        for row in predictions
    )

    accuracy = mean(row.predicted_type == row.known_type for row in held_out)
    baseline = mean(
        row.known_type == max(train_label_counts, key=train_label_counts.get)
        for row in held_out
    )
    assert accuracy >= baseline + 0.3
    report = spark.read.parquet(f"{tmp_path}/accuracy").first()
    assert tuple(report) == pytest.approx((len(held_out), accuracy, baseline))

    new_street = create_df(
        spark, "streets", [{"log_nu": "1", "log_no": "Nova", "log_no_abrev": "Av N"}]
    )
    loaded_model = TypeModel.load(spark, f"{tmp_path}/model")
    assert (
        loaded_model.predict(new_street, extract_street_features(new_street))
        .first()
        .predicted_type
        == "avenida"
    )


def test_predicts_many_separable_types_using_features_from_any_street_row(
    spark, tmp_path
):
    street_types = ["".join(letters) for letters in product("abcdefg", repeat=3)][:300]
    streets = [
        {"log_nu": f"{street_type} {n}", **row}
        for street_type, n in product(street_types, range(30))
        for row in (
            {"tlo_tx": street_type, "log_no_abrev": "A"},
            {"log_no_abrev": f"Z{street_type} Nova"},
        )
    ]
    predictions = predict_street_type(
        spark, write_tables(tmp_path, streets=streets)
    ).collect()
    assert len(predictions) == 9000 and all(
        row.predicted_type == row.known_type for row in predictions
    )


def test_held_out_labels_do_not_affect_predictions(spark, odd_data, tmp_path):
    before = {row.log_nu: row for row in predict_street_type(spark, odd_data).collect()}
    streets = read_table_rows(odd_data, "streets")
    assert set(before) == {street["log_nu"] for street in streets} - {None}
    for street in streets:
        if street["log_nu"] is not None and before[street["log_nu"]].held_out:
            street["tlo_tx"] = "Outro"

    for row in predict_street_type(
        spark, write_tables(tmp_path, streets=streets)
    ).collect():
        assert row[2:] == pytest.approx(before[row.log_nu][2:])


def test_predicts_street_type_from_single_training_example(spark, tmp_path):
    streets = [{"log_nu": "1", "tlo_tx": "Rua"}, {"log_nu": "2"}]
    predictions = predict_street_type(
        spark, write_tables(tmp_path, streets=streets)
    ).collect()
    assert [row.predicted_type for row in predictions] == ["rua", "rua"]


def test_matching_beats_postal_code_lookup_baseline(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    sql = load_sql_statements()
    matches = learn_address_matching(spark, data_dir, str(tmp_path)).collect()
    labels = {
        row["request_id"]: row["log_nu"]
        for row in read_table_rows(data_dir, "address_reviews")
    }
    baseline_sql = f"""
        SELECT request_id, min(cod_logradouro) FROM ({sql["normalize_addresses"]})
        LEFT JOIN ({sql["clean_streets"]}) USING (cep) GROUP BY request_id
    """
    baseline_matches = dict(to_multiset(run_sql(baseline_sql, data_dir)).elements())

    assert sorted(row.request_id for row in matches) == sorted(baseline_matches)
    assert {row.request_id for row in matches if row.reviewed} == set(labels)
    valid_ids = {
        street["log_nu"] for street in read_table_rows(data_dir, "streets")
    } | {None}
    assert all(
        row.matched_log_nu in valid_ids and 0 <= row.confidence <= 1 for row in matches
    )

    held_out = [row for row in matches if row.held_out]
    assert 0.15 <= len(held_out) / len(labels) <= 0.25
    accuracy = mean(row.matched_log_nu == labels[row.request_id] for row in held_out)
    baseline = mean(
        baseline_matches[row.request_id] == labels[row.request_id] for row in held_out
    )
    assert accuracy >= baseline + 0.2
    report = spark.read.parquet(f"{tmp_path}/accuracy").first()
    assert tuple(report) == pytest.approx((len(held_out), accuracy, baseline))
    assert 0 < PipelineModel.load(f"{tmp_path}/model").stages[-1].getThreshold() < 1


def test_same_name_streets_are_disambiguated_by_type(spark, tmp_path):
    type_abbreviations = {
        "Rua": "R",
        "Avenida": "Av",
        "Travessa": "Tv",
        "Alameda": "Al",
    }
    names = [
        "Santos Dumont",
        "Rui Barbosa",
        "Castro Alves",
        "Tiradentes",
        "Sete de Setembro",
    ]
    street_location = {"ufe_sg": "SP", "loc_nu": "1", "bai_nu_ini": "10"}
    request_location = {
        "typed_uf": "SP",
        "typed_locality": "Teste",
        "typed_neighbourhood": "Centro",
    }
    streets, requests, expected = [], [], []
    for name, (street_type, abbreviation) in product(names, type_abbreviations.items()):
        name_fields = {
            "tlo_tx": street_type,
            "log_no": name,
            "log_no_abrev": f"{abbreviation} {name}",
        }
        streets.append(
            {"log_nu": f"{street_type} {name}", **street_location, **name_fields}
        )
        for typed_street in (
            f"{street_type} {name}",
            f"{abbreviation}. {name}",
            f"{street_type} {name}x",
        ):
            requests.append(
                {
                    "request_id": len(expected),
                    "typed_street": typed_street,
                    **request_location,
                }
            )
            expected.append((len(expected), f"{street_type} {name}"))
    data_dir = write_tables(
        tmp_path,
        streets=streets,
        localities=[{"loc_nu": "1", "loc_no": "Teste"}],
        neighbourhoods=[{"bai_nu": "10", "bai_no": "Centro"}],
        address_requests=requests,
        address_reviews=expected[12:],
    )
    matches = learn_address_matching(spark, data_dir).select(
        "request_id", "matched_log_nu"
    )
    assert_same_rows(matches, expected)


@pytest.mark.parametrize("direct_limit", [10**9, 2])
def test_candidates_include_same_name_streets_distinguished_only_by_fuzzy_match(
    spark, tmp_path, direct_limit
):
    locality_names = ["Campinas", "Sorocaba", "Limeira", "Franca"]
    street_fields = {"ufe_sg": "SP", "tlo_tx": "Rua", "log_no": "Nova"}
    request_fields = {"typed_uf": "SP", "typed_street": "Rua Nova"}
    # Inject synthetic typos into the locality names and postal codes.
    typos = [{"typed_locality": f"{name}x"} for name in locality_names]
    typos += [{"typed_cep": "9" + str(n) * 7} for n in range(1, 5)]
    data_dir = write_tables(
        tmp_path,
        streets=[
            {"log_nu": n, "loc_nu": n, "cep": n * 8, **street_fields} for n in "1234"
        ],
        localities=[
            {"loc_nu": n, "loc_no": name} for n, name in zip("1234", locality_names)
        ],
        neighbourhoods=[{"bai_nu": "10", "bai_no": "Centro"}],
        address_requests=[
            {"request_id": n, **request_fields, **typo} for n, typo in enumerate(typos)
        ],
    )
    entries = materialize(build_street_entries(*read_release(spark, data_dir)))
    addresses = normalize_addresses(spark, data_dir)
    addresses = materialize(
        addresses.withColumn("names", street_name_variants(addresses.street))
    )
    candidates = generate_candidates(addresses, entries, direct_limit).join(
        entries, "entry_id"
    )
    expected = list(product(range(8), "1234", [4]))
    assert_same_rows(candidates.select("request_id", "log_nu", "n_alike"), expected)


def test_skew_handling_returns_same_candidates_as_direct_join(spark, odd_data):
    entries = materialize(build_street_entries(*read_release(spark, odd_data)))
    addresses = normalize_addresses(spark, odd_data)
    addresses = materialize(
        addresses.withColumn("names", street_name_variants(addresses.street))
    )
    direct_candidates, subset_candidates = (
        generate_candidates(addresses, entries, limit) for limit in (10**9, 2)
    )
    assert not direct_candidates.isEmpty()
    assert_same_rows(subset_candidates, direct_candidates)


def test_held_out_reviews_do_not_affect_matches(spark, odd_data, tmp_path):
    before = {
        row.request_id: row for row in learn_address_matching(spark, odd_data).collect()
    }
    held_out_ids = {request_id for request_id, row in before.items() if row.held_out}
    tables = generate_edge_case_tables()
    for review in tables["address_reviews"]:
        if review["request_id"] in held_out_ids:
            review["log_nu"] = before[review["request_id"]].matched_log_nu or "1"

    after = learn_address_matching(spark, write_tables(tmp_path, **tables)).collect()
    assert len(after) == len(
        {request["request_id"] for request in tables["address_requests"]}
    )
    for row in after:
        assert tuple(row) == pytest.approx(tuple(before[row.request_id]))
