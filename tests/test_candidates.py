"""Check that candidate generation shuffles few rows, even when many streets share a name."""

from __future__ import annotations

import pytest

from streetbook.operators.similarity import find_fuzzy_matches
from streetbook.plans.addresses.requests import normalize_addresses
from streetbook.plans.learning.candidates import (
    generate_candidates,
    build_street_entries,
    street_name_variants,
)
from streetbook.sources.scratch import materialize
from streetbook.sources.tables import read_release
from tests.support import assert_same_rows, create_df, measure_shuffle, write_tables

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_same_name_streets_are_not_shuffled_for_every_field_subset(spark, tmp_path):
    ids = [str(n) for n in range(10_000, 10_400)]
    street_fields = {
        "ufe_sg": "SP",
        "tlo_tx": "Rua",
        "log_no": "Nova",
        "log_no_abrev": "R Nova",
    }
    request_fields = {"typed_uf": "SP", "typed_street": "R. Nova"}
    data_dir = write_tables(
        tmp_path,
        streets=[
            {
                "log_nu": n,
                "loc_nu": n,
                "bai_nu_ini": n,
                "cep": f"{n}000",
                **street_fields,
            }
            for n in ids
        ],
        localities=[{"loc_nu": n, "loc_no": n} for n in ids],
        neighbourhoods=[{"bai_nu": n, "bai_no": n} for n in ids],
        address_requests=[
            {"request_id": int(n), "typed_locality": n, **request_fields}
            for n in ids[:9]
        ],
    )
    entries = materialize(build_street_entries(*read_release(spark, data_dir)))
    addresses = normalize_addresses(spark, data_dir)
    addresses = materialize(
        addresses.withColumn("names", street_name_variants(addresses.street))
    )
    candidates, n_shuffled_rows = measure_shuffle(
        lambda: generate_candidates(addresses, entries, direct_limit=50)
    )
    candidates = candidates.join(entries, "entry_id").select(
        "request_id", "log_nu", "n_alike"
    )
    assert_same_rows(candidates, [(int(n), n, 1) for n in ids[:9]])
    assert n_shuffled_rows < 50 * len(ids)


def test_fuzzy_matching_skips_segmentation_for_small_groups(spark):
    probes = create_df(
        spark, "g int, probe string", [(g, "rua das floras") for g in range(100)]
    )
    targets = create_df(
        spark, "g int, target string", [(g, "rua das flores") for g in range(100)]
    )
    matches, n_shuffled_rows = measure_shuffle(
        lambda: find_fuzzy_matches(probes, targets, ["g"], 2)
    )
    assert_same_rows(
        matches, [(g, "rua das floras", "rua das flores", 1) for g in range(100)]
    )
    assert n_shuffled_rows <= 500
