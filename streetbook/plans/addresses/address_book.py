"""Cleansing and deduplication of input addresses into an address book of delivery points."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.numbers import MAX_POSTAL_CODE
from streetbook.functions.text import fold
from streetbook.operators.intervals import with_covering_values
from streetbook.operators.relational import join_lookup_table
from streetbook.plans.addresses.by_street import (
    closest_streets,
    hash_locality_key,
    encode_house_number,
    explode_number_intervals,
)
from streetbook.plans.addresses.requests import (
    normalize_joined_rows,
    normalize_requests,
)
from streetbook.plans.postal.code_lookup import build_code_lookup_from_rows
from streetbook.plans.postal.table import postal_rows
from streetbook.sources.scratch import (
    keeps_only_result,
    materialize,
    resolve_output_folder,
    write_table,
)
from streetbook.sources.tables import read_release, read_table

logger = logging.getLogger(__name__)

UNRESOLVED = "unresolved"

_LOCALITY_KEY = ["uf", "locality"]
_STREET_KEY = [*_LOCALITY_KEY, "street"]
_ADDRESS_KEY = ["cep", "street", "house_number"]


@keeps_only_result
def cleansed_addresses(
    requests: DataFrame,
    streets: DataFrame,
    neighbourhoods: DataFrame,
    localities: DataFrame,
) -> DataFrame:
    """Return each request with its corrected ``street`` and ``cep``, and its delivery point.

    ``outcome`` records the source of the postal code, in order of precedence: the input code is
    ``confirmed`` by street and house number; exactly one code is ``found`` from them; the ``town``
    has a single code; the input code is ``plausible``, as it belongs to the input locality; or the
    request is ``unresolved``. Requests for the same delivery point share a ``point_id``, their
    minimum request id.
    """
    postal = materialize(
        postal_rows(streets, neighbourhoods, localities, keep_street_repeats=True)
    )
    reference_df = normalize_joined_rows(
        postal.withColumn("nome_localidade", fold("nome_localidade"))
    )
    reference_df = materialize(reference_df.drop("neighbourhood"))
    input_df = materialize(
        normalize_requests(requests).select("request_id", *_LOCALITY_KEY, *_ADDRESS_KEY)
    )
    corrections = closest_streets(input_df, reference_df).filter("edit_distance > 0")
    corrected = input_df.join(corrections, "request_id", "left").withColumn(
        "street", F.coalesce("matched_street", "street")
    )
    corrected = materialize(corrected.select(*input_df.columns))
    street_codes = _lookup_street_codes(corrected, reference_df)
    locality_codes = _lookup_locality_codes(
        input_df, build_code_lookup_from_rows(postal, localities)
    )
    addresses = corrected.join(street_codes, "request_id", "left").join(
        locality_codes, "request_id", "left"
    )

    sources = ["confirmed", "found", "town", "plausible"]
    outcome = F.coalesce(*(F.when(F.col(name).isNotNull(), name) for name in sources))
    resolved = materialize(
        addresses.withColumn("cep", F.coalesce(*sources)).select(
            "request_id",
            F.coalesce(outcome, F.lit(UNRESOLVED)).alias("outcome"),
            *_ADDRESS_KEY,
        )
    )
    delivery_points = (
        resolved.dropna()
        .groupBy(*_ADDRESS_KEY)
        .agg(F.min("request_id").alias("point_id"))
    )
    with_point_ids = join_lookup_table(resolved, delivery_points, _ADDRESS_KEY)
    return with_point_ids.withColumn("point_id", F.coalesce("point_id", "request_id"))


def cleanse_address_book(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Correct streets and codes, deduplicate by delivery point, and queue the rest for review.

    Writes the delivery points that have a code to ``output/address_book``, the raw unresolved
    requests to ``output/review``, and the request count per outcome to ``output/outcomes``.
    """
    output_dir = resolve_output_folder(spark, output, "cleanse_address_book")
    requests = read_table(spark, data_dir, "address_requests")
    cleansed = cleansed_addresses(requests, *read_release(spark, data_dir))

    is_unresolved = F.col("outcome") == UNRESOLVED
    n_requests = F.count("*").alias("n_requests")
    delivery_points = (
        cleansed.filter(~is_unresolved)
        .groupBy("point_id", *_ADDRESS_KEY)
        .agg(n_requests)
    )
    write_table(delivery_points, f"{output_dir}/address_book")
    to_review = requests.join(cleansed.filter(is_unresolved), "request_id", "left_semi")
    write_table(to_review.distinct(), f"{output_dir}/review")
    outcomes = write_table(
        cleansed.groupBy("outcome").agg(n_requests), f"{output_dir}/outcomes"
    )
    logger.info("requests per outcome: %s", dict(outcomes.collect()))
    return cleansed


def _lookup_street_codes(addresses: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Confirm the input code by street and house number, and find the matching code if unique.

    Each address is looked up twice in one join: against all codes (``only`` = 0) and against its
    own. The three street key columns are hashed to 96 bits, which keeps shuffled rows narrow.
    """
    code_filter = F.explode(
        F.array_distinct(F.array(F.lit(0), F.zeroifnull("cep")))
    ).alias("only")
    hashes = F.xxhash64(*_STREET_KEY).alias("street_hash"), F.hash(*_STREET_KEY).alias(
        "street_check"
    )
    join_keys = ["street_hash", "street_check", "only"]
    position = encode_house_number(F.col("house_number")).alias("at")
    input_df = addresses.dropna(subset=_STREET_KEY).select(
        "request_id", "cep", position, *hashes
    )
    candidates = reference_df.filter(F.col("cep").between(1, MAX_POSTAL_CODE)).dropna(
        subset=_STREET_KEY
    )
    input_keys = input_df.select("street_hash").distinct()
    candidates = join_lookup_table(
        candidates.select("cep", "stretch", *hashes),
        input_keys,
        "street_hash",
        "left_semi",
    )
    matches = with_covering_values(
        input_df.select("*", code_filter).drop("cep"),
        explode_number_intervals(
            candidates.select("*", F.col("cep").alias("value"), code_filter)
        ),
        join_keys,
    )
    unique_matches = matches.filter(F.col("n_values") == 1)
    return unique_matches.groupBy("request_id").agg(
        F.max(F.when(F.col("only") > 0, F.col("min_value"))).alias("confirmed"),
        F.max(F.when(F.col("only") == 0, F.col("min_value"))).alias("found"),
    )


def _lookup_locality_codes(addresses: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Return a single-code town's code, and the input code if it belongs to the input locality."""
    locality_codes = code_lookup.withColumns(
        {"uf": fold("uf"), "locality": fold("nome_localidade")}
    )
    locality_codes = materialize(
        locality_codes.select("cep", "code_level", hash_locality_key())
    ).dropna()
    town_codes = (
        locality_codes.filter(F.col("code_level") == "locality")
        .groupBy("place")
        .agg(F.when(F.count("*") == 1, F.min("cep")).alias("town"))
    )
    plausible_codes = locality_codes.select(
        "cep", "place", F.col("cep").alias("plausible")
    )
    input_df = addresses.select("request_id", "cep", hash_locality_key())
    joined = join_lookup_table(
        join_lookup_table(input_df, town_codes, "place"),
        plausible_codes,
        ["cep", "place"],
    )
    return joined.select("request_id", "town", "plausible")
