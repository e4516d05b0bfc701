"""Candidate generation (blocking) for matching input addresses to streets.

Any single address field may be wrong, so three blocking keys are used: postal code, locality and
name, and state and name. Every street in a block is compared with the address on the remaining
fields and the house number. A street is a candidate unless it is dominated, i.e. another street
matches a strict superset of its matching fields. Streets that match on the same fields are all
kept, since one of them may be more similar on the rest.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetbook.functions.stretches import street_range_contains
from streetbook.functions.text import fold
from streetbook.operators.crowds import find_skewed_keys
from streetbook.operators.intervals import DIRECT_JOIN_LIMIT, with_covering_values
from streetbook.operators.partitioning import repartition_for_sort
from streetbook.operators.relational import (
    join_lookup_table,
    union_parts,
    with_group_size,
)
from streetbook.operators.similarity import join_closest_matches
from streetbook.plans.addresses.by_code import CODES_PER_SECTOR
from streetbook.plans.addresses.by_street import (
    MAX_EDITS,
    encode_house_number,
    explode_number_intervals,
)
from streetbook.plans.addresses.requests import build_normalized_postal_rows
from streetbook.sources.scratch import materialize

# Maps each blocking key to its comparison fields, most selective first.
_BLOCKING_RULES = {
    ("cep",): ("name", "neighbourhood", "locality", "uf", "kind"),
    ("locality", "name"): ("cep", "sector", "neighbourhood", "uf", "kind"),
    ("uf", "name"): ("cep", "sector", "locality", "neighbourhood", "kind"),
}
# An agreement mask has one bit per comparison field, plus one for the house number.
_N_FIELDS = 5
_NUMBER_MATCH_BIT = 1 << _N_FIELDS
# Index of the street type in the comparison fields of every blocking rule.
_STREET_TYPE_INDEX = 4
_INTEGER_FIELDS = ("cep", "sector")
_PROBE_KEY = ["request_id", "probe"]
# Stopwords that users include or omit inconsistently.
_STOPWORD_PATTERN = r"\b(?:d|da|das|de|do|dos) "


def build_street_entries(
    streets: DataFrame, neighbourhoods: DataFrame, localities: DataFrame
) -> DataFrame:
    """Return normalised postal rows with ``log_nu``, ``entry_id``, ``names`` and ``kinds``.

    ``names`` holds the full and short names, without the street type or stopwords. ``kinds`` holds
    the street type and its abbreviation. Duplicate streets produce duplicate entries.
    """
    passthrough_cols = ["log_nu", "log_no", "log_no_abrev", "log_sta_tlo", "tlo_tx"]
    streets_with_id = streets.filter(F.col("log_nu").isNotNull())
    rows = build_normalized_postal_rows(
        streets_with_id,
        neighbourhoods,
        localities,
        passthrough_cols,
        keep_street_repeats=True,
    )
    short_label = F.col("short")
    has_type = ~F.col("log_sta_tlo").eqNullSafe("N")
    short_name = F.when(has_type, _remove_first_word(short_label)).otherwise(
        short_label
    )
    entries = rows.withColumn("short", fold("log_no_abrev")).select(
        "log_nu",
        "cep",
        "uf",
        "locality",
        "neighbourhood",
        "street",
        "stretch",
        _remove_stopwords(fold("log_no"), short_name).alias("names"),
        F.array(fold("tlo_tx"), F.when(has_type, first_word(short_label))).alias(
            "kinds"
        ),
    )
    return entries.withColumn("entry_id", F.xxhash64(*entries.columns))


def first_word(text: Column) -> Column:
    return F.substring_index(text, " ", 1)


def street_name_variants(street: Column) -> Column:
    """Return a normalised street name without and with its first word, which may be its type."""
    return _remove_stopwords(_remove_first_word(street), street)


def generate_candidates(
    addresses: DataFrame, entries: DataFrame, direct_limit: int = 4 * DIRECT_JOIN_LIMIT
) -> DataFrame:
    """Return candidate (``request_id``, ``entry_id``) pairs with their tie count, ``n_alike``.

    ``addresses`` are normalised requests with ``names`` from :func:`street_name_variants`. A block
    with at most ``direct_limit`` street name variants is joined directly to its addresses. Larger
    blocks are split on their comparison fields, which gives the same rows without an all-pairs join.
    """
    named_entries = entries.withColumn("name", F.explode(F.array_distinct("names")))
    probes = _explode_blocking_keys(
        _expand_name_variants(addresses, named_entries),
        "typed",
        "request_id",
        "house_number",
    )
    type_cols = {
        "kind": F.col("kinds")[0],
        "short_kind": _hash_or_null(F.col("kinds")[1]),
    }
    targets = _explode_blocking_keys(
        named_entries.withColumns(type_cols),
        "listed",
        "entry_id",
        "stretch",
        "short_kind",
    )

    n_rows = len(_BLOCKING_RULES) * (entries.count() + addresses.count())
    skewed_keys = find_skewed_keys(targets, ["anchor"], direct_limit)
    if skewed_keys is None:
        matches = _explode_entry_ids(
            _find_best_matches_by_join(probes, targets, n_rows)
        )
    else:
        small_blocks, oversized_blocks = _split_by_block_size(
            probes, targets, skewed_keys
        )
        direct_matches = _explode_entry_ids(
            _find_best_matches_by_join(*small_blocks, n_rows)
        )
        matches = direct_matches.unionByName(
            _match_oversized_blocks(*oversized_blocks, direct_limit, n_rows)
        )
    return matches.groupBy("request_id", "entry_id").agg(
        F.min("n_values").alias("n_alike")
    )


def _expand_name_variants(addresses: DataFrame, named_entries: DataFrame) -> DataFrame:
    """Return a row per address and ``name`` variant, adding the closest names if none matches."""
    keys = ["locality", "name"]

    def explode_names(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("name", F.explode(F.array_distinct("names")))
        return exploded.withColumn("kind", first_word(F.col("street"))).drop(
            "street", "names"
        )

    variants = explode_names(addresses)
    blocking_key = F.xxhash64(*keys).alias("anchor")
    reference_names = materialize(named_entries.select(*keys).dropna().distinct())
    request_keys = variants.dropna(subset=keys).select("request_id", blocking_key)
    exact_matches = join_lookup_table(
        request_keys, reference_names.select(blocking_key), "anchor", "left_semi"
    )
    unmatched = explode_names(addresses.join(exact_matches, "request_id", "left_anti"))
    misspelt = materialize(unmatched.dropna(subset=keys))
    corrected = join_closest_matches(
        misspelt, reference_names, ["locality"], "name", MAX_EDITS
    )
    corrected = corrected.withColumn("name", F.col("target")).select(*variants.columns)
    return variants.unionByName(materialize(corrected))


def _explode_blocking_keys(
    df: DataFrame, fields_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return a row per complete blocking key with an array of comparison fields, hashing strings."""
    df = df.withColumn("sector", F.floor(F.col("cep") / CODES_PER_SECTOR))
    blocks = []
    for keys, fields in _BLOCKING_RULES.items():
        is_complete = F.concat(*(F.col(key).cast("string") for key in keys)).isNotNull()
        blocking_key = F.when(is_complete, F.xxhash64(F.lit(" ".join(keys)), *keys))
        values = F.array(
            *(
                F.col(c) if c in _INTEGER_FIELDS else _hash_or_null(F.col(c))
                for c in fields
            )
        )
        blocks.append(F.struct(blocking_key.alias("anchor"), values.alias(fields_col)))
    return df.select(*passthrough_cols, F.inline(F.array(*blocks))).dropna(
        subset="anchor"
    )


def _hash_or_null(text: Column) -> Column:
    return F.when(text.isNotNull(), F.xxhash64(text))


def _split_by_block_size(
    probes: DataFrame, targets: DataFrame, skewed_keys: DataFrame
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split probes and targets into small blocks and the oversized blocks in ``skewed_keys``."""
    small = [
        join_lookup_table(df, skewed_keys, "anchor", "left_anti")
        for df in (probes, targets)
    ]
    oversized = (
        join_lookup_table(df, skewed_keys, "anchor", "left_semi")
        for df in (probes, targets)
    )
    return small, [materialize(df) for df in oversized]


def _find_best_matches_by_join(
    probes: DataFrame, targets: DataFrame, n_rows: int
) -> DataFrame:
    """Return a row per probe and non-dominated ``agreement`` mask, with its ``entry_ids``.

    Each block's few targets are joined as one array, so dominated matches are never exploded.
    """

    def compute_agreement_mask(target: Column) -> Column:
        conditions = [
            F.col("typed")[i] == target["listed"][i] for i in range(_N_FIELDS)
        ]
        conditions[_STREET_TYPE_INDEX] |= (
            F.col("typed")[_STREET_TYPE_INDEX] == target["short_kind"]
        )
        number_in_range = street_range_contains(
            target["stretch"], F.col("house_number")
        )
        conditions.append(F.coalesce(number_in_range, F.lit(True)))
        return reduce(
            add,
            (
                F.when(cond, 1 << bit).otherwise(0)
                for bit, cond in enumerate(conditions)
            ),
        )

    def is_non_dominated(mask: Column) -> Column:
        return ~_is_dominated(mask, F.col("found"))

    def get_entries_for_mask(mask: Column) -> Column:
        ids = F.col("offers")["entry_id"]
        matching_ids = F.array_distinct(
            F.filter(ids, lambda _, i: F.col("agreements")[i] == mask)
        )
        return F.struct(mask.alias("agreement"), matching_ids.alias("entry_ids"))

    probes, targets = (
        repartition_for_sort(df, ["anchor"], n_rows) for df in (probes, targets)
    )
    target_list = F.collect_list(F.struct(*targets.drop("anchor").columns)).alias(
        "offers"
    )
    targets_by_block = targets.groupBy("anchor").agg(target_list)
    return (
        probes.join(targets_by_block.hint("merge"), "anchor")
        .withColumn("agreements", F.transform("offers", compute_agreement_mask))
        .withColumn("found", F.array_distinct("agreements"))
        .select(
            *probes.columns,
            F.inline(
                F.transform(F.filter("found", is_non_dominated), get_entries_for_mask)
            ),
        )
    )


def _explode_entry_ids(best_matches: DataFrame) -> DataFrame:
    """Explode ``entry_ids``, keeping the array size as ``n_values``."""
    with_counts = best_matches.withColumn(
        "n_values", F.size("entry_ids").cast("bigint")
    )
    return with_counts.select(
        "request_id", "n_values", F.explode("entry_ids").alias("entry_id")
    )


def _match_oversized_blocks(
    probes: DataFrame, targets: DataFrame, direct_limit: int, n_rows: int
) -> DataFrame:
    """Return each probe's non-dominated matches in oversized blocks, with their tie counts.

    Oversized blocks are recursively split on each remaining field. The streets with a given
    agreement mask then either share a small sub-block, which is joined directly, or the mask is that
    of an oversized block, where only the house number remains to be looked up.
    """
    probes = probes.withColumn(
        "probe", F.xxhash64("anchor", F.col("typed").cast("string"))
    )
    small_blocks = []
    oversized_blocks = [[df.withColumn("agreed", F.lit(0)) for df in (probes, targets)]]
    while True:
        probes, targets = oversized_blocks[-1]
        probes, targets = _split_into_subblocks(probes, "typed"), _split_into_subblocks(
            targets, "listed", "short_kind"
        )
        skewed_keys = find_skewed_keys(targets, ["anchor"], direct_limit)
        if skewed_keys is None:
            small_blocks.append([probes, targets])
            break
        small, oversized = _split_by_block_size(probes, targets, skewed_keys)
        small_blocks.append(small)
        oversized_blocks.append(oversized)

    direct_matches = _find_best_matches_by_join(
        *map(union_parts, zip(*small_blocks)), n_rows
    )
    block_agreements = _compute_block_agreements(
        *map(union_parts, zip(*oversized_blocks))
    )
    agreements = union_parts(
        [direct_matches.select(*_PROBE_KEY, "agreement", "entry_ids"), block_agreements]
    )
    best_matches = materialize(
        _drop_dominated_agreements(agreements, "entry_ids", "anchor", "at")
    )

    # Look up the streets once per block and house number, however many addresses share them.
    point_matches = best_matches.dropna(subset="at")
    points = point_matches.select("anchor", "at").distinct()
    intervals = explode_number_intervals(
        union_parts(targets for _, targets in oversized_blocks)
    )
    in_interval = (F.col("start") <= F.col("at")) & (F.col("at") < F.col("end"))
    tied_entries = join_lookup_table(
        intervals, points, "anchor", "inner", in_interval
    ).select("anchor", "at", "entry_id")
    tied_entries = with_group_size(
        materialize(tied_entries.distinct()), ["anchor", "at"], "n_values"
    )
    range_matches = join_lookup_table(
        point_matches, tied_entries, ["anchor", "at"], "inner"
    )
    return _explode_entry_ids(best_matches).unionByName(
        range_matches.select("request_id", "n_values", "entry_id")
    )


def _split_into_subblocks(
    df: DataFrame, fields_col: str, *alt_type_cols: str
) -> DataFrame:
    """Return a row per field after those in the ``agreed`` mask, adding it to the blocking key."""
    values = [(bit, F.col(fields_col)[bit]) for bit in range(_N_FIELDS)]
    values += [(_STREET_TYPE_INDEX, F.col(type_col)) for type_col in alt_type_cols]

    def build_subblock(bit: int, value: Column) -> Column:
        blocking_key = F.xxhash64("anchor", F.lit(bit), value)
        mask = F.col("agreed")
        subblock = F.struct(
            blocking_key.alias("anchor"), (mask + (1 << bit)).alias("agreed")
        )
        return F.when(value.isNotNull() & (mask < (1 << bit)), subblock)

    subblocks = F.inline(
        F.array(*(build_subblock(bit, value) for bit, value in values))
    )
    return df.select(*df.drop("anchor", "agreed").columns, subblocks).dropna(
        subset="anchor"
    )


def _compute_block_agreements(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each probe's block mask, plus one with the number bit if a street covers its number."""
    agreement = F.explode(F.array("agreed", F.col("agreed") + _NUMBER_MATCH_BIT))
    encoded_number = encode_house_number(
        F.when(F.col("agreement") >= _NUMBER_MATCH_BIT, F.col("house_number"))
    )
    points = probes.withColumn("agreement", agreement)
    points = points.select(
        *_PROBE_KEY, "anchor", "agreement", encoded_number.alias("at")
    )
    intervals = explode_number_intervals(targets.withColumn("value", F.lit(0)))
    covered_points = with_covering_values(points, intervals, ["anchor"]).filter(
        "n_values > 0"
    )
    return covered_points.select(*points.columns)


def _drop_dominated_agreements(
    agreements: DataFrame, *passthrough_cols: str
) -> DataFrame:
    # The list is bounded: a probe is in at most 32 sub-blocks, with at most 64 masks in each.
    agreement_list = F.collect_list(F.struct("agreement", *passthrough_cols)).alias(
        "found"
    )
    masks = F.col("found")["agreement"]
    non_dominated = F.inline(
        F.filter("found", lambda x: ~_is_dominated(x["agreement"], masks))
    )
    return (
        agreements.groupBy(*_PROBE_KEY)
        .agg(agreement_list)
        .select("request_id", non_dominated)
    )


def _is_dominated(mask: Column, masks: Column) -> Column:
    return F.exists(
        masks, lambda other: (other != mask) & (other.bitwiseAND(mask) == mask)
    )


def _remove_first_word(text: Column) -> Column:
    return F.substr(text, F.instr(text, " ") + 1)


def _remove_stopwords(*names: Column) -> Column:
    return F.array(*(F.regexp_replace(name, _STOPWORD_PATTERN, "") for name in names))
