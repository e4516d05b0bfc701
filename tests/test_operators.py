"""Compare generic operators with brute-force results on inputs spread over many partitions."""

from __future__ import annotations

import random
from itertools import accumulate, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streetbook.operators import columns, relational
from streetbook.operators.graphs import connected_components, follow_pointers
from streetbook.operators.intervals import (
    NO_LOWER_BOUND,
    NO_UPPER_BOUND,
    with_covering_values,
)
from streetbook.operators.ordered import RangePartitionedRows
from streetbook.operators.similarity import find_fuzzy_matches
from tests.support import assert_same_rows, create_df, timestamp_at_hour

pytestmark = pytest.mark.usefixtures("many_partitions")

INF, NAN = float("inf"), float("nan")


def test_null_filling_and_replacement_respect_column_types(spark):
    df = create_df(
        spark,
        "n bigint, x double, s string",
        [(None, NAN, None), (0, INF, "0"), (1, -INF, "")],
    )
    filled_df = columns.fill_missing(df)
    assert_same_rows(filled_df, [(0, 0.0, "0"), (0, INF, "0"), (1, -INF, "")])
    assert_same_rows(
        columns.infinity_to_null(filled_df),
        [(0, 0.0, "0"), (0, None, "0"), (1, -INF, "")],
    )
    assert_same_rows(
        columns.sentinel_to_null(filled_df),
        [(None, None, "0"), (None, INF, "0"), (1, -INF, "")],
    )


def test_string_conversions_preserve_nulls(spark):
    rows = [(1, timestamp_at_hour(1.5), "\n"), (None, None, "a\nb")]
    df = create_df(spark, "n bigint, t timestamp, s string", rows)
    assert_same_rows(columns.stringify(df), [("1", "2024-03-01 01:30:00", ""), rows[1]])
    assert_same_rows(
        columns.flatten_newlines(df),
        [(1, timestamp_at_hour(1.5), ""), (None, None, "a b")],
    )


def test_union_drop_all_null_rows_and_rename(spark):
    dfs = [
        create_df(spark, "a int, b int", [(1, 2), (None, None)]),
        create_df(spark, "c int, a int", [(3, 4)]),
    ]
    df = relational.drop_all_null_rows(relational.union_parts(dfs))
    renamed_df = relational.select_and_rename(df, {"c": "a", "a": "c"})
    assert renamed_df.columns == ["a", "c"]
    assert_same_rows(renamed_df, [(None, 1), (3, 4)])


def test_first_in_order_sorts_nulls_last(spark):
    df = create_df(
        spark, "a string, b int", [(None, 0), ("x", None), ("x", 2), ("y", 1)]
    )
    first_df = df.agg(relational.first_in_order("a", "b").alias("first"))
    assert_same_rows(first_df.select("first.a", "first.b"), [("x", 2)])


@pytest.mark.parametrize("n_rows", [0, 3, 500])
def test_range_partitioned_rows_match_window_functions(spark, n_rows):
    rng = random.Random(n_rows)
    groups = rng.choices(["hot", "a", "b", None], [20, 1, 1, 3], k=n_rows)
    rows = [(group, n, rng.choice([None, 1, 2, -5])) for n, group in enumerate(groups)]
    df = create_df(spark, "g string, n int, v int", rows)

    actual = (
        RangePartitionedRows(df, ["g", "n"])
        .add_previous({"v": "before"}, within=["g"])
        .add_next({"n": "after"})
        .add_running_totals({"total": F.zeroifnull("before")})
    )
    global_window = Window.orderBy("g", "n")
    expected = (
        df.withColumn("before", F.lag("v").over(Window.partitionBy("g").orderBy("n")))
        .withColumn("after", F.lead("n").over(global_window))
        .withColumn("total", F.sum(F.zeroifnull("before")).over(global_window))
    )
    assert_same_rows(actual.rows, expected)


@pytest.mark.parametrize("direct_limit", [0, 20, 1000])
def test_covering_values_match_range_join(spark, direct_limit):
    rng = random.Random(direct_limit)

    def sample_group() -> int | None:
        return rng.choices([0, 1, 2, 3, None], [30, 5, 1, 1, 1])[0]

    points = [(n, sample_group(), rng.randint(-5, 200)) for n in range(300)]
    starts = [rng.randint(0, 200) for _ in range(250)]
    intervals = [
        (sample_group(), s, s + rng.randint(-2, 40), rng.randint(0, 40)) for s in starts
    ]
    intervals += [
        (0, NO_LOWER_BOUND, 7, 50),
        (1, NO_LOWER_BOUND, NO_UPPER_BOUND, 50),
    ] * 2
    expected = []
    for n, g, at in points:
        values = {
            v
            for key, start, end, v in intervals
            if g is not None and key == g and start <= at < end
        }
        expected.append((n, g, at, len(values), min(values, default=None)))

    actual = with_covering_values(
        create_df(spark, "n int, g int, at bigint", points),
        create_df(spark, "g int, start bigint, end bigint, value int", intervals),
        ["g"],
        direct_limit,
    )
    assert_same_rows(actual, expected)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        costs = (
            min(row[j + 1] + 1, row[j] + (char_a != char_b))
            for j, char_b in enumerate(b)
        )
        row = list(accumulate(costs, lambda left, cost: min(left + 1, cost), initial=i))
    return row[-1]


@pytest.mark.parametrize(("max_distance", "comparisons"), [(1, 1), (2, 2), (2, 1000)])
def test_fuzzy_matches_equal_all_pairs_comparison(spark, max_distance, comparisons):
    rng = random.Random(comparisons)

    def generate_rows() -> list[tuple]:
        suffixes = (
            "".join(rng.choices("abç", k=rng.randint(0, 6))) for _ in range(200)
        )
        return list(
            {(rng.choice([1, None]), rng.choice(["", "rua a"]) + s) for s in suffixes}
        )

    probes, targets = generate_rows(), generate_rows()
    expected = [
        (probe_key, probe, target, distance)
        for (probe_key, probe), (target_key, target) in product(probes, targets)
        if probe_key == target_key
        and (distance := edit_distance(probe, target)) <= max_distance
    ]
    actual = find_fuzzy_matches(
        create_df(spark, "g int, probe string", probes),
        create_df(spark, "g int, target string", targets),
        ["g"],
        max_distance,
        comparisons,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("kind", "name"), [("bigint", int), ("string", lambda n: f"é{n}")]
)
def test_connected_components_handles_chains_stars_and_random_edges(spark, kind, name):
    rng = random.Random(1)
    chain = rng.sample(range(600), 600)
    edges = list(zip(chain, chain[1:])) + [(999, n) for n in range(700, 900)]
    edges += [(rng.randint(1000, 1300), rng.randint(1000, 1300)) for _ in range(150)]
    edges = [(name(a), name(b)) for a, b in edges]

    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if len(nodes) > 1
    ]
    ignored_edges = [(name(5000), name(5000)), (name(5001), None)]
    edges_df = create_df(spark, f"a {kind}, b {kind}", edges * 2 + ignored_edges)
    assert_same_rows(connected_components(edges_df, edges_per_task=200), expected)


def test_add_nearest_finds_values_across_partitions(spark, many_partitions):
    known = {(0, 20): "a", (0, 250): "b", (1, 100): "c"}
    rows = [(group, n, known.get((group, n))) for group in range(3) for n in range(300)]
    ordered = RangePartitionedRows(
        create_df(spark, "g int, n int, value string", rows), ["g", "n"]
    )

    def find_nearest(group: int, positions: range) -> str | None:
        return next((known[group, n] for n in positions if (group, n) in known), None)

    expected = [
        (
            group,
            n,
            value,
            find_nearest(group, range(n, -1, -1)),
            find_nearest(group, range(n, 300)),
        )
        for group, n, value in rows
    ]
    assert_same_rows(
        ordered.add_nearest("value", "before", "after", ["g"]).rows, expected
    )


def test_follow_pointers_handles_long_chains_cycles_and_dangling_references(spark):
    rng = random.Random(2)
    successors = {n: n + 1 for n in range(300)} | {300: None, 400: 400}
    successors |= {n: rng.choice([None, 7, *range(500, 720)]) for n in range(500, 700)}
    successors |= {n: 800 + (n + 1) % 64 for n in range(800, 900)}

    def find_root(node: int) -> tuple[int | None, int | None]:
        for hops in range(len(successors) + 1):
            if successors.get(node) is None:
                return node, hops
            node = successors[node]
        return None, None

    actual = follow_pointers(
        create_df(spark, "node bigint, next bigint", successors.items())
    )
    assert_same_rows(actual, [(node, *find_root(node)) for node in successors])
