"""Tests for the generic operators, using fixed examples and brute-force reference results on random rows."""

from collections import defaultdict
from datetime import timedelta
from itertools import groupby, product
from random import Random

import pytest
from pyspark.sql.functions import col

from gridledger.operators.components import connected_components
from gridledger.operators.first_fit import allocate_first_fit
from gridledger.operators.frames import align_to_schema
from gridledger.operators.latest import (
    PERIODS_PER_ROW,
    latest_per_key,
    latest_per_period,
    get_new_rows,
)
from gridledger.operators.lookup import lookup_join, null_safe_semi_join
from gridledger.operators.near_match import match_within_one_edit
from gridledger.operators.running import running_total
from gridledger.operators.versions import (
    filter_changed_rows_skewed,
    build_scd2_versions,
    versions_as_of,
)
from tests.support import assert_rows, at, make_df


def nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def group_by_key(rows: list[tuple], key_length: int = 1) -> list[list[tuple]]:
    """Sort the rows and group them by their first ``key_length`` columns."""
    return [
        list(group)
        for _, group in groupby(
            sorted(rows, key=nulls_first_key), lambda row: row[:key_length]
        )
    ]


def generate_deliveries(periods: int) -> list[tuple]:
    rng = Random(0)
    column_values = (["a", "b", "c", None], range(periods), range(9), ["x", "y", None])
    return [tuple(map(rng.choice, column_values)) for _ in range(150)]


def test_latest_per_key_keeps_whole_row_and_breaks_ties_by_greatest_value(spark):
    rows = [
        ("a", 1, "old", "old"),
        ("a", 2, None, "z"),
        ("a", 2, "b", None),
        ("a", 2, "b", None),
        (None, 0, "n", "n"),
    ]
    df = make_df(
        spark, "key string, time int, one string, two string", rows
    ).repartition(3)
    assert_rows(
        latest_per_key(df, ["key"], ["time"]),
        [("a", 2, "b", None), (None, 0, "n", "n")],
    )


@pytest.mark.parametrize("periods", [1, 4, PERIODS_PER_ROW, 2 * PERIODS_PER_ROW + 1])
def test_latest_per_period_returns_latest_row_for_each_key_and_period(spark, periods):
    rows = generate_deliveries(periods)
    df = make_df(spark, "key string, period int, time int, text string", rows)
    latest_df = latest_per_period(
        df, ["key"], ["period", "time"], col("period"), periods
    )
    assert_rows(latest_df, (group[-1] for group in group_by_key(rows, 2)))


def test_latest_per_period_can_drop_consecutive_duplicates(spark):
    rows = [row for row in generate_deliveries(PERIODS_PER_ROW) if row[3]]
    df = make_df(spark, "key string, period int, time int, text string", rows)
    changes_df = latest_per_period(
        df, ["key"], ["period", "time"], col("period"), PERIODS_PER_ROW, "text"
    )
    latest_rows = [group[-1] for group in group_by_key(rows, 2)]
    texts = {(key, period): text for key, period, _, text in latest_rows}
    expected = [row for row in latest_rows if row[3] != texts.get((row[0], row[1] - 1))]
    assert len(expected) < len(latest_rows)
    assert_rows(changes_df, expected)


def test_get_new_rows_deduplicates_and_is_null_safe(spark):
    incoming_df = make_df(
        spark, "a string, b string", [("x", None), ("x", None), (None, "x"), ("y", "y")]
    )
    existing_df = make_df(spark, incoming_df.schema, [(None, "x"), ("z", "z")])
    assert_rows(get_new_rows(incoming_df, existing_df), [("x", None), ("y", "y")])


def test_lookup_matches_null_keys_and_keeps_unmatched_rows(spark):
    df = make_df(spark, "key string", [("a",), ("b",), (None,)])
    lookup_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert_rows(lookup_join(df, lookup_df, ["key"]), [("a", 1), ("b", None), (None, 2)])


def test_semi_join_keeps_each_matching_row_once_and_is_null_safe(spark):
    df = make_df(
        spark,
        "a string, b string, value int",
        [("x", None, 1), ("x", None, 2), (None, "x", 3), ("x", "", 4)],
    )
    keys_df = make_df(spark, "b string, a string", [(None, "x"), (None, "x")])
    assert_rows(null_safe_semi_join(df, keys_df), [("x", None, 1), ("x", None, 2)])


def test_align_to_schema_matches_columns_by_name(spark):
    target_schema = make_df(spark, "a bigint, `b.c` string, d date", []).schema
    aligned_df = align_to_schema(
        make_df(spark, "`b.c` string, surplus int, a int", [("x", 0, 1)]), target_schema
    )
    assert aligned_df.dtypes == [("a", "bigint"), ("b.c", "string"), ("d", "date")]
    assert_rows(aligned_df, [(1, "x", None)])


def test_scd2_version_stays_open_until_tracked_value_changes(spark):
    days = [at(f"2025-01-0{day}") for day in range(1, 6)]
    rows = zip("kkkkk", days, [None, None, 5, 5, None], "abcde")
    observations_df = make_df(
        spark, "key string, effective_from timestamp, mw int, file string", rows
    )
    versions_df = build_scd2_versions(observations_df, ["key"], ["mw"])
    assert_rows(
        versions_df.drop("key"),
        [
            (days[0], None, "a", days[2], False),
            (days[2], 5, "c", days[4], False),
            (days[4], None, "e", None, True),
        ],
    )
    assert_rows(versions_as_of(versions_df, days[2]).select("file"), [("c",)])


@pytest.mark.parametrize(
    ("values", "state"),
    [([1, 1, 2, None], lambda row: row["mw"]), (range(12), lambda row: row["mw"] > 8)],
    ids=["any change", "crossings"],
)
def test_change_detection_on_skewed_keys_matches_sequential_scan(spark, values, state):
    rng, rows, expected = Random(0), [], []
    for key, count in {"sparse": 8, "some": 40, "dense": 400}.items():
        times = [
            at("2025-01-01") + timedelta(minutes=minute)
            for minute in sorted(rng.sample(range(900), count))
        ]
        readings = rng.choices(values, k=count)
        rows += [(key, time, mw) for time, mw in zip(times, readings)]
        starts = [
            next(run)
            for _, run in groupby(range(count), lambda i: state({"mw": readings[i]}))
        ]
        for i, next_start in zip(starts, [*starts[1:], None]):
            previous_mw = readings[i - 1] if i else None
            effective_to = times[next_start] if next_start else None
            expected.append((key, times[i], readings[i], previous_mw, effective_to))
    changes_df = filter_changed_rows_skewed(
        make_df(spark, "key string, effective_from timestamp, mw int", rows),
        ["key"],
        ["mw"],
        state,
    )
    assert_rows(
        changes_df.select("key", "effective_from", "mw", "previous.mw", "effective_to"),
        expected,
    )


def test_running_totals_carry_across_ranges_and_include_ties(spark):
    rng = Random(0)
    names = ["hot", "hot", "cold", None]
    rows = [
        (rng.choice(names), rng.randrange(60), rng.randrange(9)) for _ in range(300)
    ]

    def compute_total(group: str | None, max_position: int) -> int:
        return sum(
            amount
            for row_group, position, amount in rows
            if row_group == group and position <= max_position
        )

    df = make_df(spark, "name string, place int, amount int", rows)
    totals_df = running_total(df, ["name"], ["place"], col("amount"), ranges=7)
    assert_rows(
        totals_df,
        (
            (*row, compute_total(row[0], row[1]), compute_total(row[0], 60))
            for row in rows
        ),
    )


@pytest.mark.parametrize("page_size", [4, 1024])
def test_first_fit_matches_sequential_allocation(spark, page_size):
    rng, max_long = Random(0), 2**63 - 1
    queues = {
        ("mixed", 60): [rng.choice([0, 1, 2, 3, 17, 40, 90]) for _ in range(70)],
        ("ample", 10_000): [5] * 20,
        ("overdrawn", -3): [0, 1, 2, 1, 1, 1],
        ("vast", max_long): [
            max_long - 3,
            max_long,
            max_long,
            2,
            max_long,
            2,
            1,
            1,
            max_long,
        ],
        ("single", 5): [5],
    }
    rows, expected = [], []
    for (queue, budget), amounts in queues.items():
        remaining = budget
        for turn_no, amount in enumerate(amounts, start=1):
            fits = amount <= remaining
            remaining -= amount * fits
            rows.append((queue, budget, turn_no * 10, amount))
            expected.append((queue, turn_no, fits, remaining))
    rng.shuffle(rows)
    requests_df = make_df(
        spark, "queue string, budget bigint, place int, amount bigint", rows
    )
    allocations_df = allocate_first_fit(requests_df, ["queue"], ["place"], page_size)
    assert_rows(
        allocations_df.select("queue", "turn_no", "fits", "remaining"), expected
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(150)]
    star = [(f"s{i}", "hub") for i in range(150)]
    special_cases = [
        ("x", "y"),
        ("y", "x"),
        ("x", "y"),
        ("loop", "loop"),
        ("alone", None),
    ]
    members = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "a string, b string", chain + star + special_cases)
    ).collect():
        members[component].add(node)
    expected = [
        {node for edge in edges for node in edge}
        for edges in (chain, star, special_cases[:1])
    ]
    assert sorted(members.values(), key=min) == expected
    assert all(component in nodes for component, nodes in members.items())


def test_empty_graph_has_no_components(spark):
    assert_rows(connected_components(make_df(spark, "a string, b string", [])), [])


def test_fuzzy_match_finds_all_short_string_pairs_within_one_edit(spark):
    texts = [
        "".join(chars) for length in range(5) for chars in product("01A", repeat=length)
    ]

    def generate_single_edits(text: str) -> set[str]:
        splits = [
            (text[:i], text[i + skipped :])
            for i in range(len(text) + 1)
            for skipped in (0, 1)
        ]
        return {
            prefix + char + suffix for prefix, suffix in splits for char in ("", *"01A")
        }

    probes_df = make_df(
        spark, "utility string, id string", (("U1", text) for text in texts)
    )
    reference_df = probes_df.union(make_df(spark, probes_df.schema, [("U2", "0")]))
    expected = (
        (text, variant, int(variant != text))
        for text in texts
        for variant in generate_single_edits(text) & set(texts)
    )
    assert_rows(
        match_within_one_edit(probes_df, reference_df, ["utility"], "id").select(
            "id", "match", "distance"
        ),
        expected,
    )
