"""Tests for conforming raw feeds to the common data model, using hand-written expected results."""

from datetime import date

import pytest

from gridledger.conform.crosswalk import (
    STANDARD_ENTRIES,
    apply_edits,
    standard_crosswalk,
)
from gridledger.conform.entities import CIRCUIT, ENTITIES, INSTALLED_DER, PLANNED_DER
from gridledger.conform.links import get_circuits_from_feeds, flag_links
from gridledger.conform.records import conform
from gridledger.sources.dataset import read_feeds
from gridledger.sources.feeds import (
    U1_CIRCUITS,
    U1_INSTALLED,
    U1_PLANNED,
    U2_CIRCUITS,
    U2_INSTALLED,
    U2_PLANNED,
)
from tests.datasets import EDITS, EDITS_SCHEMA
from tests.support import assert_rows, make_df, make_raw_df, make_raw_row


def test_rolls_up_latest_segment_rows_and_scopes_circuit_ids_by_utility(spark):
    segments_df = make_raw_df(
        spark,
        U1_CIRCUITS,
        (
            "2025-01-05",
            "7",
            "1",
            "34.5",
            "99",
            "0.1",
            "2030-01-01",
            "red",
            "1000",
            "superseded",
        ),
        ("2025-02-05", "7", "1", "13.2", "9", "2", "11/2/2024", "blue", "10.0004"),
        (
            "2025-01-05",
            "7",
            "2",
            "4.8",
            "10",
            "1.5",
            "2024/12/01",
            "green",
            "0.0001",
            "not sent again",
        ),
        ("2025-02-05", "7", None, "N/A", "N/A"),
        ("2025-02-05", None, "1", "500"),
    )
    circuits_df = make_raw_df(
        spark,
        U2_CIRCUITS,
        ("2025-01-05", "7", "4", ".5", "1", "TBD", "teal", "0.2", "1.23456"),
    )
    assert_rows(
        conform(CIRCUIT, {U1_CIRCUITS: segments_df, U2_CIRCUITS: circuits_df}).select(
            "circuit_bk", *CIRCUIT.tracked
        ),
        [
            (
                "U1|7",
                13.2,
                10.0,
                1.5,
                date(2024, 12, 1),
                "green",
                None,
                10.001,
                3,
                "not sent again",
            ),
            ("U2|7", 4.0, None, 1.0, None, "teal", 0.2, 1.23456, 1, None),
        ],
    )


def test_cost_and_technology_mix_follow_utility_specific_rules(spark):
    capacities = {
        "solarpv": "0.5",
        "energystoragesystem": "2",
        "wind": "0",
        "hydro": "-1",
        "other": "x",
        "hybrid": "1",
    }
    project_rows = [
        make_raw_row(
            U1_INSTALLED,
            "2025-01-05",
            "mixed",
            **capacities,
            totalchargescesir="10",
            totalchargesconstruction="5"
        ),
        make_raw_row(
            U1_INSTALLED,
            "2025-01-05",
            "one charge",
            totalchargescesir="N/A",
            totalchargesconstruction="5",
        ),
        make_raw_row(U1_INSTALLED, "2025-01-05", "bare"),
    ]
    units_df = make_raw_df(
        spark,
        U2_INSTALLED,
        ("2025-01-05", "unit", "7", "Solar", "1", "1 Test Lane", "N/A"),
    )
    der_df = conform(
        INSTALLED_DER,
        {
            U1_INSTALLED: make_df(spark, U1_INSTALLED.schema, project_rows),
            U2_INSTALLED: units_df,
        },
    )
    assert {
        row.der_id: (row.interconnection_cost, row.technology_mix)
        for row in der_df.collect()
    } == {
        "mixed": (15.0, {"SOLAR": 0.5, "STORAGE": 2.0}),
        "one charge": (5.0, {}),
        "bare": (0.0, {}),
        "unit": (None, None),
    }


def test_der_types_and_circuit_links_require_exact_match_within_utility(spark):
    day = "2025-01-05"
    raw_dfs = {
        U1_CIRCUITS: make_raw_df(
            spark, U1_CIRCUITS, (day, "007", "1"), (day, "007", "2"), (day, None)
        ),
        U2_CIRCUITS: make_raw_df(spark, U2_CIRCUITS),
        U1_PLANNED: make_raw_df(
            spark,
            U1_PLANNED,
            (day, "a", "007", "langas"),
            (day, "b", "7", "Solar"),
            (day, "c"),
        ),
        U2_PLANNED: make_raw_df(
            spark, U2_PLANNED, (day, "a", "007", "Solar"), (day, "b", None, "Solar ")
        ),
    }
    der_df = flag_links(conform(PLANNED_DER, raw_dfs), get_circuits_from_feeds(raw_dfs))
    unmatched_rows = [(key, "OTHER", False) for key in ("U1|b", "U1|c", "U2|b")]
    assert_rows(
        der_df.select("der_bk", "der_type", "has_valid_circuit_link"),
        [("U1|a", "BIOGAS", True), ("U2|a", "SOLAR", False), *unmatched_rows],
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_column_projection_does_not_change_tie_breaking(spark, awkward_dir, entity):
    raw_dfs = read_feeds(spark, awkward_dir, entity.feeds)
    projected_df = conform(entity.only(entity.capacity), raw_dfs)
    assert_rows(projected_df, conform(entity, raw_dfs).select(*projected_df.columns))


def test_projection_rejects_unknown_column():
    with pytest.raises(ValueError, match="no column colour"):
        CIRCUIT.only("colour")


def test_latest_crosswalk_edit_upserts_or_deletes_code(spark):
    edited_df = apply_edits(
        standard_crosswalk(spark), make_df(spark, EDITS_SCHEMA, EDITS)
    )
    removed = {("U2", "Solar", "SOLAR"), ("U1", "SolarPV", "SOLAR")}
    added = {
        ("U1", "Mystery", "HYDRO"),
        ("U1", "SolarPV", "HYBRID"),
        ("U2", "Never sent", "CHP"),
    }
    assert_rows(edited_df, set(STANDARD_ENTRIES) - removed | added)
