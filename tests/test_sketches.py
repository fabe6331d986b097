"""Tests comparing sketch estimates with exact results on data whose cardinality exceeds sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest

from gridledger.quality import queries
from gridledger.quality.sketches import QUANTILES
from gridledger.sources.feeds import U1_CIRCUITS, U2_INSTALLED
from tests.datasets import write_dataset
from tests.support import make_raw_row

CANONICAL_TYPES = {"Solar": "SOLAR", "Wind": "WIND", None: "OTHER"}


@pytest.fixture(scope="module")
def units() -> list[tuple]:
    """Generate synthetic DER rows as (month, id, circuit, type code, rating) tuples."""
    rng = Random(0)

    def make_unit(month: int) -> tuple:
        der_id = rng.choice([None, *[f"d{rng.randrange(month * 20_000)}"] * 20])
        circuit_weights = {
            "hot": 33,
            "warm": 1.2,
            "mild": 0.3,
            None: 5,
            f"c{rng.randrange(50_000)}": 60,
        }
        rating = rng.choice([None, 0.0, *[round(rng.lognormvariate(0, 2), 4)] * 10])
        return (
            month,
            der_id,
            *rng.choices(list(circuit_weights), circuit_weights.values()),
            rng.choice(list(CANONICAL_TYPES)),
            rating,
        )

    return [make_unit(month) for month in (1, 2, 4) for _ in range(15_000)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, units) -> str:
    rows = (
        make_raw_row(U2_INSTALLED, f"2025-0{month}-01", *fields, str(rating))
        for month, *fields, rating in units
    )
    keys = [("1", "23"), ("12", "3"), ("1", None), ("1", ""), ("1", "23"), (None, "9")]
    segments = [
        *(make_raw_row(U1_CIRCUITS, "2025-01-05", *key) for key in keys),
        make_raw_row(U1_CIRCUITS, "2025-02-05"),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("sketches"), {U2_INSTALLED: rows, U1_CIRCUITS: segments}
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, units):
    monthly_rows = queries.approx_distinct_keys(spark, data_dir).collect()
    counts = {(row.feed, row.month_start.month): row[2:] for row in monthly_rows}
    assert (counts.pop((U1_CIRCUITS.name, 1)), counts.pop((U1_CIRCUITS.name, 2))) == (
        (6, 4, 4),
        (1, 0, 4),
    )
    assert len(counts) == 3
    for (_, month), (row_count, month_keys, total_keys) in counts.items():
        assert row_count == 15_000
        assert month_keys == pytest.approx(
            len({unit[1] for unit in units if unit[0] == month} - {None}), rel=0.05
        )
        assert total_keys == pytest.approx(
            len({unit[1] for unit in units if unit[0] <= month} - {None}), rel=0.05
        )


def test_approx_quantiles_are_observed_ratings_within_rank_tolerance(
    spark, data_dir, units
):
    groups = queries.approx_nameplate_quantiles(spark, data_dir).collect()
    assert len(groups) == 9
    for group in groups:
        group_units = (
            unit
            for unit in units
            if (unit[0], CANONICAL_TYPES[unit[3]])
            == (group.month_start.month, group.der_type)
        )
        ratings = sorted(rating for *_, rating in group_units if rating is not None)
        assert group.rated_rows == len(ratings)
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(ratings, group[name]) + 1
            max_rank = bisect_right(ratings, group[name])
            tolerance = 0.005 * len(ratings) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(ratings)
                <= max_rank + tolerance
            )


def test_approx_heavy_circuits_returns_exactly_the_heavy_hitters(
    spark, data_dir, units
):
    exact_counts = Counter(unit[2] for unit in units if unit[2])
    heavy_hitters = [
        row
        for row in queries.approx_heavy_circuits(spark, data_dir).collect()
        if row.feed == U2_INSTALLED.name
    ]
    assert {row.circuit_id for row in heavy_hitters} == {"hot", "warm"}
    for row in heavy_hitters:
        assert row.feed_rows == exact_counts.total()
        assert (
            abs(row.estimated_rows - exact_counts[row.circuit_id])
            <= 0.005 * exact_counts.total()
        )
