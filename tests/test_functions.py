"""Tests for column expressions. The malformed strings here are synthetic."""

import csv
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from gridledger.functions.amounts import (
    percentage,
    rounded_difference,
    rounded_sum,
    mw_to_watts,
)
from gridledger.functions.parsing import parse_date, parse_number
from gridledger.functions.periods import (
    batch_label,
    next_load_timestamp,
    timestamp_literal,
    month_start,
    start_of_next_month,
)
from gridledger.functions.records import business_key, content_hash
from tests.support import assert_rows, at, make_df


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    input_df = make_df(spark, f"given {input_type}", ((value,) for value in cases))
    assert_rows(input_df.select("given", column_fn(col("given"))), cases.items())


def test_parse_number_accepts_decimal_and_scientific_notation(spark):
    cases = {
        "12": 12.0,
        "13.20": 13.2,
        " 3\t": 3.0,
        "-0.5": -0.5,
        "1.5E+3": 1500.0,
        "007": 7.0,
        "1e999": math.inf,
    }
    assert_maps(spark, parse_number, cases)


def test_parse_number_returns_null_for_unsupported_formats(spark):
    texts = [
        "",
        ".5",
        "5.",
        "+1",
        "1d",
        "0x1F",
        "NaN",
        "Infinity",
        "1,234",
        "1 2",
        "١٢",
        "3\u00a0",
        "3\u2028",
        None,
    ]
    assert_maps(spark, parse_number, dict.fromkeys(texts))


def test_parse_date_accepts_three_formats_and_ignores_time(spark):
    date_strings = [
        "2024-01-02",
        "2024/01/02",
        "1/2/2024",
        "01/02/2024 11:30 PM",
        "2024/01/02 23:59:59-08",
    ]
    historical_dates = {"1582-10-10": date(1582, 10, 10), "0001-01-01": date.min}
    assert_maps(
        spark,
        parse_date,
        dict.fromkeys(date_strings, date(2024, 1, 2)) | historical_dates,
    )


def test_parse_date_returns_null_for_invalid_or_malformed_dates(spark):
    invalid = ["2024-13-45", "2/30/2025", "2023-02-29", "0000-01-01", "1/1/0000"]
    malformed = [
        "2024-9-3",
        "2024-01/02",
        "2024-01-02T00:00:00",
        " 2024-01-02",
        "2024-01-02\n",
        "TBD",
        "",
        None,
    ]
    assert_maps(spark, parse_date, dict.fromkeys(invalid + malformed))


@pytest.mark.parametrize("partitions", [1, 5])
def test_sums_are_exact_at_rounding_boundary_regardless_of_partitioning(
    spark, partitions
):
    amounts = {
        "tie": [0.0001] * 15 + [1.1, 2.2],
        "negative tie": [-0.0005],
        "huge": [1e300, 1.0],
        "infinite": [math.inf, 1.0],
        "none": [None],
    }
    df = make_df(
        spark,
        "name string, mw double",
        ((name, mw) for name, values in amounts.items() for mw in values),
    )
    sums_df = df.repartition(partitions).groupBy("name").agg(rounded_sum(col("mw")))
    assert_rows(sums_df, zip(amounts, [3.302, -0.001, 1e300, math.inf, None]))


def test_differences_percentages_and_watts_round_half_up(spark):
    assert_maps(
        spark,
        lambda mw: rounded_difference(mw, lit(1.0)),
        {1.0005: 0.001, math.inf: math.inf},
        "double",
    )
    assert_maps(
        spark,
        lambda numerator: percentage(numerator, lit(2000)),
        {1: 0.1, 1005: 50.3, None: None},
        "bigint",
    )
    assert_maps(
        spark,
        mw_to_watts,
        {0.0000005: 1, 4.35: 4_350_000, 1e13: None, math.inf: None},
        "double",
    )


def test_months_and_batch_labels_are_in_utc(spark):
    january_end = at("2025-01-31 23:59:59.999999")
    february_start = at("2025-02-01")
    assert_maps(
        spark,
        month_start,
        {january_end: date(2025, 1, 1), february_start: date(2025, 2, 1)},
        "timestamp",
    )
    assert_maps(
        spark,
        batch_label,
        {january_end: "20250131235959", february_start: "20250201000000"},
        "timestamp",
    )
    assert start_of_next_month(date(2024, 12, 31)) == at("2025-01-01")


def test_row_ingested_at_load_timestamp_belongs_to_next_load(spark):
    february = at("2025-02-01")
    march = at("2025-03-01")
    cases = {at("2025-01-31"): february, february: march, march: None}
    assert_maps(
        spark,
        lambda ingested_at: next_load_timestamp(ingested_at, [march, february]),
        cases,
        "timestamp",
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(datetime(2025, 1, 1))


def test_business_key_is_null_when_id_is_null(spark):
    assert_maps(
        spark,
        lambda record_id: business_key(lit("U1"), record_id),
        {"7": "U1|7", "": "U1|", None: None},
    )


def test_content_hashes_are_equal_iff_values_are(spark):
    string_pairs = [
        ("a|b", "c"),
        ("a", "b|c"),
        (None, "x"),
        ("x", None),
        ("∅", "x"),
        ("", "x"),
        ("-", "x"),
        ("1:x", ""),
    ]
    rows = [
        (*pair, mw)
        for pair in string_pairs
        for mw in (None, 0.0, -0.0, 0.1, math.nextafter(0.1, 1))
    ]
    df = make_df(spark, "one string, two string, mw double", rows)
    hashed_rows = df.select(struct("*"), content_hash(df.schema)).collect()
    assert (
        len({digest for _, digest in hashed_rows})
        == len(set(hashed_rows))
        == len(set(rows))
    )
    assert all(
        len(bytes.fromhex(digest)) == 32 and digest == digest.lower()
        for _, digest in hashed_rows
    )
