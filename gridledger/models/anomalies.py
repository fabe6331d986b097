"""Detection of stale, truncated or mis-scaled (wrong unit) files before they are merged into history.

Each file is profiled into a few metrics and compared with baselines from its feed. Baselines are medians, so they are
robust to bad files. A file is flagged when its deviation from the baseline is both large and statistically significant.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    get,
    greatest,
    lag,
    lit,
    log10,
    log1p,
    percentile_approx,
    regexp_replace,
    row_number,
    sqrt,
    stddev,
    substring_index,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gridledger.conform.entities import CIRCUIT
from gridledger.environment import Environment
from gridledger.functions.parsing import parse_number
from gridledger.functions.periods import timestamp_literal, split_last_load
from gridledger.models.features import has_finite_log
from gridledger.operators.frames import union_all
from gridledger.operators.lookup import lookup_join
from gridledger.quality.raw_checks import FILE_KEY, RECORD_KEY, to_keyed_rows
from gridledger.runtime.scratch import materialize
from gridledger.sources.feeds import Feed, RawFeedFrames

# Matches the parts of a file name that vary within a series: the date and any full-export marker.
FILE_NAME_VARIANT_REGEX = r"(19|20)\d{2}[-_]?\d{2}([-_]?\d{2})?|_full"

# Minimum number of standard deviations from the baseline for a file to be flagged.
ANOMALY_THRESHOLD = 5.0
# A minimum effect size is also required: a quarter of the expected rows missing, or capacities closer on a log scale
# to 10x or 0.1x the baseline than to the baseline itself.
TRUNCATED_ROW_RATIO = 0.75
MIN_LOG10_SCALE_SHIFT = 0.5
# A stale file has at most this fraction of the baseline number of previously unseen records. The likelihood ratio of
# stale versus valid must reach the odds threshold.
STALE_NOVELTY_RATE = 0.1
STALE_ODDS_THRESHOLD = 100
# A series with at least this key change rate contains corrections, so its row count is expected to vary.
CORRECTIONS_SHARE = 0.9
# Minimum key counts for a file's rates and capacity spread, respectively, to contribute to the baselines.
MIN_KNOWN_KEYS = 20
MIN_RATED_KEYS = 5


def screen_files(raw: RawFeedFrames) -> DataFrame:
    """Return anomaly flags for every file, based on its feed's baselines."""
    profiles = materialize(profile_files(raw))
    return flag_files(profiles, *compute_baselines(profiles))


def screen_staged_files(raw: RawFeedFrames, staged_df: DataFrame) -> DataFrame:
    """Return anomaly flags for files staged as rows of ``feed``, ``source_file``, ``ingested_at`` and ``fields``."""

    def to_raw_schema(feed: Feed) -> DataFrame:
        values = (
            get("fields", index).alias(name) for index, name in enumerate(feed.columns)
        )
        lineage = (
            col("source_file").alias("_source_file"),
            col("ingested_at").alias("_ingested_at"),
        )
        return staged_df.filter(col("feed") == feed.name).select(*values, *lineage)

    files = screen_files(
        {feed: union_all([raw_df, to_raw_schema(feed)]) for feed, raw_df in raw.items()}
    )
    return files.join(staged_df.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi")


def find_anomalous_new_files(env: Environment) -> DataFrame:
    """Return the anomalous files ingested since the last load."""
    files = screen_files(env.read_raw())
    _, last_load = split_last_load(env.history(CIRCUIT).loads())
    return files.filter(
        (col("ingested_at") >= timestamp_literal(last_load))
        & (col("anomaly_score") >= ANOMALY_THRESHOLD)
    )


def profile_files(raw: RawFeedFrames) -> DataFrame:
    """Compute each file's row count, its known, changed and reverted key counts, and its log10 capacity statistics.

    A file's ``series`` is its name without the date, such as one district's monthly export.
    """

    def hash_feed_rows(feed: Feed) -> DataFrame:
        content_hash = xxhash64(to_json(array(*feed.columns))).alias("content")
        return to_keyed_rows(
            feed, raw[feed], content_hash, parse_number(col(feed.capacity)).alias("mw")
        )

    content_hash = col("content")
    previous_hash = col("before")
    mw = col("mw")
    # Rows with a null id cannot be compared across files, so partition them by file instead of under one null key.
    partition_cols = ["feed", *RECORD_KEY, "unnamed_in"]
    order_cols = ["ingested_at", "source_file"]
    # Deduplicate to one row per key per file.
    deduplicated_df = (
        union_all(map(hash_feed_rows, raw))
        .groupBy(*FILE_KEY, *RECORD_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.max(content_hash).alias("content"),
            F.max(mw).alias("mw"),
        )
    )
    comparison_df = deduplicated_df.withColumn(
        "unnamed_in", when(col("record_id").isNull(), col("source_file"))
    ).withColumns(
        {
            "before": lag(content_hash).over(
                Window.partitionBy(*partition_cols).orderBy(*order_cols)
            ),
            "is_old": row_number().over(
                Window.partitionBy(*partition_cols, content_hash).orderBy(*order_cols)
            )
            > 1,
            "decades": when(has_finite_log(mw), log10(mw)),
        }
    )
    files = comparison_df.groupBy(*FILE_KEY).agg(
        F.sum("copies").alias("row_count"),
        F.count(previous_hash).alias("known_keys"),
        count_if(content_hash != previous_hash).alias("changed_keys"),
        count_if((content_hash != previous_hash) & col("is_old")).alias(
            "reverted_keys"
        ),
        F.count("decades").alias("rated_keys"),
        avg("decades").alias("magnitude"),
        stddev("decades").alias("spread"),
    )
    return files.withColumn(
        "series",
        regexp_replace(
            substring_index("source_file", "/", -1), FILE_NAME_VARIANT_REGEX, ""
        ),
    )


def compute_baselines(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the baseline metrics per feed, and the expected row count and change rate per series."""
    known = col("known_keys")
    changed = col("changed_keys")
    reverted = col("reverted_keys")
    # Exclude correction files (nearly all keys change) and stale files (most changes are reverts).
    is_typical = (changed < CORRECTIONS_SHARE * known) & (2 * reverted < changed)

    def median_rate(count: Column) -> Column:
        return _median(when(known >= MIN_KNOWN_KEYS, try_divide(count, known)))

    feed_baselines = profiles.groupBy("feed").agg(
        median_rate(when(is_typical, reverted + 0.5)).alias("revert_rate"),
        median_rate(when(is_typical, changed - reverted)).alias("novel_rate"),
        _median(col("magnitude")).alias("usual_magnitude"),
        _median(when(col("rated_keys") >= MIN_RATED_KEYS, col("spread"))).alias(
            "usual_spread"
        ),
    )
    # Use the upper median so a truncated file is detected even when the series has only one complete file.
    series_baselines = profiles.groupBy("feed", "series").agg(
        (-_median(-col("row_count"))).alias("expected_rows"),
        median_rate(changed).alias("change_rate"),
    )
    return feed_baselines, series_baselines


def flag_files(
    profiles: DataFrame, feed_baselines: DataFrame, series_baselines: DataFrame
) -> DataFrame:
    """Flag files against the output of ``compute_baselines``. ``anomaly_score`` is a file's largest deviation."""
    files = lookup_join(
        lookup_join(profiles, feed_baselines, ["feed"]),
        series_baselines,
        ["feed", "series"],
    )
    shift = col("magnitude") - col("usual_magnitude")
    deviations = {
        "is_stale": _staleness_score(),
        "is_truncated": _truncation_score(),
        "is_mis_scaled": _scale_error_score(shift),
    }
    return files.withColumns(
        {name: zeroifnull(deviation) for name, deviation in deviations.items()}
    ).select(
        *FILE_KEY,
        "row_count",
        "expected_rows",
        "changed_keys",
        "reverted_keys",
        F.round(shift, 3).alias("scale_shift"),
        *((col(name) >= ANOMALY_THRESHOLD).alias(name) for name in deviations),
        F.round(greatest(*deviations), 3).alias("anomaly_score"),
    )


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5)


def _staleness_score() -> Column:
    """Return the log-odds that a file is stale, scaled so ``STALE_ODDS_THRESHOLD`` maps to ``ANOMALY_THRESHOLD``.

    Each known key has an unchanged, reverted or novel value. A stale file has almost no novel values: those keys
    appear unchanged if the latest export was resent, or reverted if an older one was.
    """
    known = col("known_keys")
    changed = col("changed_keys")
    reverted = col("reverted_keys")
    novel = changed - reverted
    novel_rate = col("novel_rate")
    revert_rate = col("revert_rate")
    novel_rate_deficit = (1 - STALE_NOVELTY_RATE) * novel_rate
    latest_resend_score = (known - changed) * log1p(
        novel_rate_deficit / (1 - novel_rate - revert_rate)
    )
    older_resend_score = reverted * log1p(novel_rate_deficit / revert_rate)
    log_odds = novel * math.log(STALE_NOVELTY_RATE) + greatest(
        latest_resend_score, older_resend_score
    )
    return when(
        (2 * novel < known * novel_rate) & (log_odds > 0),
        ANOMALY_THRESHOLD * log_odds / math.log(STALE_ODDS_THRESHOLD),
    )


def _truncation_score() -> Column:
    row_count = col("row_count")
    expected = col("expected_rows")
    is_export = zeroifnull("change_rate") < CORRECTIONS_SHARE
    return when(
        is_export & (row_count <= TRUNCATED_ROW_RATIO * expected),
        (expected - row_count) / sqrt(expected),
    )


def _scale_error_score(shift: Column) -> Column:
    standard_error = greatest("usual_spread", lit(0.1)) / sqrt("rated_keys")
    return when(F.abs(shift) >= MIN_LOG10_SCALE_SHIFT, F.abs(shift) / standard_error)
