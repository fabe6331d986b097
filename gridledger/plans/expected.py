"""Expected results of the end-to-end job, as DuckDB SQL: the serving tables built from both raw and pending rows."""

from __future__ import annotations

from gridledger.duckdb_sql import statement
from gridledger.ingest.expected import INGEST_STEPS
from gridledger.serving.expected import (
    VALID_AT_LOAD_SQL,
    SERVING_CTES,
    build_net_changes_sql,
)
from gridledger.sources.feeds import FEEDS, Feed


def _with_landed_rows(feed: Feed) -> str:
    values = ", ".join(
        f"texts[{position}]" for position in range(1, len(feed.columns) + 1)
    )
    return f"""
        {SERVING_CTES[f"raw_{feed.name}"]}
        UNION ALL SELECT {values}, rescued, file_name, ingested_at, batch_id FROM landed_rows WHERE feed = '{feed.name}'
        """


REFRESH_CTES = {
    **INGEST_STEPS,
    **SERVING_CTES,
    **{f"raw_{feed.name}": _with_landed_rows(feed) for feed in FEEDS},
}

REFRESHED_FEEDERS_SQL = statement(REFRESH_CTES, "SELECT * FROM served_feeders")

REFRESHED_DER_WITH_VERSIONS_SQL = statement(
    REFRESH_CTES,
    """
    SELECT served_der.*, version_count, effective_from
    FROM served_der
    JOIN (SELECT source_utility, der_status, der_id, count(*) AS version_count, max(effective_from) AS effective_from
          FROM der_history GROUP BY ALL) USING (source_utility, der_status, der_id)""",
)

SEEDED_CROSSWALK_SQL = statement(
    SERVING_CTES,
    """
    SELECT crosswalk.*, count(der_bk) AS stored_versions
    FROM crosswalk LEFT JOIN der_history USING (source_utility, der_type_source) GROUP BY ALL""",
)

_DAILY_CTES = {
    **REFRESH_CTES,
    "loads": " UNION ".join(
        [
            f"SELECT date_trunc('month', _ingested_at) + INTERVAL 1 MONTH AS load_ts FROM ({SERVING_CTES[name]})"
            for name in (f"raw_{feed.name}" for feed in FEEDS)
        ]
        + [
            """SELECT date_trunc('day', make_timestamp(max(epoch_us(arrived_at)))) + INTERVAL 1 DAY
               FROM landing_lines SEMI JOIN feed_columns USING (feed) GROUP BY feed, file_name"""
        ]
    ),
}

RUN_LOG_SQL = statement(
    {
        **_DAILY_CTES,
        "feeder_changes": build_net_changes_sql(
            "served_feeders_by_load", "source_utility, circuit_id", {}
        ),
        "der_changes": build_net_changes_sql(
            "served_der_by_load", "source_utility, der_status, der_id", {}
        ),
        "version_counts": f"""
            SELECT load_ts, entity, count(*) FILTER (effective_from <= load_ts) AS versions,
                   count(*) FILTER (effective_from = load_ts) AS opened, count(*) FILTER ({VALID_AT_LOAD_SQL}) AS still_open,
                   count(*) FILTER (effective_to = load_ts) AS closed
            FROM loads CROSS JOIN entities LEFT JOIN every_version USING (entity) GROUP BY ALL""",
    },
    """
    SELECT load_ts AS run_ts, 'raw' AS layer, feed AS table_name,
           count(*) FILTER (_ingested_at < load_ts) AS table_rows,
           NULL::BIGINT AS merged_rows, NULL::BIGINT AS closed_rows, NULL::BIGINT AS change_rows
    FROM loads CROSS JOIN (SELECT DISTINCT feed FROM feed_columns) LEFT JOIN every_raw_row USING (feed)
    GROUP BY load_ts, feed
    UNION ALL SELECT load_ts, 'history', entity, versions, opened, closed, opened + 2 * closed FROM version_counts
    UNION ALL SELECT load_ts, 'current', entity, still_open, NULL, NULL, NULL FROM version_counts
    UNION ALL SELECT load_ts, 'serving', 'feeder',
        (SELECT count(*) FROM served_feeders_by_load WHERE load_ts = loads.load_ts), NULL, NULL,
        (SELECT count(*) FROM feeder_changes WHERE load_ts = loads.load_ts) FROM loads
    UNION ALL SELECT load_ts, 'serving', 'der_by_feeder',
        (SELECT count(*) FROM served_der_by_load WHERE load_ts = loads.load_ts), NULL, NULL,
        (SELECT count(*) FROM der_changes WHERE load_ts = loads.load_ts) FROM loads""",
)

_FULL_VERSIONS_SQL = "SELECT entity, business_key, effective_from, every_version AS whole FROM every_version"
_CTES_WITHOUT_RESENT_FILES = {
    name: cte_sql.replace(
        "WHERE", "WHERE NOT ends_with(_source_file, '_resent.csv') AND", 1
    )
    for name, cte_sql in SERVING_CTES.items()
    if name.startswith("seen_")
}

RESTATED_VERSIONS_SQL = f"""
    SELECT entity, business_key, effective_from, outcome, shown.effective_to, shown.circuit_id, shown.capacity_mw,
           shown.source_file
    FROM (
        SELECT entity, business_key, effective_from, coalesce(newer.whole, older.whole) AS shown,
               CASE WHEN newer.whole IS NULL THEN 'removed' WHEN older.whole IS NULL THEN 'added'
                    WHEN newer.whole IS DISTINCT FROM older.whole THEN 'altered' ELSE 'kept' END AS outcome
        FROM ({statement(SERVING_CTES, _FULL_VERSIONS_SQL)}) AS older
        FULL JOIN ({statement(SERVING_CTES | _CTES_WITHOUT_RESENT_FILES, _FULL_VERSIONS_SQL)}) AS newer
            USING (entity, business_key, effective_from))"""
