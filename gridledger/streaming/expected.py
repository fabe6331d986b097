"""DuckDB reference SQL for the expected final results of the streaming queries, computed over the full tables."""

from __future__ import annotations

from gridledger.conform.expected import (
    CONFORM_STEPS,
    PROJECTION_BY_FEED,
    TRACKED_COLUMNS_SQL,
)
from gridledger.duckdb_sql import (
    order_columns_desc_sql,
    union_feeds_sql,
    number,
    statement,
)
from gridledger.serving.expected import DER_TOTALS
from gridledger.sources.feeds import (
    INSTALLED_FEEDS,
    PLANNED_FEEDS,
    U1_CIRCUITS,
    U2_CIRCUITS,
    Feed,
)


def _deduplicate_deliveries_sql(feed: Feed) -> str:
    return f"""
        SELECT {PROJECTION_BY_FEED[feed.name]} FROM (
            SELECT * FROM raw_{feed.name} WHERE {feed.id} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {feed.id}, _ingested_at ORDER BY {order_columns_desc_sql(feed)}) = 1)"""


LIVE_CIRCUIT_ROLLUP_SQL = statement(
    CONFORM_STEPS,
    """
    SELECT circuit_id, voltage_kv, max_hosting_capacity_mw, min_hosting_capacity_mw, hca_refresh_date, map_color,
           shape_length, segment_count, notes
    FROM circuit_now WHERE source_utility = 'U1'""",
)

QUEUE_HISTORY_BY_DELIVERY_SQL = statement(
    {
        **CONFORM_STEPS,
        "requests": f"""
            SELECT *, source_utility || '|' || der_id AS der_bk, coalesce(der_type_canonical, 'OTHER') AS der_type
            FROM ({union_feeds_sql(PLANNED_FEEDS, _deduplicate_deliveries_sql)})
            LEFT JOIN crosswalk USING (source_utility, der_type_source)""",
    },
    f"""
    SELECT der_bk, _ingested_at AS effective_from,
           lead(_ingested_at) OVER (PARTITION BY der_bk ORDER BY _ingested_at) AS effective_to,
           effective_to IS NULL AS is_current, circuit_id, der_type, nameplate_rating_mw, planned_in_service_date,
           project_status, queue_position
    FROM (SELECT *, ({TRACKED_COLUMNS_SQL["planned_der"]}) AS state FROM requests
          QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY der_bk ORDER BY _ingested_at))""",
)

DER_TOTALS_SQL = statement(
    CONFORM_STEPS,
    f"SELECT source_utility, circuit_id, {DER_TOTALS} FROM der_now WHERE circuit_id NOTNULL GROUP BY ALL",
)

ENRICHED_DER_SQL = statement(
    CONFORM_STEPS,
    f"""
    SELECT source_utility, der_id, der._ingested_at AS ingested_at, circuit_id,
           coalesce(der_type_canonical, 'OTHER') AS der_type, nameplate_rating_mw, interconnection_cost,
           circuit_bk IS NOT NULL AS has_valid_circuit_link, max_hosting_capacity_mw
    FROM ({union_feeds_sql(INSTALLED_FEEDS, lambda feed: f"SELECT {PROJECTION_BY_FEED[feed.name]} FROM raw_{feed.name}")}) AS der
    LEFT JOIN crosswalk USING (source_utility, der_type_source)
    LEFT JOIN circuit_now USING (source_utility, circuit_id)
    WHERE der_id IS NOT NULL""",
)

CIRCUIT_LINKS_SQL = statement(
    CONFORM_STEPS,
    """
    SELECT source_utility, der_id, circuit_id, named_at, circuit_seen_at,
           IF(circuit_seen_at > named_at, date_sub('second', named_at, circuit_seen_at), 0) AS wait_seconds
    FROM (SELECT source_utility, record_id AS der_id, circuit_id, min(_ingested_at) AS named_at
          FROM every_raw_row WHERE entity = 'installed_der' AND record_id IS NOT NULL GROUP BY ALL)
    JOIN (SELECT source_utility, circuit_id, min(_ingested_at) AS circuit_seen_at
          FROM every_raw_row WHERE entity = 'circuit' GROUP BY ALL) USING (source_utility, circuit_id)""",
)

FEED_METRICS_SQL = statement(
    CONFORM_STEPS,
    f"""
    SELECT feed, _ingested_at::DATE::TIMESTAMP AS window_start, count(*) AS row_count,
           count(*) - count(record_id) AS null_id_rows, count(_rescued_data) AS rescued_rows,
           count(*) - count({number("capacity_text")}) AS missing_capacity_rows, max(_ingested_at) AS last_ingested_at
    FROM every_raw_row GROUP BY ALL""",
)

DISTINCT_SEGMENT_CONTENT_SQL = f"""
    SELECT DISTINCT {", ".join(U1_CIRCUITS.columns)} FROM u1_circuits WHERE circuits_phase3_circuit IS NOT NULL"""

THRESHOLD_CROSSINGS_SQL = statement(
    CONFORM_STEPS,
    f"""
    SELECT circuit_id, _ingested_at AS crossed_at, IF(max_hosting_capacity_mw > 8, 'up', 'down') AS direction,
           lag(max_hosting_capacity_mw) OVER (PARTITION BY circuit_id ORDER BY _ingested_at) AS old_mw,
           max_hosting_capacity_mw AS new_mw
    FROM ({_deduplicate_deliveries_sql(U2_CIRCUITS)}) WHERE new_mw IS NOT NULL QUALIFY (old_mw > 8) != (new_mw > 8)""",
)
