"""DuckDB SQL that defines the expected results of the exact data quality queries."""

from __future__ import annotations

from gridledger.duckdb_sql import parse_date_sql, number, statement, total
from gridledger.history.expected import HISTORY_STEPS, LAST_LOAD
from gridledger.serving.expected import VALID_AT_LOAD_SQL
from gridledger.sources.feeds import FEEDS

QUALITY_CTES = {
    **HISTORY_STEPS,
    "quality_by_load": f"""
        SELECT load_ts, entity, source_utility, count(*) AS total_rows,
               sum(has_valid_circuit_link::INT)::BIGINT AS valid_link_rows,
               floor(valid_link_rows * 1000 / total_rows + 0.5) / 10 AS valid_link_pct,
               count(*) - count(capacity_mw) AS missing_capacity_rows, max(effective_from) AS latest_loaded_at
        FROM loads JOIN every_version ON {VALID_AT_LOAD_SQL} GROUP BY load_ts, entity, source_utility""",
}

DATA_QUALITY_SQL = statement(
    QUALITY_CTES,
    f"SELECT * EXCLUDE (load_ts) FROM quality_by_load WHERE load_ts = {LAST_LOAD}",
)

DATA_QUALITY_TREND_SQL = statement(QUALITY_CTES, "SELECT * FROM quality_by_load")

REJECTS_SQL = statement(
    QUALITY_CTES,
    """
    SELECT feed, IF(list_count(texts) = 0, 'empty_row', 'missing_id') AS reason, record,
           _source_file AS source_file, _ingested_at AS ingested_at
    FROM every_raw_row WHERE record_id IS NULL""",
)

FILE_LEDGER_SQL = statement(
    QUALITY_CTES,
    """
    SELECT *, (sum(row_count) OVER (PARTITION BY feed ORDER BY ingested_at))::BIGINT AS table_rows
    FROM (SELECT feed, _source_file AS source_file, _ingested_at AS ingested_at, max(_batch_id) AS batch_id,
                 count(*) AS row_count, count(DISTINCT (record_id, section_id)) FILTER (record_id NOTNULL) AS key_count,
                 count(_rescued_data) AS rescued_rows
          FROM every_raw_row GROUP BY ALL)""",
)

KEY_CONFLICTS_SQL = statement(
    QUALITY_CTES,
    """
    SELECT * EXCLUDE (names, variants), len(variants) AS variant_count,
           coalesce(array_to_string(list_filter(names, lambda name, i:
               len(list_filter(variants, lambda texts: texts[i] IS DISTINCT FROM variants[1][i])) > 0), ','), '')
               AS differing_columns
    FROM (SELECT feed, record_id, section_id, _ingested_at AS ingested_at, count(*) AS row_count, names,
                 list(DISTINCT texts) AS variants
          FROM every_raw_row WHERE record_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)""",
)

COLUMN_PROFILE_SQL = statement(
    QUALITY_CTES,
    f"""
    SELECT feed, column_name, date_trunc('month', _ingested_at)::DATE AS month_start, count(*) AS row_count,
           count(*) - count(raw_text) AS null_rows, count(DISTINCT raw_text) AS distinct_values,
           max(length(raw_text))::INT AS max_length,
           count(raw_text) - CASE kind WHEN 'number' THEN count({number("raw_text")})
                                       WHEN 'date' THEN count({parse_date_sql("raw_text")}) END AS unreadable_rows
    FROM every_cell GROUP BY feed, column_name, month_start, kind""",
)

RESCUED_FIELDS_SQL = statement(
    QUALITY_CTES,
    """
    SELECT feed, field_name, count(*) AS row_count, count(DISTINCT (_source_file, _ingested_at)) AS file_count,
           min(_ingested_at) AS first_seen_at, max(_ingested_at) AS last_seen_at
    FROM (SELECT *, unnest(coalesce(nullif(list_distinct(json_keys(TRY_CAST(_rescued_data AS JSON))), []), [NULL]))
                        AS field_name
          FROM every_raw_row WHERE _rescued_data IS NOT NULL)
    GROUP BY ALL""",
)

LAPSED_SEGMENTS_SQL = statement(
    QUALITY_CTES,
    f"""
    SELECT circuits_phase3_circuit AS circuit_id, count(*) AS segments, count(*) FILTER (lapsed) AS lapsed_segments,
           max(mw) AS published_mw, max(mw) FILTER (NOT lapsed) AS confirmed_mw
    FROM (SELECT *, {number("nyhcpv_csv_fmaxhc")} AS mw,
                 _ingested_at < date_trunc('month', (SELECT max(_ingested_at) FROM raw_u1_circuits)) AS lapsed
          FROM latest_u1_circuits)
    GROUP BY ALL HAVING lapsed_segments > 0""",
)

RECONCILIATION_SQL = statement(
    QUALITY_CTES,
    f"""
    SELECT feed, coalesce(COLUMNS('_rows$'), 0)
    FROM (SELECT unnest({[feed.name for feed in FEEDS]}) AS feed)
    LEFT JOIN (SELECT feed, count(*) AS raw_rows, count(*) - count(record_id) AS rejected_rows
               FROM every_raw_row GROUP BY feed) USING (feed)
    LEFT JOIN (SELECT feed, count(*) - count(DISTINCT (record_id, section_id)) AS superseded_rows,
                      count(DISTINCT (record_id, section_id)) - count(DISTINCT record_id) AS rolled_up_rows
               FROM every_raw_row WHERE record_id IS NOT NULL GROUP BY feed) USING (feed)
    LEFT JOIN (SELECT lower(source_utility) || '_' || replace(entity, 'circuit', 'circuits') AS feed,
                      count(*) AS current_rows, count(*) - count(circuit_now.circuit_bk) AS off_feeder_rows
               FROM every_version LEFT JOIN circuit_now USING (source_utility, circuit_id)
               WHERE is_current GROUP BY feed) USING (feed)""",
)

UNMAPPED_CODES_SQL = statement(
    QUALITY_CTES,
    f"""
    SELECT source_utility, der_type_source, count(*) FILTER (der_status = 'installed') AS installed_count,
           count(*) FILTER (der_status = 'planned') AS planned_count, {total("nameplate_rating_mw")} AS capacity_mw
    FROM der_now ANTI JOIN crosswalk USING (source_utility, der_type_source) GROUP BY ALL""",
)

ORPHAN_SUGGESTIONS_SQL = statement(
    {
        **QUALITY_CTES,
        "orphans": """
            SELECT source_utility, circuit_id, count(*) AS der_count
            FROM der_now WHERE circuit_id IS NOT NULL AND NOT has_valid_circuit_link GROUP BY ALL""",
        "candidates": """
            SELECT source_utility, orphans.circuit_id, circuit_now.circuit_id AS known_id,
                   levenshtein(upper(regexp_replace(orphans.circuit_id, '[^A-Za-z0-9]', '', 'g')),
                               upper(regexp_replace(circuit_now.circuit_id, '[^A-Za-z0-9]', '', 'g'))) AS edits
            FROM orphans JOIN circuit_now USING (source_utility) WHERE edits <= 1""",
    },
    """
    SELECT source_utility, circuit_id, der_count, count(known_id) AS candidate_count,
           first(known_id ORDER BY edits, known_id) AS suggested_circuit_id, min(edits)::INT AS distance
    FROM orphans LEFT JOIN candidates USING (source_utility, circuit_id) GROUP BY ALL""",
)

STALE_LINKS_SQL = statement(
    QUALITY_CTES,
    """
    SELECT der_status || '_der' AS entity, der_bk, circuit_id, nameplate_rating_mw, effective_from AS flagged_at,
           circuit_known_at
    FROM der_history
    JOIN (SELECT source_utility, circuit_id, min(effective_from) AS circuit_known_at FROM circuit_history GROUP BY ALL)
        USING (source_utility, circuit_id)
    WHERE is_current AND NOT has_valid_circuit_link""",
)
