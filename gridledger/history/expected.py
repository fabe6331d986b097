"""DuckDB reference SQL for the history queries. Each load is conformed from scratch from all rows ingested before it.

The three histories omit ``row_hash``, because the digest depends on how Spark formats doubles.
"""

from __future__ import annotations

from gridledger.conform.expected import CONFORM_STEPS, TRACKED_COLUMNS_SQL
from gridledger.duckdb_sql import statement
from gridledger.sources.feeds import U1_CIRCUITS

BUSINESS_KEYS = {
    "circuit": "circuit_bk",
    "installed_der": "der_bk",
    "planned_der": "der_bk",
}


def _history_sql(entity: str) -> str:
    window = f"(PARTITION BY {BUSINESS_KEYS[entity]} ORDER BY load_ts)"
    return f"""
        SELECT * EXCLUDE (load_ts), load_ts AS effective_from, lead(load_ts) OVER {window} AS effective_to,
               lead(load_ts) OVER {window} IS NULL AS is_current
        FROM (SELECT * FROM {entity}_by_load
              QUALIFY lag(({TRACKED_COLUMNS_SQL[entity]})) OVER {window} IS DISTINCT FROM ({TRACKED_COLUMNS_SQL[entity]}))"""


def _column_changes_sql(entity: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{entity}' AS entity, newer.source_utility, newer.effective_from AS load_ts, '{name}' AS column_name,
               newer.{BUSINESS_KEYS[entity]} AS business_key, newer.{name} IS NULL AS emptied, older.{name} IS NULL AS filled
        FROM {entity}_history AS newer JOIN {entity}_history AS older
          ON newer.{BUSINESS_KEYS[entity]} = older.{BUSINESS_KEYS[entity]} AND newer.effective_from = older.effective_to
        WHERE newer.{name} IS DISTINCT FROM older.{name}"""
        for name in map(str.strip, TRACKED_COLUMNS_SQL[entity].split(","))
    )


HISTORY_STEPS = {
    **CONFORM_STEPS,
    **{f"{entity}_history": _history_sql(entity) for entity in BUSINESS_KEYS},
    "der_history": """
        SELECT * FROM (SELECT 'installed' AS der_status, * FROM installed_der_history
                       UNION ALL BY NAME SELECT 'planned' AS der_status, * FROM planned_der_history)""",
    "every_version": """
        SELECT * FROM (
            SELECT 'circuit' AS entity, circuit_bk AS business_key, max_hosting_capacity_mw AS capacity_mw, *
            FROM circuit_history
            UNION ALL BY NAME
            SELECT der_status || '_der' AS entity, der_bk AS business_key, nameplate_rating_mw AS capacity_mw, *
            FROM der_history)""",
    "entities": f"SELECT unnest({list(BUSINESS_KEYS)}) AS entity",
    "deliveries": """
        SELECT entity, source_utility, source_utility || '|' || record_id AS business_key, _ingested_at,
               date_trunc('month', _ingested_at) + INTERVAL 1 MONTH AS load_ts
        FROM every_raw_row""",
}

LAST_LOAD = "(SELECT max(load_ts) FROM loads)"

CIRCUIT_HISTORY_SQL = statement(HISTORY_STEPS, "SELECT * FROM circuit_history")

INSTALLED_HISTORY_SQL = statement(HISTORY_STEPS, "SELECT * FROM installed_der_history")

PLANNED_HISTORY_SQL = statement(HISTORY_STEPS, "SELECT * FROM planned_der_history")

LOAD_SUMMARY_SQL = statement(
    HISTORY_STEPS,
    f"""
    SELECT load_ts, entity, count(*) FILTER (effective_from = load_ts) AS merged_rows,
           count(*) FILTER (effective_to = load_ts) AS closed_rows,
           count(DISTINCT business_key) FILTER (effective_from <= load_ts) AS current_rows
    FROM (SELECT load_ts, unnest({list(BUSINESS_KEYS)}) AS entity FROM loads) LEFT JOIN every_version USING (entity)
    GROUP BY ALL""",
)

CURRENT_COUNTS_SQL = statement(
    HISTORY_STEPS,
    """
    SELECT entity, count(DISTINCT business_key) AS current_rows
    FROM entities LEFT JOIN deliveries USING (entity) GROUP BY ALL""",
)

HISTORY_INTEGRITY_SQL = statement(
    HISTORY_STEPS,
    """
    SELECT entity, count(DISTINCT business_key) AS key_count, count(business_key) AS version_count,
           0::BIGINT AS keys_without_one_current, 0::BIGINT AS broken_chains, 0::BIGINT AS needless_versions,
           0::BIGINT AS wrong_hashes
    FROM entities LEFT JOIN every_version USING (entity) GROUP BY entity""",
)

MERGE_ACTIONS_SQL = statement(
    HISTORY_STEPS,
    f"""
    SELECT entity, business_key,
           CASE WHEN effective_from = {LAST_LOAD} THEN IF(previous_effective_from IS NULL, 'new', 'changed')
                WHEN delivered_for = {LAST_LOAD} THEN 'unchanged' ELSE 'absent' END AS merge_action,
           previous_effective_from, effective_from, last_delivered_at
    FROM every_version
    JOIN (SELECT entity, business_key, max(_ingested_at) AS last_delivered_at, max(load_ts) AS delivered_for
          FROM deliveries GROUP BY ALL) USING (entity, business_key)
    LEFT JOIN (SELECT entity, business_key, max(effective_from) AS previous_effective_from
               FROM every_version WHERE effective_from < {LAST_LOAD} GROUP BY ALL) USING (entity, business_key)
    WHERE is_current""",
)

HISTORY_WITH_HYBRID_FLAG_SQL = statement(
    HISTORY_STEPS,
    f"""
    SELECT der_bk, effective_from, effective_to, is_current, nameplate_rating_mw,
           CASE WHEN effective_from = {LAST_LOAD} THEN hybrid END AS hybrid_flag
    FROM installed_der_history LEFT JOIN latest_u1_installed_der ON der_bk = 'U1|' || projectid""",
)

RETYPED_DER_SQL = statement(
    HISTORY_STEPS,
    f"""
    SELECT der_status || '_der' AS entity, der_bk, der_type_source, der_type AS old_der_type,
           coalesce(der_type_canonical, 'OTHER') AS new_der_type, {LAST_LOAD} + INTERVAL 1 MONTH AS effective_from
    FROM der_now
    JOIN (SELECT * FROM der_type_edits
          QUALIFY edit_id = max(edit_id) OVER (PARTITION BY source_utility, der_type_source))
        USING (source_utility, der_type_source)
    WHERE old_der_type != new_der_type""",
)

HISTORY_BY_EXPORT_SQL = statement(
    {
        **HISTORY_STEPS,
        "queue_exports": """
            SELECT DISTINCT source_utility, business_key, load_ts FROM deliveries WHERE entity = 'planned_der'""",
        "request_states": f"""
            SELECT request.*, export.business_key IS NOT NULL AS delivered,
                   CASE WHEN delivered THEN ({TRACKED_COLUMNS_SQL["planned_der"]}) END AS state
            FROM planned_der_by_load AS request SEMI JOIN queue_exports USING (source_utility, load_ts)
            LEFT JOIN queue_exports AS export ON export.business_key = der_bk AND export.load_ts = request.load_ts""",
    },
    """
    SELECT der_bk, load_ts AS effective_from, lead(load_ts) OVER request AS effective_to,
           lead(load_ts) OVER request IS NULL AS is_current,
           CASE lead(delivered) OVER request WHEN true THEN 'changed' WHEN false THEN 'missing' END AS end_reason,
           circuit_id, nameplate_rating_mw, project_status
    FROM (SELECT * FROM request_states
          QUALIFY lag(state) OVER (PARTITION BY der_bk ORDER BY load_ts) IS DISTINCT FROM state)
    WINDOW request AS (PARTITION BY der_bk ORDER BY load_ts)
    QUALIFY delivered""",
)

CHANGED_CIRCUITS_SQL = statement(
    HISTORY_STEPS,
    f"""
    SELECT load_ts, circuit_id, changed_segments, voltage_kv, max_hosting_capacity_mw, min_hosting_capacity_mw,
           hca_refresh_date, map_color, shape_length, segment_count, notes
    FROM circuit_by_load
    JOIN (SELECT load_ts, circuits_phase3_circuit AS circuit_id, count(*) AS changed_segments
          FROM (SELECT *, ({", ".join(U1_CIRCUITS.columns)}) AS content FROM seen_u1_circuits
                QUALIFY content IS DISTINCT FROM
                    lag(content) OVER (PARTITION BY circuits_phase3_circuit, nyhcpv_csv_nsection ORDER BY load_ts))
          GROUP BY ALL) USING (load_ts, circuit_id)
    WHERE source_utility = 'U1'""",
)

HISTORY_CHANGES_SQL = statement(
    HISTORY_STEPS,
    """
    SELECT entity, business_key, effective_from AS load_ts, 'insert' AS change_type, effective_from,
           NULL::TIMESTAMP AS effective_to, true AS is_current, capacity_mw
    FROM every_version
    UNION ALL SELECT entity, business_key, effective_to, 'update_preimage', effective_from, NULL, true, capacity_mw
    FROM every_version WHERE NOT is_current
    UNION ALL
    SELECT entity, business_key, effective_to, 'update_postimage', effective_from, effective_to, false, capacity_mw
    FROM every_version WHERE NOT is_current""",
)

COLUMN_CHURN_SQL = statement(
    {
        **HISTORY_STEPS,
        "differences": " UNION ALL ".join(map(_column_changes_sql, BUSINESS_KEYS)),
    },
    """
    SELECT entity, source_utility, load_ts, column_name, count(*) AS changed_keys,
           count(*) FILTER (emptied) AS became_null, count(*) FILTER (filled) AS became_filled,
           count(*) FILTER (causes = 1) AS sole_cause
    FROM (SELECT *, count(*) OVER (PARTITION BY entity, business_key, load_ts) AS causes FROM differences)
    GROUP BY ALL""",
)
