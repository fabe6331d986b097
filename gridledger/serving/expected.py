"""DuckDB SQL that defines the expected results of the serving queries."""

from __future__ import annotations

from collections.abc import Mapping

from gridledger.duckdb_sql import statement, total
from gridledger.history.expected import HISTORY_STEPS, LAST_LOAD

VALID_AT_LOAD_SQL = (
    "effective_from <= load_ts AND coalesce(effective_to > load_ts, true)"
)

DER_TOTALS = f"""
    count(*) FILTER (der_status = 'installed') AS installed_der_count,
    {total("IF(der_status = 'installed', nameplate_rating_mw, NULL)")} AS installed_capacity_mw,
    count(*) FILTER (der_status = 'planned') AS planned_der_count,
    {total("IF(der_status = 'planned', nameplate_rating_mw, NULL)")} AS planned_capacity_mw"""

SERVING_CTES = {
    **HISTORY_STEPS,
    "served_der_by_load": f"""
        SELECT load_ts, circuit_id, source_utility, der_id, der_status, der_type, nameplate_rating_mw,
               has_valid_circuit_link, service_address, planned_in_service_date, project_status
        FROM loads JOIN der_history ON {VALID_AT_LOAD_SQL}""",
    "served_feeders_by_load": f"""
        SELECT load_ts, circuit_id, source_utility, voltage_kv, max_hosting_capacity_mw, min_hosting_capacity_mw,
               max_hosting_capacity_mw IS NOT NULL AS has_capacity, hca_refresh_date, map_color, shape_length,
               segment_count, {DER_TOTALS}, count(der_id) AS total_der_count, effective_from AS data_loaded_at
        FROM loads JOIN circuit_history ON {VALID_AT_LOAD_SQL}
        LEFT JOIN served_der_by_load USING (load_ts, source_utility, circuit_id)
        GROUP BY ALL""",
    "served_der": f"SELECT * EXCLUDE (load_ts) FROM served_der_by_load WHERE load_ts = {LAST_LOAD}",
    "served_feeders": f"SELECT * EXCLUDE (load_ts) FROM served_feeders_by_load WHERE load_ts = {LAST_LOAD}",
}


def build_net_changes_sql(
    snapshots: str, key: str, ctes: Mapping[str, str] = SERVING_CTES
) -> str:
    ctes = {
        **ctes,
        "before_each_load": f"""
            SELECT next_ts AS load_ts, {snapshots}.* EXCLUDE (load_ts)
            FROM {snapshots} JOIN (SELECT *, lead(load_ts) OVER (ORDER BY load_ts) AS next_ts FROM loads) USING (load_ts)
            WHERE next_ts IS NOT NULL""",
        "gone": f"SELECT * FROM (SELECT * FROM before_each_load EXCEPT SELECT * FROM {snapshots})",
        "come": f"SELECT * FROM (SELECT * FROM {snapshots} EXCEPT SELECT * FROM before_each_load)",
    }
    return statement(
        ctes,
        f"""
        SELECT load_ts, 'update_preimage' AS change_type, * EXCLUDE (load_ts) FROM gone
        UNION ALL SELECT load_ts, 'update_postimage', * EXCLUDE (load_ts)
        FROM come SEMI JOIN gone USING (load_ts, {key})
        UNION ALL SELECT load_ts, 'insert', * EXCLUDE (load_ts) FROM come ANTI JOIN gone USING (load_ts, {key})""",
    )


CURRENT_STATE_SQL = statement(
    SERVING_CTES,
    """
    SELECT entity, business_key, source_utility, circuit_id, capacity_mw, der_type, der_type_source,
           has_valid_circuit_link, source_file, load_batch_id, _ingested_at
    FROM every_version WHERE is_current""",
)

FEEDERS_SQL = statement(SERVING_CTES, "SELECT * FROM served_feeders")

DER_BY_FEEDER_SQL = statement(SERVING_CTES, "SELECT * FROM served_der")

FEEDERS_OVER_THRESHOLD_SQL = statement(
    SERVING_CTES, "SELECT * FROM served_feeders WHERE max_hosting_capacity_mw > 8"
)

DER_ON_FEEDER_SQL = statement(
    SERVING_CTES, "SELECT * FROM served_der WHERE circuit_id = '0015838'"
)

MOST_CAPACITY_SQL = statement(
    SERVING_CTES,
    """
    SELECT (row_number() OVER (ORDER BY max_hosting_capacity_mw DESC, source_utility, circuit_id))::INT AS place,
           source_utility, circuit_id, max_hosting_capacity_mw, installed_der_count, planned_der_count
    FROM served_feeders WHERE max_hosting_capacity_mw > 8 QUALIFY place <= 5""",
)

FRESHEST_FEEDERS_SQL = statement(
    SERVING_CTES,
    """
    SELECT (row_number() OVER (ORDER BY data_loaded_at DESC, source_utility, circuit_id))::INT AS place,
           source_utility, circuit_id, max_hosting_capacity_mw, has_capacity, hca_refresh_date, data_loaded_at
    FROM served_feeders QUALIFY place <= 5""",
)

DER_ON_BUSIEST_FEEDER_SQL = statement(
    SERVING_CTES,
    """
    SELECT circuit_id, source_utility, der_status, der_id, der_type, nameplate_rating_mw, linked_der_count
    FROM served_der
    JOIN (SELECT circuit_id, count(*) AS linked_der_count FROM served_der WHERE has_valid_circuit_link
          GROUP BY ALL ORDER BY linked_der_count DESC, circuit_id LIMIT 1) USING (circuit_id)""",
)

SHARED_CIRCUIT_IDS_SQL = statement(
    SERVING_CTES,
    """
    SELECT circuit_id, u1.total_der_count AS u1_der_count, u2.total_der_count AS u2_der_count,
           u1.max_hosting_capacity_mw AS u1_capacity_mw, u2.max_hosting_capacity_mw AS u2_capacity_mw
    FROM served_feeders AS u1 JOIN served_feeders AS u2 USING (circuit_id)
    WHERE u1.source_utility = 'U1' AND u2.source_utility = 'U2'""",
)

DER_ON_HIGH_CAPACITY_FEEDERS_SQL = statement(
    SERVING_CTES,
    """
    SELECT source_utility, der_status, der_id, circuit_id, der_type, nameplate_rating_mw, max_hosting_capacity_mw,
           total_der_count
    FROM served_der JOIN served_feeders USING (source_utility, circuit_id) WHERE max_hosting_capacity_mw > 8""",
)

FEEDERS_AS_OF_SQL = statement(
    SERVING_CTES,
    """
    SELECT * EXCLUDE (load_ts) FROM served_feeders_by_load
    WHERE load_ts = (SELECT max(load_ts) FROM loads WHERE load_ts <= TIMESTAMP '2025-03-15')""",
)

FEEDER_CHANGES_SQL = build_net_changes_sql(
    "served_feeders_by_load", "source_utility, circuit_id"
)

DER_CHANGES_SQL = build_net_changes_sql(
    "served_der_by_load", "source_utility, der_status, der_id"
)

REPLICA_SQL = f"""
    SELECT * EXCLUDE (load_ts, change_type), count(*) OVER der AS upsert_count,
           min(load_ts) OVER der AS first_synced_at, max(load_ts) OVER der AS last_synced_at
    FROM ({DER_CHANGES_SQL}) WHERE change_type != 'update_preimage'
    WINDOW der AS (PARTITION BY source_utility, der_status, der_id)
    QUALIFY load_ts = last_synced_at"""
