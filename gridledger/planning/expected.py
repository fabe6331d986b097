"""Expected results of the planning queries, as DuckDB SQL."""

from __future__ import annotations

from gridledger.duckdb_sql import (
    cast_decimal_sql,
    rounded_difference_sql,
    number,
    statement,
    total,
)
from gridledger.history.expected import HISTORY_STEPS, LAST_LOAD

PLANNING_CTES = {
    **HISTORY_STEPS,
    "still_open": """
        SELECT * FROM planned_der_now
        WHERE coalesce(lower(trim(project_status, ' ')), '') NOT IN ('complete', 'withdrawn')""",
}

CAPACITY_CHANGES_SQL = statement(
    PLANNING_CTES,
    f"""
    SELECT newer.circuit_bk, newer.effective_from AS changed_at, older.max_hosting_capacity_mw AS old_mw,
           newer.max_hosting_capacity_mw AS new_mw, {rounded_difference_sql("new_mw", "old_mw")} AS delta_mw,
           CASE WHEN new_mw IS NULL THEN 'lost' WHEN old_mw IS NULL THEN 'gained'
                WHEN new_mw > old_mw THEN 'up' ELSE 'down' END AS direction,
           newer.hca_refresh_date IS DISTINCT FROM older.hca_refresh_date AS was_restudied
    FROM circuit_history AS newer JOIN circuit_history AS older
      ON newer.circuit_bk = older.circuit_bk AND newer.effective_from = older.effective_to
    WHERE old_mw IS DISTINCT FROM new_mw""",
)

CAPACITY_TIMELINE_SQL = statement(
    PLANNING_CTES,
    """
    SELECT der_bk, greatest(der.effective_from, circuit.effective_from) AS valid_from,
           least(der.effective_to, circuit.effective_to) AS valid_to, circuit_id, nameplate_rating_mw,
           max_hosting_capacity_mw
    FROM installed_der_history AS der JOIN circuit_history AS circuit USING (source_utility, circuit_id)
    WHERE coalesce(der.effective_from < circuit.effective_to, true)
      AND coalesce(circuit.effective_from < der.effective_to, true)""",
)

CAPACITY_BY_TYPE_SQL = statement(
    PLANNING_CTES,
    f"""
    SELECT der_status, coalesce(source_utility, 'ALL') AS source_utility, coalesce(der_type, 'ALL') AS der_type,
           count(*) AS der_count, count(nameplate_rating_mw) AS rated_count,
           {total("nameplate_rating_mw")} AS capacity_mw,
           (quantile_disc(nameplate_rating_mw, 0.5) - quantile_disc(-nameplate_rating_mw, 0.5)) / 2 AS median_mw
    FROM der_now GROUP BY der_status, CUBE (der_now.source_utility, der_now.der_type)""",
)

HEADROOM_SQL = statement(
    PLANNING_CTES,
    f"""
    SELECT *, {rounded_difference_sql("max_hosting_capacity_mw", "open_mw")} AS headroom_mw, headroom_mw < 0 AS is_oversubscribed
    FROM (SELECT source_utility, circuit_id, max_hosting_capacity_mw, count(der_id) AS open_requests,
                 {total("IF(nameplate_rating_mw > 0, nameplate_rating_mw, 0)")} AS open_mw
          FROM circuit_now LEFT JOIN still_open USING (source_utility, circuit_id) GROUP BY ALL)""",
)

ALLOCATION_SQL = statement(
    {
        **PLANNING_CTES,
        "turns": f"""
            SELECT der_id, circuit_id,
                   TRY_CAST(round({cast_decimal_sql("nameplate_rating_mw")}, 6) * 1000000 AS BIGINT) AS requested_w,
                   TRY_CAST(round({cast_decimal_sql("max_hosting_capacity_mw")}, 6) * 1000000 AS BIGINT) AS capacity_w,
                   row_number() OVER (PARTITION BY circuit_id ORDER BY {number("queue_position")} NULLS LAST, der_id)
                       AS turn_no
            FROM still_open JOIN circuit_now USING (source_utility, circuit_id)
            WHERE source_utility = 'U2' AND nameplate_rating_mw > 0 AND requested_w NOTNULL AND capacity_w NOTNULL""",
        "decided": """
            SELECT DISTINCT NULL::VARCHAR AS der_id, circuit_id, 0::BIGINT AS turn_no, NULL::BIGINT AS requested_w,
                   NULL::BOOLEAN AS fits, capacity_w AS remaining_w
            FROM turns
            UNION ALL
            SELECT turns.der_id, turns.circuit_id, turns.turn_no, turns.requested_w, turns.requested_w <= remaining_w,
                   remaining_w - IF(turns.requested_w <= remaining_w, turns.requested_w, 0)
            FROM decided JOIN turns ON turns.circuit_id = decided.circuit_id AND turns.turn_no = decided.turn_no + 1""",
    },
    "SELECT * FROM decided WHERE turn_no > 0",
)

STATUS_TRANSITIONS_SQL = statement(
    {
        **PLANNING_CTES,
        "spells": """
            SELECT source_utility, der_bk, effective_from,
                   coalesce(lower(trim(project_status, ' ')), '(none)') AS status
            FROM planned_der_history
            QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY der_bk ORDER BY effective_from)""",
    },
    """
    SELECT source_utility, status AS from_status, to_status, count(*) AS transition_count,
           count(DISTINCT der_bk) AS der_count, avg(date_diff('day', effective_from, ended)) AS mean_days
    FROM (SELECT *, lead(status) OVER request AS to_status, lead(effective_from) OVER request AS ended
          FROM spells WINDOW request AS (PARTITION BY der_bk ORDER BY effective_from))
    WHERE ended IS NOT NULL GROUP BY ALL""",
)

DATE_SLIPPAGE_SQL = statement(
    {
        **PLANNING_CTES,
        "due_dates": """
            SELECT der_bk, effective_from, planned_in_service_date AS due,
                   due - lag(due) OVER (PARTITION BY der_bk ORDER BY effective_from) AS moved
            FROM planned_der_history WHERE due IS NOT NULL QUALIFY moved IS DISTINCT FROM 0""",
    },
    """
    SELECT der_bk, first(due ORDER BY effective_from) AS first_date, last(due ORDER BY effective_from) AS last_date,
           count(moved) AS revision_count, count(*) FILTER (moved > 0) AS delay_count,
           (last_date - first_date)::INT AS slip_days, greatest(max(moved), 0)::INT AS worst_delay_days
    FROM due_dates GROUP BY der_bk HAVING count(*) > 1""",
)

AS_BUILT_SQL = statement(
    {
        **PLANNING_CTES,
        "projects": """
            SELECT *, min(effective_from) OVER (PARTITION BY der_status, der_id) AS first_at
            FROM der_history WHERE source_utility = 'U1' QUALIFY is_current""",
    },
    """
    SELECT der_id, planned.first_at AS first_planned_at, installed.first_at AS first_installed_at,
           date_diff('day', planned.first_at, installed.first_at)::INT AS lag_days, planned.project_status,
           planned.nameplate_rating_mw AS planned_mw, installed.nameplate_rating_mw AS installed_mw,
           coalesce(planned.circuit_id = installed.circuit_id, false) AS same_circuit
    FROM projects AS planned JOIN projects AS installed USING (der_id)
    WHERE planned.der_status = 'planned' AND installed.der_status = 'installed'""",
)

TRANSFER_GROUPS_SQL = statement(
    {
        **PLANNING_CTES,
        "stays": """
            SELECT DISTINCT der_status, der_bk, source_utility, circuit_id
            FROM der_history SEMI JOIN circuit_now USING (source_utility, circuit_id)""",
        "neighbours": """
            SELECT DISTINCT source_utility, one.circuit_id AS other_id, two.circuit_id AS next_id
            FROM stays AS one JOIN stays AS two USING (der_status, der_bk, source_utility)""",
        "reachable": """
            SELECT source_utility, circuit_id, circuit_id AS other_id FROM circuit_now
            UNION
            SELECT source_utility, circuit_id, next_id
            FROM reachable JOIN neighbours USING (source_utility, other_id)""",
    },
    "SELECT source_utility, circuit_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL",
)


def _history_ctes_for(*entities: str) -> dict[str, str]:
    return {
        **HISTORY_STEPS,
        "loads": f"{HISTORY_STEPS['loads']} WHERE entity IN {list(entities)}",
    }


def _sum_movements_sql(*kinds: str) -> str:
    return (
        f"coalesce({total(f'IF(kind IN {list(kinds)} AND isfinite(mw), mw, NULL)')}, 0)"
    )


ROLLFORWARD_SQL = statement(
    {
        **_history_ctes_for("installed_der"),
        "compared": """
            SELECT load_ts, source_utility, circuit_id, nameplate_rating_mw AS mw, row_number() OVER der = 1 AS is_new,
                   lag(circuit_id) OVER der AS old_circuit_id, lag(nameplate_rating_mw) OVER der AS old_mw,
                   circuit_id IS NOT DISTINCT FROM old_circuit_id AS stayed
            FROM installed_der_by_load WINDOW der AS (PARTITION BY der_bk ORDER BY load_ts)""",
        "movements": """
            SELECT load_ts, source_utility, circuit_id, 'closing' AS kind, mw FROM compared
            UNION ALL SELECT load_ts, source_utility, circuit_id, IF(is_new, 'new', IF(stayed, 'resized', 'in')), mw
                FROM compared
            UNION ALL SELECT load_ts, source_utility, old_circuit_id, 'opening', old_mw FROM compared WHERE NOT is_new
            UNION ALL SELECT load_ts, source_utility, old_circuit_id, IF(stayed, 'resized', 'out'),
                IF(stayed, -old_mw, old_mw) FROM compared WHERE NOT is_new""",
    },
    f"""
    SELECT load_ts, source_utility, circuit_id, {_sum_movements_sql("opening")} AS opening_mw, {_sum_movements_sql("new")} AS new_mw,
           {_sum_movements_sql("in")} AS moved_in_mw, {_sum_movements_sql("out")} AS moved_out_mw, {_sum_movements_sql("resized")} AS resized_mw,
           {_sum_movements_sql("closing")} AS closing_mw, count(*) FILTER (kind = 'closing') AS closing_count
    FROM movements GROUP BY load_ts, source_utility, circuit_id""",
)

STUDY_STALENESS_SQL = statement(
    {
        **_history_ctes_for("circuit", "installed_der"),
        "studies": """
            SELECT *, (SELECT min(effective_from) FROM circuit_history
                       WHERE circuit_bk = latest.circuit_bk AND hca_refresh_date = latest.hca_refresh_date) AS loaded_at
            FROM circuit_history AS latest WHERE is_current""",
        "added": """
            SELECT source_utility, circuit_id, der_bk, nameplate_rating_mw
            FROM installed_der_history AS der JOIN studies USING (source_utility, circuit_id)
            WHERE der.is_current AND NOT EXISTS (
                FROM installed_der_history AS earlier WHERE earlier.der_bk = der.der_bk
                AND earlier.circuit_id = der.circuit_id AND earlier.effective_from <= loaded_at)""",
    },
    f"""
    SELECT source_utility, circuit_id, max_hosting_capacity_mw, hca_refresh_date, dg_connected_since_refresh,
           ({LAST_LOAD}::DATE - hca_refresh_date)::INT AS study_age_days, loaded_at AS study_loaded_at,
           IF(loaded_at IS NULL, NULL, count(der_bk)) AS added_der_count,
           IF(loaded_at IS NULL, NULL, coalesce({total("nameplate_rating_mw")}, 0)) AS added_mw
    FROM studies LEFT JOIN added USING (source_utility, circuit_id) GROUP BY 1, 2, 3, 4, 5, loaded_at""",
)
