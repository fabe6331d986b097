"""DuckDB reference SQL that defines the expected results of the conforming queries."""

from __future__ import annotations

from gridledger.conform.crosswalk import STANDARD_ENTRIES
from gridledger.conform.entities import get_entity_for_feed
from gridledger.duckdb_sql import (
    order_columns_desc_sql,
    parse_date_sql,
    union_feeds_sql,
    number,
    record_text_sql,
    statement,
    total,
)
from gridledger.sources.feeds import DATE, FEEDS, NUMBER, TECHNOLOGY_COLUMNS, Feed

TRACKED_COLUMNS_SQL = {
    "circuit": """voltage_kv, max_hosting_capacity_mw, min_hosting_capacity_mw, hca_refresh_date, map_color,
        dg_connected_since_refresh, shape_length, segment_count, notes""",
    "installed_der": "circuit_id, der_type, nameplate_rating_mw, service_address, interconnection_cost",
    "planned_der": """circuit_id, der_type, nameplate_rating_mw, inverter_nameplate_mw, planned_in_service_date,
        completion_date, project_status, status_rationale, queue_position, total_mw_for_substation""",
}

_LINEAGE = "_source_file AS source_file, _batch_id AS load_batch_id, _ingested_at"
_TECHNOLOGIES = ", ".join(
    f"CASE WHEN {number(column)} > 0 THEN '{label}' END"
    for column, label in sorted(TECHNOLOGY_COLUMNS.items(), key=lambda entry: entry[1])
)

# SELECT list that maps each feed's raw rows to the common model.
PROJECTION_BY_FEED = {
    "u2_circuits": f"""
        'U2' AS source_utility, master_cdf AS circuit_id, {number("feeder_voltage")} AS voltage_kv,
        {number("feeder_max_hc")} AS max_hosting_capacity_mw, {number("feeder_min_hc")} AS min_hosting_capacity_mw,
        {parse_date_sql("hca_refresh_date")} AS hca_refresh_date, color AS map_color,
        {number("feeder_dg_connected_since_refresh")} AS dg_connected_since_refresh,
        {number("shape_length")} AS shape_length, 1 AS segment_count, NULL AS notes, {_LINEAGE}""",
    "u1_installed_der": f"""
        'U1' AS source_utility, projectid AS der_id, projectcircuitid AS circuit_id, projecttype AS der_type_source,
        {number("nameplaterating")} AS nameplate_rating_mw, concat_ws(',', {_TECHNOLOGIES}) AS technologies,
        NULL::VARCHAR AS service_address,
        coalesce({number("totalchargescesir")}, 0) + coalesce({number("totalchargesconstruction")}, 0)
            AS interconnection_cost, {_LINEAGE}""",
    "u2_installed_der": f"""
        'U2' AS source_utility, der_id, der_interconnection_location AS circuit_id, der_type AS der_type_source,
        {number("der_nameplate_rating")} AS nameplate_rating_mw, NULL AS technologies,
        service_street_address AS service_address, {number("interconnection_cost")} AS interconnection_cost,
        {_LINEAGE}""",
    "u1_planned_der": f"""
        'U1' AS source_utility, projectid AS der_id, projectcircuitid AS circuit_id, projecttype AS der_type_source,
        {number("nameplaterating")} AS nameplate_rating_mw, NULL::DOUBLE AS inverter_nameplate_mw,
        {parse_date_sql("inservicedate")} AS planned_in_service_date, {parse_date_sql("completiondate")} AS completion_date,
        projectstatus AS project_status, NULL::VARCHAR AS status_rationale, NULL::VARCHAR AS queue_position,
        NULL::DOUBLE AS total_mw_for_substation, {_LINEAGE}""",
    "u2_planned_der": f"""
        'U2' AS source_utility, interconnection_queue_request_id AS der_id, der_interconnection_location AS circuit_id,
        der_type AS der_type_source, {number("der_nameplate_rating")} AS nameplate_rating_mw,
        {number("inverter_nameplate_rating")} AS inverter_nameplate_mw,
        {parse_date_sql("planned_installation_date")} AS planned_in_service_date, NULL AS completion_date,
        der_status AS project_status, der_status_rationale AS status_rationale,
        interconnection_queue_position AS queue_position,
        {number("total_mw_for_substation")} AS total_mw_for_substation, {_LINEAGE}""",
}


def _latest_rows_by_load_sql(feed: Feed) -> str:
    return f"""
        SELECT * FROM loads JOIN raw_{feed.name} ON _ingested_at < load_ts WHERE {feed.id} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY load_ts, {", ".join(feed.key)} ORDER BY _ingested_at DESC, {order_columns_desc_sql(feed)}) = 1"""


def _der_by_load_sql(entity_name: str) -> str:
    return f"""
        SELECT load_ts, source_utility || '|' || der_id AS der_bk, source_utility, der_id, circuit_id,
               circuit.circuit_bk IS NOT NULL AS has_valid_circuit_link,
               coalesce(der_type_canonical, 'OTHER') AS der_type,
               der.* EXCLUDE (load_ts, source_utility, der_id, circuit_id)
        FROM (SELECT load_ts, {PROJECTION_BY_FEED[f"u1_{entity_name}"]} FROM seen_u1_{entity_name}
              UNION ALL SELECT load_ts, {PROJECTION_BY_FEED[f"u2_{entity_name}"]} FROM seen_u2_{entity_name}) AS der
        LEFT JOIN crosswalk USING (source_utility, der_type_source)
        LEFT JOIN circuit_by_load AS circuit USING (load_ts, source_utility, circuit_id)"""


def _last_load_sql(cte_name: str) -> str:
    return f"SELECT * EXCLUDE (load_ts) FROM {cte_name} WHERE load_ts = (SELECT max(load_ts) FROM loads)"


CONFORM_STEPS = {
    **{
        f"raw_{feed.name}": f"""
            SELECT * REPLACE (make_timestamp(epoch_us(_ingested_at)) AS _ingested_at) FROM {feed.name}"""
        for feed in FEEDS
    },
    "every_raw_row": union_feeds_sql(
        FEEDS,
        lambda feed: f"""
            SELECT '{feed.name}' AS feed, '{get_entity_for_feed(feed).name}' AS entity, '{feed.utility}' AS source_utility,
                   {feed.id} AS record_id, {feed.section or "NULL"} AS section_id, {feed.circuit} AS circuit_id,
                   {feed.capacity} AS capacity_text, {record_text_sql(feed)} AS record, [{", ".join(feed.columns)}] AS texts,
                   {list(feed.columns)} AS names, {list(feed.kinds.values())} AS kinds,
                   _rescued_data, _source_file, _ingested_at, _batch_id
            FROM raw_{feed.name}""",
    ),
    "every_cell": """
        SELECT feed, _ingested_at, unnest(names) AS column_name, unnest(kinds) AS kind, unnest(texts) AS raw_text
        FROM every_raw_row""",
    "loads": "SELECT DISTINCT date_trunc('month', _ingested_at) + INTERVAL 1 MONTH AS load_ts FROM every_raw_row",
    "crosswalk": f"""
        SELECT * FROM (VALUES {", ".join(map(str, STANDARD_ENTRIES))})
            AS entries(source_utility, der_type_source, der_type_canonical)""",
    **{f"seen_{feed.name}": _latest_rows_by_load_sql(feed) for feed in FEEDS},
    **{f"latest_{feed.name}": _last_load_sql(f"seen_{feed.name}") for feed in FEEDS},
    "circuit_by_load": f"""
        SELECT load_ts, source_utility || '|' || circuit_id AS circuit_bk, * EXCLUDE (load_ts) FROM (
            SELECT load_ts, 'U1' AS source_utility, circuits_phase3_circuit AS circuit_id,
                   max({number("nyhcpv_csv_fvoltage")}) AS voltage_kv,
                   max({number("nyhcpv_csv_fmaxhc")}) AS max_hosting_capacity_mw,
                   min({number("nyhcpv_csv_fminhc")}) AS min_hosting_capacity_mw,
                   max({parse_date_sql("nyhcpv_csv_fhcadate")}) AS hca_refresh_date, max(nyhcpv_csv_nmapcolor) AS map_color,
                   NULL::DOUBLE AS dg_connected_since_refresh, {total(number("shape_length"))} AS shape_length,
                   count(*)::INT AS segment_count, max(nyhcpv_csv_fnotes) AS notes, max(_source_file) AS source_file,
                   max(_batch_id) AS load_batch_id, max(_ingested_at) AS _ingested_at
            FROM seen_u1_circuits GROUP BY load_ts, circuits_phase3_circuit
            UNION ALL SELECT load_ts, {PROJECTION_BY_FEED["u2_circuits"]} FROM seen_u2_circuits)""",
    "installed_der_by_load": _der_by_load_sql("installed_der"),
    "planned_der_by_load": _der_by_load_sql("planned_der"),
    "circuit_now": _last_load_sql("circuit_by_load"),
    "installed_der_now": _last_load_sql("installed_der_by_load"),
    "planned_der_now": _last_load_sql("planned_der_by_load"),
    "der_now": """
        SELECT * FROM (SELECT 'installed' AS der_status, * FROM installed_der_now
                       UNION ALL BY NAME SELECT 'planned' AS der_status, * FROM planned_der_now)""",
}


def _parsed_values_sql(kind: str, value_expr: str) -> str:
    return statement(
        CONFORM_STEPS,
        f"""
        SELECT feed, column_name, raw_text, {value_expr}, count(*) AS row_count
        FROM every_cell WHERE kind = '{kind}' AND raw_text IS NOT NULL GROUP BY feed, column_name, raw_text""",
    )


def _latest_records_sql(feed: Feed, key_columns_sql: str) -> str:
    return f"""
        SELECT {key_columns_sql}, {record_text_sql(feed)} AS record, _source_file AS source_file, _ingested_at AS ingested_at
        FROM latest_{feed.name}"""


PARSED_NUMBERS_SQL = _parsed_values_sql(NUMBER, f"{number('raw_text')} AS number_value")

PARSED_DATES_SQL = _parsed_values_sql(
    DATE, f"{parse_date_sql('raw_text')} AS date_value"
)

LATEST_SEGMENTS_SQL = statement(
    CONFORM_STEPS,
    _latest_records_sql(
        FEEDS[0],
        "circuits_phase3_circuit AS circuit_id, nyhcpv_csv_nsection AS section_id",
    ),
)

LATEST_RECORDS_SQL = statement(
    CONFORM_STEPS,
    union_feeds_sql(
        FEEDS[1:],
        lambda feed: _latest_records_sql(
            feed, f"'{feed.name}' AS feed, {feed.id} AS record_id"
        ),
    ),
)

SEGMENT_ROLLUP_SQL = statement(
    CONFORM_STEPS,
    """
    SELECT * EXCLUDE (circuit_bk, source_utility, dg_connected_since_refresh)
    FROM circuit_now WHERE source_utility = 'U1'""",
)

CIRCUITS_SQL = statement(CONFORM_STEPS, "SELECT * FROM circuit_now")

INSTALLED_DER_SQL = statement(CONFORM_STEPS, "SELECT * FROM installed_der_now")

PLANNED_DER_SQL = statement(CONFORM_STEPS, "SELECT * FROM planned_der_now")

TECHNOLOGY_MIX_SQL = statement(
    CONFORM_STEPS,
    f"""
    SELECT der_id, technology, {number("amount")} AS mw
    FROM (SELECT projectid AS der_id, unnest({list(TECHNOLOGY_COLUMNS.values())}) AS technology,
                 unnest([{", ".join(TECHNOLOGY_COLUMNS)}]) AS amount
          FROM latest_u1_installed_der)
    WHERE mw > 0""",
)

# The hash depends on how Spark formats doubles, so this query omits it.
DUPLICATE_CONTENT_SQL = statement(
    CONFORM_STEPS,
    """
    SELECT 'circuit' AS entity, circuit_bk AS business_key, count(*) OVER (PARTITION BY {circuit}) AS same_content_rows
    FROM circuit_now
    UNION ALL SELECT 'installed_der', der_bk, count(*) OVER (PARTITION BY {installed_der}) FROM installed_der_now
    UNION ALL SELECT 'planned_der', der_bk, count(*) OVER (PARTITION BY {planned_der}) FROM planned_der_now
    """.format(**TRACKED_COLUMNS_SQL),
)
