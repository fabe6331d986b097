"""Expected results of the ingest queries, as DuckDB SQL over the ``landing_lines`` table."""

from __future__ import annotations

from gridledger.duckdb_sql import union_feeds_sql, statement
from gridledger.sources.feeds import FEEDS

INGEST_STEPS = {
    "feed_columns": union_feeds_sql(
        FEEDS,
        lambda feed: f"""
            SELECT '{feed.name}' AS feed, unnest({list(feed.columns)}) AS name,
                   unnest(range({len(feed.columns)})) AS column_no""",
    ),
    "split_lines": r"""
        SELECT *, line_no = min(line_no) OVER (PARTITION BY feed, file_name) AS is_header,
               list_transform(regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                   lambda field: IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS fields
        FROM (SELECT *, make_timestamp(max(epoch_us(arrived_at)) OVER (PARTITION BY feed, file_name)) AS ingested_at
              FROM landing_lines SEMI JOIN feed_columns USING (feed))
        WHERE NOT regexp_full_match(line_text, '\x{FEFF}?[\s\v]*')""",
    "split_fields": """
        SELECT feed, file_name, line_no, ingested_at, is_header, unnest(fields) AS value,
               unnest(range(len(fields))) AS field_no
        FROM split_lines""",
    "header_fields": r"""
        SELECT *, column_no NOTNULL AND field_no = min(field_no) OVER (PARTITION BY feed, file_name, name) AS is_used
        FROM (SELECT feed, file_name, ingested_at, field_no,
                     lower(regexp_replace(replace(value, chr(65279), ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS name
              FROM split_fields WHERE is_header)
        LEFT JOIN feed_columns USING (feed, name)""",
    "filled_fields": """
        SELECT feed, file_name, line_no, field_no, coalesce(name, '_c' || field_no) AS name, value,
               coalesce(is_used, false) AS is_used
        FROM split_fields LEFT JOIN header_fields USING (feed, file_name, field_no)
        WHERE NOT is_header AND value != ''""",
    "landed_rows": """
        SELECT feed, file_name, line_no, ingested_at, strftime(ingested_at, '%Y%m%d%H%M%S') AS batch_id,
               list(value ORDER BY column_no) AS texts, rescued
        FROM split_lines JOIN feed_columns USING (feed)
        LEFT JOIN (SELECT * FROM filled_fields WHERE is_used) USING (feed, file_name, line_no, name)
        LEFT JOIN (SELECT feed, file_name, line_no, string_agg(name || '=' || value, '|' ORDER BY field_no) AS rescued
                   FROM filled_fields WHERE NOT is_used GROUP BY ALL) USING (feed, file_name, line_no)
        WHERE NOT is_header GROUP BY ALL""",
}

INGESTED_ROWS_SQL = statement(
    INGEST_STEPS,
    """
    SELECT feed, file_name, array_to_string(list_transform(texts, lambda text: coalesce(text, '')), '|') AS record,
           rescued, ingested_at, batch_id
    FROM landed_rows""",
)

ROWS_BY_FILE_AND_RUN_SQL = statement(
    INGEST_STEPS,
    """
    SELECT feed, file_name, run_no, count(*) AS stored_rows, count(rescued) AS rescued_rows
    FROM landed_rows
    JOIN (SELECT feed, file_name,
                 (dense_rank() OVER (ORDER BY date_trunc('month', make_timestamp(max(epoch_us(arrived_at))))))::INT
                     AS run_no
          FROM landing_lines GROUP BY feed, file_name) USING (feed, file_name)
    GROUP BY ALL""",
)

HEADER_DRIFT_SQL = statement(
    INGEST_STEPS,
    """
    SELECT feed, file_name, starts_with(line_text, chr(65279)) AS has_bom, len(fields)::INT AS column_count,
           coalesce(missing, '') AS missing_columns, coalesce(extra, '') AS extra_columns,
           coalesce(known != list_sort(known), false) AS is_reordered
    FROM split_lines
    JOIN (SELECT feed, file_name, string_agg(name, ',' ORDER BY field_no) FILTER (NOT is_used) AS extra,
                 list(column_no ORDER BY field_no) FILTER (is_used) AS known
          FROM header_fields GROUP BY ALL) USING (feed, file_name)
    LEFT JOIN (SELECT feed, file_name, string_agg(name, ',' ORDER BY column_no) AS missing
               FROM split_lines JOIN feed_columns USING (feed) ANTI JOIN header_fields USING (feed, file_name, name)
               WHERE is_header GROUP BY ALL) USING (feed, file_name)
    WHERE is_header""",
)

MALFORMED_LINES_SQL = statement(
    INGEST_STEPS,
    """
    SELECT feed, file_name, line.line_no, IF(len(line.fields) < len(top.fields), 'short', 'long') AS problem,
           len(top.fields)::INT AS expected_fields, len(line.fields)::INT AS found_fields, line.line_text
    FROM split_lines AS line JOIN split_lines AS top USING (feed, file_name)
    WHERE top.is_header AND expected_fields != found_fields""",
)

WIDENED_COLUMNS_SQL = statement(
    {
        **INGEST_STEPS,
        "first_uses": """
            SELECT feed, file_name, name, ingested_at, min(field_no) AS field_no
            FROM header_fields WHERE name != '' AND NOT starts_with(name, '_') GROUP BY ALL""",
    },
    """
    SELECT feed, name AS column_name, column_no IS NULL AS is_added, min(ingested_at) AS first_seen_at,
           count(value) AS filled_rows, stored - count(value) AS null_rows
    FROM feed_columns FULL JOIN first_uses USING (feed, name)
    LEFT JOIN filled_fields USING (feed, file_name, name, field_no)
    JOIN (SELECT feed, count(*) AS stored FROM landed_rows GROUP BY feed) USING (feed)
    GROUP BY feed, name, column_no, stored""",
)
