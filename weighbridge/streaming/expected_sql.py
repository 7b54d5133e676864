"""DuckDB SQL queries that define the expected final output of the streaming jobs for tests."""

from __future__ import annotations

from weighbridge.sql_fragments import (
    CURATED_COLUMNS_SQL,
    SUCCESSFUL_RESPONSES,
    VALIDATED_DELIVERIES,
    LATEST_VALID_DELIVERIES,
    RAW_FROM_RECORD,
    RESPONSES,
    RULE_COUNTS,
    FIRST_FAILED_RULE,
    curate_sql,
    explode_objects_sql,
)

LATEST_RESPONSE_RECORDS = f"""
WITH newest AS (
    SELECT * FROM {SUCCESSFUL_RESPONSES}
    QUALIFY response_id = max(response_id) OVER (PARTITION BY make, year)),
records AS (SELECT response_id, record_no, {RAW_FROM_RECORD} FROM {explode_objects_sql("newest", "body")})
SELECT * FROM {curate_sql("records")}
"""

FAILURE_BURSTS = f"""
WITH failures AS (
    SELECT make, year, requested_at,
        epoch_us(requested_at) - lag(epoch_us(requested_at))
            OVER (PARTITION BY make ORDER BY requested_at) > 600000000 AS after_pause
    FROM {RESPONSES} WHERE NOT good),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY make ORDER BY requested_at) AS burst
    FROM failures)
SELECT make, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS n_failures,
    CAST(count(DISTINCT year) AS INTEGER) AS n_years
FROM numbered GROUP BY make, burst
"""

DELIVERY_DESTINATIONS = f"""
SELECT delivery_id, if(broken = [], 'accepted', 'quarantine') AS destination, broken[1] AS rule,
    make, model, year, total_weight_kg
FROM {VALIDATED_DELIVERIES}
"""

BATCH_OUTCOMES = f"""
SELECT batch_id, n_rows, coalesce({FIRST_FAILED_RULE}, 'published') AS outcome,
    CASE outcome WHEN 'malformed_weight' THEN n_malformed_weight WHEN 'below_min' THEN n_below_min
        WHEN 'above_max' THEN n_above_max ELSE n_missing_required END AS n_offending,
    if(outcome = 'published', n_rows, 0) AS n_published
FROM (SELECT batch_id, count(*) AS n_rows, {RULE_COUNTS} FROM {VALIDATED_DELIVERIES} GROUP BY ALL)
"""

LATEST_VALID_SPECS = f"SELECT delivery_id, fetched_at, {CURATED_COLUMNS_SQL} FROM {LATEST_VALID_DELIVERIES}"

WINDOW_COUNTS = f"""
SELECT to_timestamp((floor(epoch_us(fetched_at) / 3600000000) - hours_back) * 3600) AS window_start,
    type, count(*) AS n_rows, count(*) FILTER (below_min) AS n_below,
    count(*) FILTER (above_max) AS n_above,
    count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS n_late
FROM (SELECT *, unnest(range(6)) AS hours_back FROM {VALIDATED_DELIVERIES})
GROUP BY ALL
"""
