"""DuckDB reference queries that define the expected output of the batch jobs in tests."""

from __future__ import annotations

from weighbridge.schema import CURATED_COLUMNS
from weighbridge.sql_fragments import (
    CURATED_COLUMNS_SQL,
    DETAIL_COLUMNS_SQL,
    SUCCESSFUL_RESPONSES,
    GRID,
    VALIDATED_DELIVERIES,
    VALIDATED_RUN_SPECS,
    VALIDATED_SPECS,
    LATEST_VALID_DELIVERIES,
    RAW_COLUMNS_SQL,
    RAW_FROM_RECORD,
    RAW_NAME_LITERALS,
    RESPONSES,
    RULE_COUNTS,
    RUN_VALIDATION_RESULTS,
    SPECS,
    FIRST_FAILED_RULE,
    curate_sql,
    flag_violations_sql,
    is_json_sql,
    validate_sql,
    explode_objects_sql,
    repair_weight_sql,
)

GRID_CELLS = f"SELECT * FROM {GRID}"

_FIRST_SUCCESSFUL_RESPONSES = f"""(
    SELECT * FROM {SUCCESSFUL_RESPONSES} JOIN {GRID} USING (make, year)
    QUALIFY try_no = min(try_no) OVER (PARTITION BY make, year))"""

FINAL_RESPONSES = f"""
WITH settled AS (
    SELECT make, year, CAST(least(coalesce(try_no, 3), 3) AS INTEGER) AS try_no
    FROM {GRID} LEFT JOIN {_FIRST_SUCCESSFUL_RESPONSES} USING (make, year))
SELECT make, year, settled.try_no AS n_tries, status, body, coalesce(good, false) AS ok
FROM settled LEFT JOIN {RESPONSES} USING (make, year, try_no)
"""

RESPONSE_RECORDS = f"""
SELECT response_id, record_no, {RAW_FROM_RECORD} FROM {explode_objects_sql(SUCCESSFUL_RESPONSES, "body")}
"""

EXTRACTED_RECORDS = f"""
SELECT {RAW_FROM_RECORD} FROM {explode_objects_sql(_FIRST_SUCCESSFUL_RESPONSES, "body")} WHERE try_no <= 3
"""

TWO_PASS_RECORDS = f"""
SELECT make AS request_make, year AS request_year, if(try_no <= 3, 1, 2) AS pass_no,
    {RAW_FROM_RECORD}
FROM {explode_objects_sql(_FIRST_SUCCESSFUL_RESPONSES, "body")} WHERE try_no <= 6
"""

RAW_RECORDS = f"SELECT {RAW_COLUMNS_SQL} FROM raw_specs"

FILE_RECORDS = (
    f"SELECT {RAW_FROM_RECORD} FROM {explode_objects_sql('snapshot_files', 'content')}"
)

LINE_RECORDS = f"""
SELECT line_id, {RAW_FROM_RECORD},
    coalesce(array_to_string(list_sort(list_distinct(
        list_filter(json_keys(record), lambda name: name NOT IN ({RAW_NAME_LITERALS})))), ','), '')
        AS unknown_keys
FROM (
    SELECT line_id, CASE WHEN {is_json_sql("payload", "OBJECT")} THEN payload END AS record
    FROM snapshot_lines)
WHERE record IS NOT NULL
"""

CURATED_RECORDS = f"SELECT * FROM {SPECS}"

CURATED_FILE_RECORDS = f"SELECT * FROM {curate_sql(f'({FILE_RECORDS})')}"

VALIDATED_LINE_COLUMNS = f"""
SELECT make, model, year, type, dry_weight_kg, total_weight_kg FROM {curate_sql(f"({LINE_RECORDS})")}
"""

GATE_REPORT = f"""
SELECT rule_order, rule, n_rows, n_rows > 0 AS broken,
    rule IS NOT DISTINCT FROM stopped_by AS stops_run, stopped_by IS NULL AS passed
FROM (
    SELECT {FIRST_FAILED_RULE} AS stopped_by, unnest([1, 2, 3, 4]) AS rule_order,
        unnest(['malformed_weight', 'below_min', 'above_max', 'missing_required']) AS rule,
        unnest([n_malformed_weight, n_below_min, n_above_max, n_missing_required]) AS n_rows
    FROM (SELECT {RULE_COUNTS} FROM {VALIDATED_SPECS}))
"""

_VIOLATIONS = f"""(
    SELECT run_id, outcome AS rule,
        'DAG ' || job_name || ' - Run ' || run_label || ' - Task check_transformed_values'
            || ' - Dataset contains motorcycles with ' || CASE outcome
                WHEN 'below_min' THEN 'weight < ' || min_weight_limit || ' kg'
                WHEN 'above_max' THEN 'weight > ' || max_weight_limit || ' kg'
                ELSE outcome END AS subject,
        CASE WHEN outcome IN ('below_min', 'above_max') THEN total_weight_kg END AS kg,
        CASE outcome
            WHEN 'malformed_weight' THEN concat_ws(' and ',
                CASE WHEN dry_weight_kg IS NULL THEN 'dry_weight=' || nullif(dry_weight, '') END,
                CASE WHEN total_weight_kg IS NULL
                    THEN 'total_weight=' || nullif(total_weight, '') END)
            WHEN 'missing_required' THEN concat_ws(',',
                CASE WHEN make IS NULL THEN 'make' END, CASE WHEN model IS NULL THEN 'model' END,
                CASE WHEN year IS NULL THEN 'year' END, CASE WHEN type IS NULL THEN 'type' END)
            ELSE CAST(total_weight_kg AS VARCHAR) END AS evidence
    FROM {VALIDATED_RUN_SPECS} JOIN (SELECT run_id, outcome FROM {RUN_VALIDATION_RESULTS}) USING (run_id)
    WHERE list_contains(broken, outcome))"""

_VIOLATION_COUNTS = f"(SELECT *, count(*) AS n FROM {_VIOLATIONS} GROUP BY ALL)"

RUN_ALERTS = f"""
SELECT run_id, rule, CAST(sum(n) AS BIGINT) AS n_rows, min(kg) AS lowest_kg, max(kg) AS highest_kg,
    subject,
    sum(n) || ' rows' || chr(10) || 'Distinct values: ' || count(*)
        || ', from ' || first(evidence ORDER BY kg, evidence)
        || ' to ' || last(evidence ORDER BY kg, evidence)
        || '. The commonest is ' || first(evidence ORDER BY n DESC, kg, evidence)
        || ' (' || max(n) || ' of the rows).' || chr(10)
        || 'The offences table lists them all under run_id ' || run_id || '.' AS body
FROM {_VIOLATION_COUNTS} GROUP BY run_id, rule, subject
"""

RUN_ALERT_TEXTS = f"""
SELECT run_id, subject, body, evidence, n AS n_rows
FROM ({RUN_ALERTS}) JOIN {_VIOLATION_COUNTS} USING (run_id, subject)
"""

TARGET_COLUMNS = f"""
SELECT CAST(column_no AS INTEGER) AS column_no, column_name,
    CASE WHEN column_name = 'year' THEN 'integer' WHEN column_no > 41 THEN 'float' ELSE 'text' END
        AS kind,
    column_no <= 4 AS required, n_filled
FROM (
    SELECT unnest(range(1, 44)) AS column_no, unnest({list(CURATED_COLUMNS)}) AS column_name,
        unnest([{", ".join(f'count("{name}")' for name in CURATED_COLUMNS)}]) AS n_filled
    FROM {VALIDATED_SPECS} WHERE NOT missing_required)
"""

VALID_FILE_RECORDS = f"SELECT {CURATED_COLUMNS_SQL} FROM {validate_sql(f'({FILE_RECORDS})')} WHERE broken = []"

RECORD_DESTINATIONS = f"""
SELECT if(broken = [], 'target', 'quarantine') AS destination,
    coalesce(array_to_string(broken, ','), '') AS broken_rules,
    make, model, year, type, total_weight, total_weight_kg
FROM {VALIDATED_SPECS}
"""

ORDER_LINES_PER_YEAR = """
WITH lines AS (
    SELECT CAST(year(l_shipdate) AS INTEGER) AS ship_year,
        coalesce(l_quantity < 1 OR l_quantity > 50, false)
            OR l_partkey IS NULL OR l_suppkey IS NULL OR l_shipdate IS NULL AS bad
    FROM lineitem)
SELECT ship_year, count(*) AS n_staged, count(*) FILTER (bad) AS n_bad,
    if((SELECT bool_or(bad) FROM lines), 0, count(*)) AS n_loaded
FROM lines GROUP BY ship_year
"""

REFRESHED_TARGET = f"""
WITH records AS {validate_sql(f"({EXTRACTED_RECORDS})")}
SELECT {CURATED_COLUMNS_SQL} FROM records WHERE NOT EXISTS (SELECT 1 FROM records WHERE broken <> [])
"""

LAST_LOADED_RUN = f"""
SELECT * FROM {curate_sql("run_specs")}
WHERE run_id = (SELECT max(run_id) FROM {RUN_VALIDATION_RESULTS} WHERE outcome = 'loaded')
"""

LATEST_VALID_CELLS = f"""
WITH passing AS (
    SELECT * FROM {VALIDATED_RUN_SPECS}
    WHERE min_weight_limit <= max_weight_limit AND make IS NOT NULL AND year IS NOT NULL
    QUALIFY bool_and(broken = []) OVER (PARTITION BY run_id, make, year))
SELECT run_id, {CURATED_COLUMNS_SQL} FROM passing QUALIFY run_id = max(run_id) OVER (PARTITION BY make, year)
"""

MERGED_TARGET = f"""
WITH stored AS (SELECT * FROM {VALIDATED_SPECS} WHERE broken = []),
winners AS {LATEST_VALID_DELIVERIES}
SELECT 'kept' AS outcome, CAST(NULL AS BIGINT) AS delivery_id, {CURATED_COLUMNS_SQL}
FROM stored ANTI JOIN winners USING (make, model, year)
UNION ALL
SELECT 'updated', delivery_id, {CURATED_COLUMNS_SQL} FROM winners SEMI JOIN stored USING (make, model, year)
UNION ALL
SELECT 'inserted', delivery_id, {CURATED_COLUMNS_SQL} FROM winners ANTI JOIN stored USING (make, model, year)
"""

SPEC_VERSIONS = f"""
WITH fetches AS (
    SELECT make, model, year, fetched_at, delivery_id, total_weight_kg, [{DETAIL_COLUMNS_SQL}] AS details
    FROM {curate_sql("spec_feed")}
    WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY make, model, year, fetched_at ORDER BY delivery_id DESC) = 1),
marked AS (
    SELECT *, details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY make, model, year ORDER BY fetched_at) AS opens
    FROM fetches),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY make, model, year ORDER BY fetched_at)
        AS version_no
    FROM marked)
SELECT make, model, year, CAST(version_no AS INTEGER) AS version_no,
    min(delivery_id) FILTER (opens) AS delivery_id, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY make, model, year ORDER BY version_no) AS valid_to,
    count(*) AS n_fetches, min(total_weight_kg) FILTER (opens) AS total_weight_kg
FROM numbered GROUP BY make, model, year, version_no
"""

_REPAIRED_SPECS = f"""(
    SELECT broken = [] AS was_loaded, * EXCLUDE (broken) REPLACE (
        coalesce(dry_weight_kg, {repair_weight_sql("dry_weight")}) AS dry_weight_kg,
        coalesce(total_weight_kg, {repair_weight_sql("total_weight")}) AS total_weight_kg)
    FROM (SELECT broken, {CURATED_COLUMNS_SQL} FROM {VALIDATED_SPECS}))"""

STATUS_AFTER_REPAIRS = f"""
SELECT CASE WHEN was_loaded THEN 'loaded' WHEN broken = [] THEN 'released' ELSE 'held' END
        AS standing,
    coalesce(array_to_string(broken, ','), '') AS broken_rules, {CURATED_COLUMNS_SQL}
FROM {flag_violations_sql(_REPAIRED_SPECS)}
"""

FACTS_WITHOUT_IDS = f"""
SELECT 1 AS load_no, {CURATED_COLUMNS_SQL} FROM {VALIDATED_SPECS} WHERE broken = []
UNION ALL SELECT 2, {CURATED_COLUMNS_SQL} FROM {VALIDATED_DELIVERIES} WHERE broken = []
"""
