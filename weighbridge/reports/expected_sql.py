"""DuckDB reference queries that define the expected report output for tests."""

from __future__ import annotations

from weighbridge.schema import DETAIL_COLUMNS
from weighbridge.sql_fragments import (
    DETAIL_COLUMNS_SQL,
    SUCCESSFUL_RESPONSES,
    GRID,
    VALIDATED_SPECS,
    RAW_COLUMNS_SQL,
    RAW_NAME_LITERALS,
    RESPONSES,
    RUN_VALIDATION_RESULTS,
    SPECS,
    curate_sql,
    parse_integer_sql,
    validate_sql,
    explode_objects_sql,
    parse_quantity_sql,
    repair_weight_sql,
)

_RETURNED_RECORDS = explode_objects_sql(SUCCESSFUL_RESPONSES, "body")
_SPECS_WITH_COMPLETE_KEYS = f"""(
    SELECT * FROM {SPECS} WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL)"""
_UNPIVOTED_VALUES = f"""(
    SELECT make, model, year, type, unnest([{RAW_NAME_LITERALS}]) AS column_name, unnest([{RAW_COLUMNS_SQL}]) AS value
    FROM raw_specs)"""
_RUN_ORDER = """(
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run_id
    FROM (SELECT DISTINCT run_id FROM run_specs))"""

# Requests

FAILURES = f"""
SELECT response_id, make, year, status,
    CASE WHEN status IS NULL THEN 'no_answer' WHEN status <> 200 THEN 'bad_status'
        ELSE 'bad_body' END AS reason,
    bool_or(good) OVER (PARTITION BY make, year ORDER BY response_id DESC) AS recovered
FROM {RESPONSES} QUALIFY NOT good
"""

RESPONSES_WITH_RECORDS = f"""
SELECT response_id, make, year, count(*) AS n_records FROM {_RETURNED_RECORDS} GROUP BY ALL
"""

RETURNED_FIELDS = f"""
SELECT response_id, record_no, unnest(json_keys(record)) AS field_name,
    unnest(json_extract_string(record, '$.*')) AS value_text
FROM {_RETURNED_RECORDS}
"""

CELL_COVERAGE = f"""
WITH asked AS (
    SELECT make, year, count(*) AS n_responses, max(response_id) FILTER (good) AS response_id
    FROM {RESPONSES} GROUP BY ALL),
answers AS (
    SELECT response_id, requested_at AS answered_at, coalesce(n_records, 0) AS n_records
    FROM api_responses LEFT JOIN ({RESPONSES_WITH_RECORDS}) USING (response_id))
SELECT make, year,
    CASE WHEN n_responses IS NULL THEN 'unasked' WHEN n_records IS NULL THEN 'failed'
        WHEN n_records = 0 THEN 'empty' ELSE 'filled' END AS coverage,
    coalesce(n_responses, 0) AS n_responses, n_records, answered_at
FROM {GRID} LEFT JOIN asked USING (make, year) LEFT JOIN answers USING (response_id)
"""

MISMATCHED_RECORDS = f"""
SELECT *, lower(trim(make, ' ')) IS DISTINCT FROM lower(trim(request_make, ' ')) AS make_differs,
    year IS DISTINCT FROM request_year AS year_differs
FROM (
    SELECT response_id, record_no, make AS request_make, year AS request_year,
        record ->> 'make' AS make, record ->> 'model' AS model,
        {parse_integer_sql("record ->> 'year'")} AS year
    FROM {_RETURNED_RECORDS})
WHERE make_differs OR year_differs
"""

# Parsing

PARSED_YEARS = f"SELECT make, model, year AS year_text, {parse_integer_sql('year')} AS year FROM raw_specs"

PARSED_WEIGHTS = f"""
SELECT make, model, dry_weight, total_weight, dry_weight_kg, total_weight_kg FROM {SPECS}
"""

PARSED_MEASURES = f"""
SELECT make, model, year, dry_weight, total_weight, displacement, power, torque, top_speed,
    fuel_capacity, seat_height, wheelbase, ground_clearance,
    {parse_quantity_sql("dry_weight", "'kg'")} AS dry_weight_kg,
    {parse_quantity_sql("total_weight", "'kg'")} AS total_weight_kg,
    {parse_quantity_sql("displacement", "'ccm'")} AS displacement_ccm,
    {parse_quantity_sql("power", "'HP'")} AS power_hp,
    {parse_quantity_sql("torque", "'Nm'")} AS torque_nm,
    {parse_quantity_sql("top_speed", "'km/h'")} AS top_speed_kmh,
    {parse_quantity_sql("fuel_capacity", "'litres'")} AS fuel_capacity_litres,
    {parse_quantity_sql("seat_height", "'mm'")} AS seat_height_mm,
    {parse_quantity_sql("wheelbase", "'mm'")} AS wheelbase_mm,
    {parse_quantity_sql("ground_clearance", "'mm'")} AS ground_clearance_mm
FROM raw_specs
"""

# Defects

TOO_LIGHT = (
    f"SELECT make, model, year, total_weight_kg FROM {SPECS} WHERE total_weight_kg < 45"
)

TOO_HEAVY = f"SELECT make, model, year, total_weight_kg FROM {SPECS} WHERE total_weight_kg > 600"

OUT_OF_RANGE = f"""
SELECT *, 'below_min' AS rule FROM ({TOO_LIGHT}) UNION ALL SELECT *, 'above_max' FROM ({TOO_HEAVY})
"""

OUT_OF_RANGE_WEIGHTS = f"SELECT rule, total_weight_kg FROM ({OUT_OF_RANGE})"

VIOLATIONS_PER_LIMIT = f"""
SELECT 'below_min' AS rule, count(*) AS n_rows FROM ({TOO_LIGHT})
UNION ALL SELECT 'above_max', count(*) FROM ({TOO_HEAVY})
"""

VIOLATED_LIMITS = f"SELECT rule, n_rows > 0 AS broken FROM ({VIOLATIONS_PER_LIMIT})"

MALFORMED_WEIGHT_TEXTS = f"""
SELECT column_name, value AS raw_text, count(*) AS n_rows, count(DISTINCT make) AS n_makes
FROM {_UNPIVOTED_VALUES}
WHERE column_name IN ('dry_weight', 'total_weight') AND value <> ''
    AND {parse_quantity_sql("value", "'kg'")} IS NULL
GROUP BY ALL
"""

WEIGHT_REPAIRS = f"""
SELECT raw_text, CAST(sum(n_rows) AS BIGINT) AS n_values, {repair_weight_sql("raw_text")} AS repaired_kg,
    coalesce(repaired_kg BETWEEN 45 AND 600, false) AS in_range
FROM ({MALFORMED_WEIGHT_TEXTS}) GROUP BY raw_text
"""

INCOMPLETE_RECORDS = f"""
SELECT make, model, year AS year_text, type,
    concat_ws(',', CASE WHEN make IS NULL THEN 'make' END, CASE WHEN model IS NULL THEN 'model' END,
        CASE WHEN {parse_integer_sql("year")} IS NULL THEN 'year' END,
        CASE WHEN type IS NULL THEN 'type' END) AS missing
FROM raw_specs WHERE missing <> ''
"""

INCONSISTENT_WEIGHTS = f"""
WITH weights AS (
    SELECT *, try_cast(regexp_extract(total_weight, ' kg [(]([0-9]+([.][0-9]+)?) pounds[)]$', 1)
        AS DOUBLE) AS total_pounds
    FROM {SPECS})
SELECT make, model, year, 'dry_above_total' AS issue, dry_weight_kg, total_weight_kg, total_pounds
FROM weights WHERE dry_weight_kg > total_weight_kg
UNION ALL
SELECT make, model, year, 'pounds_disagree', dry_weight_kg, total_weight_kg, total_pounds
FROM weights WHERE abs(total_weight_kg - total_pounds * 0.45359237) > 0.5
"""

OVERSIZED_TEXTS = f"""
SELECT make, model, year, column_name, CAST(strlen(value) AS INTEGER) AS n_bytes,
    CAST(length(value) AS INTEGER) AS n_chars,
    left(value, list_max(list_filter(range(257), lambda n: strlen(left(value, n)) <= 256)))
        AS fitted_text
FROM {_UNPIVOTED_VALUES} WHERE column_name <> 'year' AND strlen(value) > 256
"""

DUPLICATE_LISTINGS = f"""
SELECT translate(lower(make), ' -', '') AS make_key, translate(lower(model), ' -', '') AS model_key,
    year, count(*) AS n_rows, count(DISTINCT [make, model]) AS n_spellings,
    count(DISTINCT [{DETAIL_COLUMNS_SQL}]) AS n_versions,
    min(total_weight_kg) AS min_kg, max(total_weight_kg) AS max_kg
FROM {_SPECS_WITH_COMPLETE_KEYS} GROUP BY ALL HAVING count(*) > 1
"""

_MOST_FREQUENT_VALUES = ", ".join(
    f"min(value) FILTER (column_name = '{name}' AND place = 1) AS \"{name}\""
    for name in DETAIL_COLUMNS
)
CONSOLIDATED_RECORDS = f"""
WITH cells AS (
    SELECT make, model, year, unnest({list(DETAIL_COLUMNS)}) AS column_name,
        unnest([{DETAIL_COLUMNS_SQL}]) AS value
    FROM {_SPECS_WITH_COMPLETE_KEYS}),
ranked AS (
    SELECT make, model, year, column_name, value, row_number() OVER (
        PARTITION BY make, model, year, column_name ORDER BY count(*) DESC, value) AS place
    FROM cells WHERE value <> '' GROUP BY make, model, year, column_name, value),
sizes AS (SELECT make, model, year, count(*) AS n_rows FROM {_SPECS_WITH_COMPLETE_KEYS} GROUP BY ALL)
SELECT make, model, year, {_MOST_FREQUENT_VALUES}, n_rows,
    CAST(count(*) FILTER (place = 2) AS INTEGER) AS n_conflicts
FROM sizes LEFT JOIN ranked USING (make, model, year) GROUP BY make, model, year, n_rows
"""

# Limits

RULE_RESULTS = f"""
WITH covered AS (
    SELECT rule_id, min_limit, max_limit, present,
        texts[list_position([{RAW_NAME_LITERALS}], column_name)] AS value,
        {parse_quantity_sql("value", "unit")} AS number
    FROM range_rules AS rules
    LEFT JOIN (SELECT type, [{RAW_COLUMNS_SQL}] AS texts, true AS present FROM raw_specs) AS specs
        ON rules.type IS NULL OR rules.type = specs.type)
SELECT rule_id, count(present) AS n_rows,
    count(present) FILTER (coalesce(value, '') = '') AS n_absent,
    count(*) FILTER (value <> '' AND number IS NULL) AS n_malformed,
    count(*) FILTER (number < min_limit) AS n_below,
    count(*) FILTER (number > max_limit) AS n_above,
    n_malformed + n_below + n_above = 0 AS passed
FROM covered GROUP BY rule_id
"""

REJECTIONS_PER_LIMIT_PAIR = f"""
WITH pairs AS (
    SELECT min_limit, CAST(unnest(range(300, 901, 50)) AS INTEGER) AS max_limit
    FROM (SELECT CAST(unnest(range(30, 81, 5)) AS INTEGER) AS min_limit))
SELECT min_limit, max_limit, count(*) FILTER (kg < min_limit) AS n_below,
    count(*) FILTER (kg > max_limit) AS n_above,
    count(*) FILTER (kg BETWEEN min_limit AND max_limit) AS n_within,
    count(DISTINCT make) FILTER (kg NOT BETWEEN min_limit AND max_limit) AS n_makes_blocked
FROM pairs LEFT JOIN (SELECT make, total_weight_kg AS kg FROM {SPECS}) ON kg IS NOT NULL
GROUP BY ALL
"""

OUTLIERS_BY_TYPE = f"""
SELECT *, CASE
        WHEN total_weight_kg < q1_kg - 1.5 * (q3_kg - q1_kg) - 0.001 THEN 'low'
        WHEN total_weight_kg > q3_kg + 1.5 * (q3_kg - q1_kg) + 0.001 THEN 'high' END AS side
FROM (
    SELECT make, model, year, type, total_weight_kg,
        quantile_cont(total_weight_kg, 0.25) OVER (PARTITION BY type) AS q1_kg,
        quantile_cont(total_weight_kg, 0.75) OVER (PARTITION BY type) AS q3_kg
    FROM {SPECS} WHERE type IS NOT NULL AND total_weight_kg BETWEEN 45 AND 600)
WHERE side IS NOT NULL
"""

EVENT_LOAD_OUTCOMES = """
SELECT CAST(ts AS DATE) AS event_day, event_type, count(*) AS n_rows,
    count(*) FILTER (value < 0.1) AS n_below, count(*) FILTER (value > 300) AS n_above,
    CASE WHEN n_below > 0 THEN 'below_min' WHEN n_above > 0 THEN 'above_max' ELSE 'passed' END
        AS outcome
FROM events GROUP BY 1, 2
"""

# Profiles

COLUMN_STATISTICS = f"""
WITH counts AS (SELECT column_name, value, count(*) AS n FROM {_UNPIVOTED_VALUES} GROUP BY ALL)
SELECT column_name,
    CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS n_null,
    CAST(coalesce(sum(n) FILTER (value = ''), 0) AS BIGINT) AS n_empty,
    CAST(coalesce(sum(n) FILTER (value <> ''), 0) AS BIGINT) AS n_filled,
    count(*) FILTER (value <> '') AS n_distinct,
    CAST(coalesce(max(length(value)), 0) AS INTEGER) AS max_chars,
    first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
    coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM (SELECT unnest([{RAW_NAME_LITERALS}]) AS column_name) LEFT JOIN counts USING (column_name)
GROUP BY column_name
"""

OBSERVED_FIELDS = f"""
WITH fields AS (
    SELECT file_id, stored_at, unnest(json_keys(record)) AS field_name,
        unnest(json_type(record, '$.*')) AS sql_type
    FROM {explode_objects_sql("snapshot_files", "content")})
SELECT field_name,
    CASE WHEN sql_type = 'VARCHAR' THEN 'string'
        WHEN sql_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(sql_type) END AS json_type,
    count(*) AS n_records, count(DISTINCT file_id) AS n_files,
    min(stored_at) AS first_seen, max(stored_at) AS last_seen,
    field_name IN ({RAW_NAME_LITERALS}) AS declared
FROM fields GROUP BY 1, 2
"""

# Run history

RUN_LOG = f"""
SELECT run_id, n_rows, n_malformed_weight AS n_malformed, n_below_min AS n_below,
    n_above_max AS n_above, n_missing_required AS n_missing, outcome,
    max(run_id) FILTER (outcome = 'loaded') OVER (ORDER BY run_id) AS serving_run_id,
    coalesce(arg_max(n_rows, run_id) FILTER (outcome = 'loaded') OVER (ORDER BY run_id), 0)
        AS n_target_rows
FROM {RUN_VALIDATION_RESULTS}
"""

CHANGES_BETWEEN_RUNS = f"""
WITH bags AS (
    SELECT run_id, make, model, year, list_sort(list([{DETAIL_COLUMNS_SQL}])) AS bag
    FROM {curate_sql("run_specs")} GROUP BY ALL),
sides AS (
    SELECT runs.*, make, model, year,
        any_value(bag) FILTER (bags.run_id = runs.prev_run_id) AS earlier,
        any_value(bag) FILTER (bags.run_id = runs.run_id) AS later
    FROM {_RUN_ORDER} AS runs JOIN bags ON bags.run_id IN (runs.run_id, runs.prev_run_id)
    WHERE prev_run_id IS NOT NULL GROUP BY ALL)
SELECT run_id, prev_run_id, make, model, year,
    CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    coalesce(len(earlier), 0) AS n_before, coalesce(len(later), 0) AS n_after
FROM sides WHERE earlier IS DISTINCT FROM later
"""

DRIFT_BETWEEN_RUNS = f"""
WITH weights AS (SELECT run_id, total_weight_kg AS kg FROM {curate_sql("run_specs")}),
paired AS (
    SELECT runs.run_id, kg, weights.run_id = runs.run_id AS own
    FROM {_RUN_ORDER} AS runs JOIN weights ON weights.run_id IN (runs.run_id, runs.prev_run_id)
    WHERE kg IS NOT NULL),
gaps AS (
    SELECT run_id, abs(
        count(*) FILTER (own) OVER so_far / nullif(count(*) FILTER (own) OVER pair, 0)
        - count(*) FILTER (NOT own) OVER so_far / nullif(count(*) FILTER (NOT own) OVER pair, 0))
        AS gap
    FROM paired WINDOW pair AS (PARTITION BY run_id), so_far AS (PARTITION BY run_id ORDER BY kg))
SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run_id, count(*) AS n_rows,
    count(*) / lag(count(*)) OVER (ORDER BY run_id) AS row_ratio,
    count(*) FILTER (kg IS NULL) / count(*) AS null_share, median(kg) AS median_kg, ks_distance
FROM weights LEFT JOIN (SELECT run_id, max(gap) AS ks_distance FROM gaps GROUP BY 1) USING (run_id)
GROUP BY run_id, ks_distance
"""

VIOLATION_SPANS = f"""
WITH sightings AS (
    SELECT make, model, year, run_id, broken, max(run_id) OVER () AS latest,
        max(run_id) OVER (PARTITION BY make, model, year) AS last_seen
    FROM {validate_sql("run_specs")})
SELECT make, model, year, rule, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
    count(DISTINCT run_id) AS n_runs,
    CASE WHEN max(run_id) = latest THEN 'open' WHEN max(run_id) < last_seen THEN 'fixed'
        ELSE 'gone' END AS standing
FROM (SELECT *, unnest(broken) AS rule FROM sightings)
GROUP BY make, model, year, rule, latest, last_seen
"""

# Catalogue

WEIGHT_SUMMARY = f"""
SELECT ['make_year', 'make', 'year', 'all'][grouping(make, year) + 1] AS grain, make, year,
    count(*) AS n_rows, count(DISTINCT name) AS n_models, count(kg) AS n_weighed,
    min(kg) AS min_kg, max(kg) AS max_kg, avg(kg) AS mean_kg, median(kg) AS median_kg
FROM (
    SELECT make, year, [make, model] AS name, total_weight_kg AS kg
    FROM {VALIDATED_SPECS} WHERE broken = [])
GROUP BY CUBE (make, year)
"""

WEIGHT_CHANGES = f"""
SELECT *, lag(year) OVER by_year AS prev_year, lag(weight_kg) OVER by_year AS prev_kg,
    weight_kg - prev_kg AS change_kg
FROM (
    SELECT make, model, year, max(total_weight_kg) AS weight_kg
    FROM {_SPECS_WITH_COMPLETE_KEYS} WHERE total_weight_kg IS NOT NULL GROUP BY ALL)
WINDOW by_year AS (PARTITION BY make, model ORDER BY year)
QUALIFY weight_kg <> prev_kg
"""

WEIGHTS_FROM_NEAREST_YEAR = f"""
WITH gaps AS (
    SELECT make, model, year, count(*) AS n_missing
    FROM {_SPECS_WITH_COMPLETE_KEYS} WHERE total_weight_kg IS NULL GROUP BY ALL),
donors AS (
    SELECT make, model, total_weight_kg AS filled_kg, year AS donor_year
    FROM {_SPECS_WITH_COMPLETE_KEYS} WHERE total_weight_kg BETWEEN 45 AND 600)
SELECT * FROM gaps LEFT JOIN donors USING (make, model)
QUALIFY row_number() OVER (PARTITION BY make, model, year
    ORDER BY abs(CAST(donor_year AS BIGINT) - year), donor_year, filled_kg) = 1
"""

TOP_POWER_TO_WEIGHT = f"""
SELECT type, year, CAST(row_number() OVER (
        PARTITION BY type, year ORDER BY hp_per_kg DESC, make, model) AS INTEGER) AS rank_no,
    make, model, hp_per_kg
FROM (
    SELECT type, year, make, model, max({parse_quantity_sql("power", "'HP'")} / total_weight_kg) AS hp_per_kg
    FROM {VALIDATED_SPECS}
    WHERE broken = [] AND total_weight_kg IS NOT NULL AND {parse_quantity_sql("power", "'HP'")} > 0
    GROUP BY ALL)
QUALIFY rank_no <= 10
"""

MODEL_FAMILIES = """
WITH RECURSIVE listings AS (
    SELECT DISTINCT [make, model] AS name,
        CASE WHEN bore_stroke <> '' AND wheelbase <> '' AND total_length <> ''
            THEN [bore_stroke, wheelbase, total_length] END AS platform
    FROM raw_specs WHERE make IS NOT NULL AND model IS NOT NULL),
links AS (
    SELECT DISTINCT own.name, other.name AS relative
    FROM listings AS own JOIN listings AS other USING (platform)),
reached AS (
    SELECT name, name AS relative FROM listings
    UNION
    SELECT reached.name, links.relative FROM reached JOIN links ON reached.relative = links.name)
SELECT name[1] AS make, name[2] AS model, min(relative)[1] AS family_make,
    min(relative)[2] AS family_model, count(*) AS n_models, count(DISTINCT relative[1]) AS n_makes
FROM reached GROUP BY name
"""
