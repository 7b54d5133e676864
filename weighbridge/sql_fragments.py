"""Pieces of DuckDB SQL that the `expected_sql` modules share.

Those modules state each query's result a second time, in plain SQL on another engine, and the
tests compare the two. No job uses them, and they take nothing from the jobs but column names.
"""

from __future__ import annotations

from weighbridge.schema import CURATED_COLUMNS, DETAIL_COLUMNS, RAW_COLUMNS

RAW_COLUMNS_SQL = ", ".join(f'"{name}"' for name in RAW_COLUMNS)
RAW_NAME_LITERALS = ", ".join(f"'{name}'" for name in RAW_COLUMNS)
DETAIL_COLUMNS_SQL = ", ".join(f'"{name}"' for name in DETAIL_COLUMNS)
CURATED_COLUMNS_SQL = ", ".join(f'"{name}"' for name in CURATED_COLUMNS)
RAW_FROM_RECORD = ", ".join(
    f"record ->> '{name}' AS \"{name}\"" for name in RAW_COLUMNS
)

RULE_NAMES = ("malformed_weight", "below_min", "above_max", "missing_required")
RULE_COUNTS = ", ".join(f"count(*) FILTER ({rule}) AS n_{rule}" for rule in RULE_NAMES)
FIRST_FAILED_RULE = (
    f"CASE {' '.join(f'WHEN n_{rule} > 0 THEN {rule!r}' for rule in RULE_NAMES)} END"
)


def parse_integer_sql(text: str) -> str:
    return f"try_cast(regexp_extract({text}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER)"


def parse_quantity_sql(text: str, unit: str) -> str:
    """`unit` is an SQL expression, so a literal one comes with its quotes."""
    head = f"split_part({text}, ' ' || {unit}, 1)"
    return f"""CASE
        WHEN regexp_full_match({head}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast({head} AS DOUBLE))
        THEN try_cast({head} AS DOUBLE) END"""


def curate_sql(raw: str) -> str:
    return f"""(
        SELECT * REPLACE ({parse_integer_sql("year")} AS year),
            {parse_quantity_sql("dry_weight", "'kg'")} AS dry_weight_kg,
            {parse_quantity_sql("total_weight", "'kg'")} AS total_weight_kg
        FROM {raw})"""


def repair_weight_sql(text: str) -> str:
    """The kilograms that a sloppy weight text means, if any."""
    tidy = f"translate(split_part({text}, '(', 1), chr(160) || 'KGLBSPOUND', ' kglbspound')"
    number, unit = (
        f"regexp_extract({tidy}, '^ *([0-9]+(?:[.,][0-9]+)?) *(kg|lb|lbs|pounds) *$', {part})"
        for part in (1, 2)
    )
    return f"""CASE WHEN NOT regexp_matches({number}, ',[0-9][0-9][0-9]$')
        THEN try_cast(replace({number}, ',', '.') AS DOUBLE)
            * if({unit} = 'kg', 1, 0.45359237) END"""


def validate_sql(raw: str, minimum: str = "45", maximum: str = "600") -> str:
    return flag_violations_sql(curate_sql(raw), minimum, maximum)


def flag_violations_sql(rows: str, minimum: str = "45", maximum: str = "600") -> str:
    """Curated rows with a flag for each rule, and the list of the names of the `broken` ones."""
    names = ", ".join(f"CASE WHEN {rule} THEN '{rule}' END" for rule in RULE_NAMES)
    return f"""(
        SELECT *, list_filter([{names}], lambda name: name IS NOT NULL) AS broken
        FROM (
            SELECT *,
                (coalesce(dry_weight, '') <> '' AND dry_weight_kg IS NULL)
                    OR (coalesce(total_weight, '') <> '' AND total_weight_kg IS NULL)
                    AS malformed_weight,
                coalesce(total_weight_kg < {minimum}, false) AS below_min,
                coalesce(total_weight_kg > {maximum}, false) AS above_max,
                make IS NULL OR model IS NULL OR year IS NULL OR type IS NULL AS missing_required
            FROM {rows}))"""


def is_json_sql(text: str, json_type: str) -> str:
    found = f"CASE WHEN json_valid({text}) THEN json_type({text}) END"
    return f"coalesce({found} = '{json_type}', false)"


def explode_objects_sql(documents: str, text: str) -> str:
    """The documents' columns with `record` and `record_no`, for each object in a valid array."""
    return f"""(
        SELECT * FROM (
            SELECT * EXCLUDE (elements, {text}), unnest(elements) AS record,
                CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS record_no
            FROM (
                SELECT *, CASE WHEN {is_json_sql(text, "ARRAY")} THEN json_extract({text}, '$[*]') END
                    AS elements
                FROM {documents}))
        WHERE json_type(record) = 'OBJECT')"""


SPECS = curate_sql("raw_specs")
VALIDATED_SPECS = validate_sql("raw_specs")
VALIDATED_DELIVERIES = validate_sql("(SELECT DISTINCT * FROM spec_feed)")
VALIDATED_RUN_SPECS = validate_sql(
    "run_specs JOIN refresh_runs USING (run_id)", "min_weight_limit", "max_weight_limit"
)

LATEST_VALID_DELIVERIES = f"""(
    SELECT * FROM {VALIDATED_DELIVERIES} WHERE broken = []
    QUALIFY row_number() OVER (
        PARTITION BY make, model, year ORDER BY fetched_at DESC, delivery_id DESC) = 1)"""

RUN_VALIDATION_RESULTS = f"""(
    SELECT *, CASE
            WHEN min_weight_limit > max_weight_limit THEN 'bad_limits'
            WHEN n_rows = 0 THEN 'empty'
            ELSE coalesce({FIRST_FAILED_RULE}, 'loaded') END AS outcome
    FROM (
        SELECT runs.*, count(specs.run_id) AS n_rows, {RULE_COUNTS}
        FROM refresh_runs AS runs
        LEFT JOIN {VALIDATED_RUN_SPECS} AS specs ON runs.run_id = specs.run_id
        GROUP BY ALL))"""

GRID = """(
    SELECT make, CAST(unnest(range(2015, 2023)) AS INTEGER) AS year
    FROM (SELECT DISTINCT make FROM manufacturers))"""

RESPONSES = f"""(
    SELECT *, coalesce(status = 200, false) AND {is_json_sql("body", "ARRAY")} AS good,
        row_number() OVER (PARTITION BY make, year ORDER BY response_id) AS try_no
    FROM api_responses)"""

SUCCESSFUL_RESPONSES = f"(SELECT * FROM {RESPONSES} WHERE good)"
