"""Helpers for building small test tables and comparing results with each other and with DuckDB."""

import json
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from weighbridge.schema import RAW_SCHEMA
from weighbridge.sources.tables import TABLE_SCHEMAS

RESPONSE_SCHEMA = TABLE_SCHEMAS["api_responses"]


def make_spec(**overrides):
    """Build a raw record from defaults that pass every validation rule, with optional overrides."""
    defaults = {"make": "Acme", "model": "Dart", "year": "2020", "type": "Sport"}
    return defaults | {"total_weight": "180 kg"} | overrides


def make_response(response_id, records, **overrides):
    """Build a successful API response for the `make_spec` make and year, with optional overrides."""
    request_fields = {"response_id": response_id, "make": "Acme", "year": 2020}
    return request_fields | {"status": 200, "body": json.dumps(records)} | overrides


def create_arrow_table(rows, schema=RAW_SCHEMA):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema=RAW_SCHEMA):
    """Create a DataFrame from dicts, filling missing keys with null."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema=RAW_SCHEMA):
    pq.write_table(create_arrow_table(rows, schema), path)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_multiset(df, *columns):
    """Collect rows into a Counter of tuples, or of values if exactly one column is specified."""
    tuples = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return Counter(values[0] if len(columns) == 1 else values for values in tuples)


def apply_column_function(spark, function, texts):
    """Apply a column function to each string and return a dict of results keyed by input."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    results = collect_dicts(df.withColumn("result", function(col("text"))))
    return {row["text"]: row["result"] for row in results}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_rows_by_stage(spark):
    """Return shuffle write record counts for the application's latest stages, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(150)
    )
    stage_iter = (stages.apply(index) for index in range(stages.size()))
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in stage_iter}


def count_shuffled_rows(spark, action):
    last_stage_id = max(get_shuffle_rows_by_stage(spark), default=-1)
    action()
    return sum(
        n_rows
        for stage_id, n_rows in get_shuffle_rows_by_stage(spark).items()
        if stage_id > last_stage_id
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sorted_rows(table):
    def sort_key(row):
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(left, right):
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else left == right
    )


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, order, types and rows match the DuckDB result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        )
