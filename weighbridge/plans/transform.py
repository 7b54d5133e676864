"""Transform task: parse stored JSON into curated or conformed rows and report malformed input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from weighbridge.functions.json_text import decode_array
from weighbridge.schema import RAW_COLUMNS
from weighbridge.sources.records import (
    find_malformed_lines,
    document_contents,
    parse_line_records,
)
from weighbridge.sources.stage import Stage
from weighbridge.specs import curate
from weighbridge.storage import Folder, materialize, temporary_steps


def transform_documents(
    documents: DataFrame, stage: Stage, report_dir: Folder
) -> DataFrame:
    """Curate records from JSON array documents into `stage`, without applying quality rules.

    A document that is not a single valid array yields no rows, even if it is partly parseable.
    Write a report of these corrupt documents to `report_dir` and return it.
    """
    with temporary_steps():
        elements = decode_array(col("content"), RAW_COLUMNS)
        records_df, corrupt_df = parse_documents(documents, elements, report_dir)
        stage.write(curate(records_df.select("record.*")))
    return corrupt_df


def parse_documents(
    documents: DataFrame, elements: Column, report_dir: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return the `document_contents` of valid documents and a persisted report of corrupt ones."""
    contents_df = materialize(document_contents(documents, elements))
    is_corrupt = col("n_bytes").isNotNull()
    corrupt_df = contents_df.filter(is_corrupt).drop("record_no", "record")
    report = Stage(report_dir, corrupt_df.schema)
    report.write(corrupt_df)
    return contents_df.filter(~is_corrupt).drop("n_bytes"), report.read()


def conform_lines(lines_df: DataFrame, quarantine: Stage) -> DataFrame:
    """Parse the JSON Lines in `payload` into raw records and quarantine malformed lines as is."""
    quarantine.write(find_malformed_lines(lines_df))
    return parse_line_records(lines_df)
