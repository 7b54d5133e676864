"""Build slowly changing dimension (SCD Type 2) histories from timestamped observations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    unix_seconds,
    when,
)

from weighbridge.operators.joins import shuffle_join


def detect_versions(
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    slice_duration: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return the observations that start a version: the first per key and every state change.

    Keys, timestamps and states must be non-null, and timestamps must be unique per key. Adds
    `version_no` (starting at 1), `valid_to` (null for the current version) and `n_observations`.

    To avoid skew, no window spans all rows of a key. Rows are sorted within short time slices, and
    only one summary row per slice is sorted per key, so even a hot key is distributed across the
    cluster.
    """
    slice_keys = [*keys, "slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(time_col)
    flagged = observations.withColumn(
        "slice", floor(unix_seconds(time_col) / slice_duration.total_seconds())
    ).withColumns(
        {
            "place": row_number().over(slice_window) - 1,
            "changed": col(state_col) != lag(state_col).over(slice_window),
        }
    )
    is_slice_start = col("place") == 0
    candidates = flagged.filter(is_slice_start | col("changed"))
    with_boundaries = shuffle_join(
        candidates,
        _get_slice_boundaries(flagged, keys, time_col, state_col),
        slice_keys,
    )
    version_starts = with_boundaries.filter(~is_slice_start | col("opens_at_start"))
    position = col("rows_before") + col("place")
    return version_starts.select(
        *observations.columns,
        (col("versions_before") + row_number().over(slice_window))
        .cast("int")
        .alias("version_no"),
        coalesce(lead(time_col).over(slice_window), "next_time").alias("valid_to"),
        (coalesce(lead(position).over(slice_window), "next_position") - position).alias(
            "n_observations"
        ),
    )


def _get_slice_boundaries(
    flagged: DataFrame, keys: Sequence[str], time_col: str, state_col: str
) -> DataFrame:
    """Compute the cross-slice context for each time slice.

    Returns whether its first row starts a version, the row and version counts of earlier slices,
    and the time and position of the first version that starts after it.
    """
    changed = col("changed")
    slices = flagged.groupBy(*keys, "slice").agg(
        count("*").alias("n_rows"),
        count_if(changed).alias("n_changes"),
        min_by(state_col, time_col).alias("first_state"),
        max_by(state_col, time_col).alias("last_state"),
        F.min(time_col).alias("first_time"),
        F.min(when(changed, col(time_col))).alias("change_time"),
        F.min(when(changed, col("place"))).alias("change_place"),
    )
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("slice")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = key_window.orderBy(desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    with_context = slices.withColumns(
        {
            "opens_at_start": ~col("first_state").eqNullSafe(
                lag("last_state").over(ordered_window)
            ),
            "rows_before": coalesce(F.sum("n_rows").over(preceding_window), lit(0)),
            "key_rows": F.sum("n_rows").over(key_window),
        }
    )
    starts_version = col("opens_at_start")
    n_new_versions = col("n_changes") + starts_version.cast("long")
    first_version_time = when(starts_version, col("first_time")).otherwise(
        col("change_time")
    )
    first_version_position = col("rows_before") + when(starts_version, 0).otherwise(
        col("change_place")
    )
    return with_context.select(
        *keys,
        "slice",
        "opens_at_start",
        "rows_before",
        coalesce(F.sum(n_new_versions).over(preceding_window), lit(0)).alias(
            "versions_before"
        ),
        F.min(first_version_time).over(following_window).alias("next_time"),
        coalesce(
            F.min(first_version_position).over(following_window), "key_rows"
        ).alias("next_position"),
    )
