"""Reports that compare past runs. `snapshots_df` holds their raw records, tagged with `run_id`.

Records are always aggregated first, so the windows ordered by run see only one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline_outer,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from weighbridge.functions.text import fingerprint
from weighbridge.operators.gate import tally
from weighbridge.operators.joins import broadcast_join_if_small
from weighbridge.operators.quantiles import with_cumulative_counts, interpolate_quantile
from weighbridge.operators.rules import Limits
from weighbridge.plans.replay import LOADED, validate_runs
from weighbridge.schema import DETAIL_COLUMNS, KEY_COLUMNS
from weighbridge.specs import WEIGHT_LIMITS, curate, spec_rules
from weighbridge.storage import materialize


def build_run_log(runs_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Report each run's violation counts, outcome and which run the target served afterwards."""
    loaded_run = when(col("outcome") == LOADED, struct("run_id", "n_rows"))
    return (
        validate_runs(runs_df, snapshots_df)
        .withColumn("serving", F.max(loaded_run).over(Window.orderBy("run_id")))
        .select(
            "run_id",
            "n_rows",
            col("malformed_weight").alias("n_malformed"),
            col("below_min").alias("n_below"),
            col("above_max").alias("n_above"),
            col("missing_required").alias("n_missing"),
            "outcome",
            col("serving.run_id").alias("serving_run_id"),
            coalesce("serving.n_rows", lit(0)).alias("n_target_rows"),
        )
    )


def _align_with_previous_run(
    counts_df: DataFrame, group_columns: list[str]
) -> DataFrame:
    """Sum `n` for each run and its previous run, as `n_after` and `n_before` respectively.

    Returns one row per run_id, prev_run_id and group, excluding the first run. Each input row
    contributes to up to two comparisons, which avoids a self-join and lets null keys match.
    """
    run_pairs_df = (
        counts_df.select("run_id")
        .distinct()
        .withColumn("prev_run_id", lag("run_id").over(Window.orderBy("run_id")))
        .dropna()
    )
    comparisons_df = run_pairs_df.select(
        struct("run_id", "prev_run_id").alias("pair"),
        explode(array("run_id", "prev_run_id")).alias("run_id"),
    )
    is_current_run = col("run_id") == col("pair.run_id")
    n = col("n")
    return (
        broadcast_join_if_small(counts_df, comparisons_df, ["run_id"])
        .groupBy("pair", *group_columns)
        .agg(
            F.sum(when(is_current_run, 0).otherwise(n)).alias("n_before"),
            F.sum(when(is_current_run, n).otherwise(0)).alias("n_after"),
        )
        .select("pair.*", *group_columns, "n_before", "n_after")
    )


def diff_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return each make, model and year that was added, removed or changed since the previous run.

    A key's records are compared as a multiset, so any differing value or duplicate count is a change.
    """
    records_df = curate(snapshots_df).select(
        "run_id",
        *KEY_COLUMNS,
        fingerprint(DETAIL_COLUMNS).alias("details"),
        lit(1).alias("n"),
    )
    n_before = col("n_before")
    n_after = col("n_after")
    change_kind = (
        when(n_before == 0, "added").when(n_after == 0, "removed").otherwise("changed")
    )
    group_columns = ["run_id", "prev_run_id", *KEY_COLUMNS]
    return (
        _align_with_previous_run(records_df, [*KEY_COLUMNS, "details"])
        .groupBy(*group_columns)
        .agg(
            bool_or(n_before != n_after).alias("differs"),
            F.sum(n_before).alias("n_before"),
            F.sum(n_after).alias("n_after"),
        )
        .filter("differs")
        .select(*group_columns, change_kind.alias("change_kind"), n_before, n_after)
    )


def compute_drift(snapshots_df: DataFrame) -> DataFrame:
    """Measure per-run drift that range rules miss: row count, null rate and weight distribution.

    The median and the Kolmogorov-Smirnov distance to the previous run are both exact.
    """
    histogram_df = materialize(
        curate(snapshots_df)
        .groupBy("run_id", col("total_weight_kg").alias("kg"))
        .agg(count("*").alias("n"))
    )
    has_weight = col("kg").isNotNull()
    volumes_df = histogram_df.groupBy("run_id").agg(
        F.sum("n").alias("n_rows"),
        (F.sum(when(has_weight, 0).otherwise(col("n"))) / F.sum("n")).alias(
            "null_share"
        ),
    )
    medians_df = (
        with_cumulative_counts(histogram_df.filter(has_weight), ["run_id"], "kg", ["n"])
        .groupBy("run_id")
        .agg(interpolate_quantile("kg", "n", 0.5).alias("median_kg"))
    )
    count_columns = ["n_before", "n_after"]
    cdf_before, cdf_after = (
        try_divide(f"{name}_up_to", f"{name}_total") for name in count_columns
    )
    ks_distances_df = (
        with_cumulative_counts(
            _align_with_previous_run(histogram_df, ["kg"]).filter(has_weight),
            ["run_id"],
            "kg",
            count_columns,
        )
        .groupBy("run_id")
        .agg(F.max(F.abs(cdf_after - cdf_before)).alias("ks_distance"))
    )
    run_window = Window.orderBy("run_id")
    return (
        volumes_df.join(medians_df, "run_id", "left")
        .join(ks_distances_df, "run_id", "left")
        .select(
            "run_id",
            lag("run_id").over(run_window).alias("prev_run_id"),
            "n_rows",
            (col("n_rows") / lag("n_rows").over(run_window)).alias("row_ratio"),
            "null_share",
            "median_kg",
            "ks_distance",
        )
    )


def compute_violation_spans(
    snapshots_df: DataFrame, limits: Limits = WEIGHT_LIMITS
) -> DataFrame:
    """Return the run range and current status of each rule violation per make, model and year.

    `standing` is `open` if the latest run still violates the rule, `fixed` if the key passed it in
    a later run, and `gone` if the source dropped the key.
    """
    rules = spec_rules(limits)
    run_id = col("run_id")
    spans = []
    for rule in rules:
        violating_run_id = when(col(rule.name) > 0, run_id)
        spans.append(
            struct(
                lit(rule.name).alias("rule"),
                F.min(violating_run_id).alias("first_run_id"),
                F.max(violating_run_id).alias("last_run_id"),
                count(violating_run_id).alias("n_runs"),
            )
        )
    status = (
        when(col("last_run_id") == snapshots_df.select(F.max(run_id)).scalar(), "open")
        .when(col("last_seen") > col("last_run_id"), "fixed")
        .otherwise("gone")
    )
    return (
        tally(curate(snapshots_df), rules, by=[*KEY_COLUMNS, "run_id"])
        .groupBy(*KEY_COLUMNS)
        .agg(F.max(run_id).alias("last_seen"), array(*spans).alias("spans"))
        .select(*KEY_COLUMNS, "last_seen", inline_outer("spans"))
        .filter(col("n_runs") > 0)
        .withColumn("standing", status)
        .drop("last_seen")
    )
