"""Test quality gate results and the alerts logged on failure."""

import pytest

from tests.support import collect_multiset, collect_dicts, create_df, make_spec
from weighbridge.operators.rules import Limits
from weighbridge.plans.check import GateError, Run, build_spec_gate
from weighbridge.sinks.alert_log import AlertLog
from weighbridge.specs import curate

RUN = Run(7, "nightly", "first")


def curate_with_weights(spark, *weights):
    return curate(
        create_df(spark, [make_spec(total_weight=weight) for weight in weights])
    )


@pytest.mark.parametrize("weights", [["45 kg", "193 kg", "600 kg"], [None, ""], []])
def test_gate_accepts_boundary_weights_missing_weights_and_empty_input(
    spark, folder, weights
):
    result = build_spec_gate(AlertLog(folder)).check(
        curate_with_weights(spark, *weights), RUN
    )
    assert (result.n_rows, result.rule) == (len(weights), None)
    assert folder.names() == []


@pytest.mark.parametrize(
    ("weights", "rule", "finding", "extremes"),
    [
        (
            ["193 kg", "600.1 kg"],
            "above_max",
            "weight > 600 kg",
            "from 600.1 to 600.1.",
        ),
        (
            ["700 kg", "44.9 kg", "10 kg"],
            "below_min",
            "weight < 45 kg",
            "from 10.0 to 44.9.",
        ),
        (
            ["10 kg", "12kg"],
            "malformed_weight",
            "malformed_weight",
            "to total_weight=12kg.",
        ),
    ],
)
def test_gate_fails_on_first_violated_rule(
    spark, folder, weights, rule, finding, extremes
):
    log = AlertLog(folder)
    with pytest.raises(GateError, match=rule):
        build_spec_gate(log).check(curate_with_weights(spark, *weights), RUN)
    (alert,) = collect_dicts(log.alerts())
    assert (alert["run_id"], alert["rule"]) == (7, rule) and extremes in alert["body"]
    assert alert["subject"].startswith("DAG nightly - Run first - ")
    assert alert["subject"].endswith(f"motorcycles with {finding}")


def test_rerun_logs_single_alert_with_all_invalid_values(spark, folder):
    log = AlertLog(folder)
    df = curate_with_weights(spark, *["90 kg"] * 30, "80 kg", "150 kg")
    for _ in range(2):
        with pytest.raises(GateError, match="31 of 32 rows break below_min"):
            build_spec_gate(log, Limits(100, 200)).check(df, RUN)
    (alert,) = collect_dicts(log.alerts())
    assert (alert["lowest"], alert["highest"]) == (80, 90)
    assert alert["body"].startswith("31 rows\n")
    assert collect_multiset(log.offences(), "measure") == {90: 30, 80: 1}


def test_alert_summarises_many_values_and_references_violations_table(spark, folder):
    log = AlertLog(folder)
    with pytest.raises(GateError):
        weights = (f"{kg} kg" for kg in [*range(601, 631), 610, 1900])
        build_spec_gate(log).check(curate_with_weights(spark, *weights), RUN)
    assert log.alerts().first().body.splitlines() == [
        "32 rows",
        "Distinct values: 31, from 601.0 to 1900.0. The commonest is 610.0 (2 of the rows).",
        "The offences table lists them all under run_id 7.",
    ]


@pytest.mark.parametrize("limits", [(600, 45), (float("nan"), 600)])
def test_limits_reject_invalid_range(limits):
    with pytest.raises(ValueError, match="minimum"):
        Limits(*limits)
