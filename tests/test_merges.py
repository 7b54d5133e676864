"""Test incremental loads and their handling of rejected records."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import LongType

from tests.support import assert_matches_sql, collect_multiset, create_df, make_spec
from weighbridge.plans import queries
from weighbridge.plans.expected_sql import FACTS_WITHOUT_IDS
from weighbridge.plans.load import (
    QUARANTINE_SCHEMA,
    bucketed_spec_table,
    load_with_quarantine,
    spec_table,
)
from weighbridge.plans.merge import (
    FEED_QUARANTINE_SCHEMA,
    merge_feed,
    build_version_history,
)
from weighbridge.plans.release import release_quarantine
from weighbridge.plans.replay import BLOCKED_CELL_SCHEMA, refresh_cells, replay_runs
from weighbridge.plans.star import DIMENSIONS, StarSchema
from weighbridge.schema import KEY_COLUMNS
from weighbridge.sinks.alert_log import AlertLog
from weighbridge.sinks.bucketed import BucketedTable
from weighbridge.sources.stage import Stage
from weighbridge.sources.tables import TABLE_SCHEMAS
from weighbridge.specs import curate
from weighbridge.storage import generate_unique_name


def make_delivery(day, **overrides):
    return make_spec(
        delivery_id=day, fetched_at=datetime(2023, 6, day, tzinfo=UTC), **overrides
    )


def run_settings(run_id):
    return {"run_id": run_id, "min_weight_limit": 45, "max_weight_limit": 600}


@contextmanager
def stopped_halfway(owner, method, after_calls=0):
    """Allow `after_calls` writes, interrupt the next after one row, and expect the job to fail."""
    original_write = getattr(owner, method)
    remaining_calls = iter(range(after_calls, -1, -1))

    def write_or_fail(self, df, *args):
        if next(remaining_calls):
            return original_write(self, df, *args)
        original_write(self, df.limit(1), *args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, method, write_or_fail)
        yield


def test_quarantine_preserves_raw_values_and_all_violated_rules(spark, folder):
    target = spec_table(generate_unique_name("motorcycles"), folder / "target")
    quarantine = Stage(folder / "quarantine", QUARANTINE_SCHEMA)
    raw_df = create_df(spark, [make_spec(), make_spec(year="n/a", total_weight="9 kg")])
    for _ in range(2):
        load_with_quarantine(raw_df, target, quarantine)
    assert target.read().count() == 1
    assert collect_multiset(
        quarantine.read(), "year_text", "total_weight", "broken_rules"
    ) == {("n/a", "9 kg", "below_min,missing_required"): 1}


def test_merge_is_idempotent_and_upserts_latest_valid_record(spark, folder):
    target = spec_table(generate_unique_name("motorcycles"), folder / "target")
    target.ensure()
    target.replace(
        curate(
            create_df(
                spark,
                [
                    make_spec(),
                    make_spec(),
                    make_spec(model="Kept"),
                    make_spec(model="Kept"),
                ],
            )
        )
    )
    quarantine = Stage(folder / "quarantine", FEED_QUARANTINE_SCHEMA)
    deliveries = [
        make_delivery(1, total_weight="170 kg"),
        make_delivery(2, total_weight="17 kg"),
    ] * 2
    feed_df = create_df(
        spark, [*deliveries, make_delivery(3, model="New")], TABLE_SCHEMAS["spec_feed"]
    )

    for _ in range(2):
        merge_feed(feed_df, target, quarantine)
        merged = collect_multiset(target.read(), "model", "total_weight_kg")
        assert merged == {("Dart", 170): 1, ("Kept", 180): 2, ("New", 180): 1}
    assert collect_multiset(quarantine.read(), "delivery_id", "broken_rules") == {
        (2, "below_min"): 1
    }


def test_history_keeps_full_records_and_adds_version_when_value_reverts(spark):
    cooling_by_day = {1: "Air", 2: "Air", 3: None, 4: "", 5: "Air"}
    deliveries = [
        make_delivery(day, cooling=cooling)
        for day, cooling in reversed(cooling_by_day.items())
    ]
    history_df = build_version_history(
        create_df(spark, deliveries * 2, TABLE_SCHEMAS["spec_feed"])
    )
    assert collect_multiset(
        history_df, "version_no", "cooling", "n_fetches"
    ) == dict.fromkeys([(1, "Air", 2), (2, None, 1), (3, "", 1), (4, "Air", 1)], 1)


def test_replay_alerts_on_blocked_run_but_not_empty_run(spark, folder):
    target = spec_table(
        generate_unique_name("motorcycles"), folder / "target", run_id=LongType()
    )
    alert_log = AlertLog(folder / "alerts")
    runs_df = create_df(
        spark, map(run_settings, [1, 2, 3]), TABLE_SCHEMAS["refresh_runs"]
    )
    records = [
        make_spec(run_id=1),
        make_spec(run_id=2),
        make_spec(run_id=2, model=None),
    ]
    replay_runs(
        runs_df,
        create_df(spark, records, TABLE_SCHEMAS["run_specs"]),
        target,
        alert_log,
    )
    assert collect_multiset(target.read(), "run_id") == {1: 1}
    assert collect_multiset(alert_log.alerts(), "run_id", "rule") == {
        (2, "missing_required"): 1
    }


def test_later_run_overwrites_only_cells_that_pass_validation(spark, folder):
    target = spec_table(
        generate_unique_name("motorcycles"), folder / "target", run_id=LongType()
    )
    blocked = Stage(folder / "blocked", BLOCKED_CELL_SCHEMA)
    snapshots = {
        1: [
            make_spec(year="2018"),
            make_spec(year="2019"),
            make_spec(year="2020"),
            make_spec(year="2020"),
        ],
        2: [
            make_spec(year="2019"),
            make_spec(year="2019", type=None),
            make_spec(year="2020"),
            make_spec(year=""),
        ],
    }
    for run_id, records in snapshots.items():
        run = run_settings(run_id)
        refresh_cells(
            create_df(spark, [run], TABLE_SCHEMAS["refresh_runs"]),
            create_df(
                spark, [run | record for record in records], TABLE_SCHEMAS["run_specs"]
            ),
            target,
            blocked,
        )
    assert collect_multiset(target.read(), "year", "run_id") == {
        (2018, 1): 1,
        (2019, 1): 1,
        (2020, 2): 1,
    }
    assert collect_multiset(blocked.read()) == {
        (2, "Acme", 2019, "missing_required", 1): 1
    }


def test_single_key_merge_is_atomic_and_rewrites_one_bucket(spark, folder):
    target = bucketed_spec_table(folder / "target", KEY_COLUMNS)
    target.replace(
        curate(create_df(spark, [make_spec(model=f"M{n}") for n in range(200)]))
    )
    rows_before = collect_multiset(target.read())
    files_before = set(target.read().inputFiles())
    feed_df = create_df(
        spark,
        [make_delivery(1, model="M7", total_weight="99 kg")],
        TABLE_SCHEMAS["spec_feed"],
    )
    quarantine = Stage(folder / "quarantine", FEED_QUARANTINE_SCHEMA)

    with stopped_halfway(BucketedTable, "_write_files"):
        merge_feed(feed_df, target, quarantine)
    assert collect_multiset(target.read()) == rows_before

    merge_feed(feed_df, target, quarantine)
    assert collect_multiset(target.read(), "total_weight_kg") == {180: 199, 99: 1}
    (replaced_file,) = files_before - set(target.read().inputFiles())
    (superseded,) = target.superseded()
    assert len(files_before) == 8 and superseded.path in replaced_file


@pytest.mark.parametrize(
    "stop",
    [
        (Stage, "_write_rows", 0),
        (BucketedTable, "_write_files"),
        (Stage, "_write_rows", 1),
    ],
)
def test_interrupted_quarantine_release_completes_on_retry(spark, folder, stop):
    target = bucketed_spec_table(folder / "target", KEY_COLUMNS)
    quarantine = Stage(folder / "quarantine", QUARANTINE_SCHEMA)
    weights = ["180 kg", "120,5 kg", "120,5 kg", "9KG", "heavy"]
    raw_df = create_df(spark, [make_spec(total_weight=weight) for weight in weights])
    load_with_quarantine(raw_df, target, quarantine)
    with stopped_halfway(*stop):
        release_quarantine(quarantine, target)
    for _ in range(2):
        release_quarantine(quarantine, target)
        assert collect_multiset(target.read(), "total_weight_kg") == {180: 1, 120.5: 2}
        assert collect_multiset(
            quarantine.read(), "total_weight", "total_weight_kg", "broken_rules"
        ) == {
            ("9KG", 9, "below_min"): 1,
            ("heavy", None, "malformed_weight"): 1,
        }


def test_star_schema_preserves_facts_and_assigns_one_id_per_dimension_member(
    spark, any_data_dir
):
    facts_df = queries.star_schema_load(spark, any_data_dir)
    assert_matches_sql(facts_df.drop(*DIMENSIONS), FACTS_WITHOUT_IDS, any_data_dir)
    for id_column, columns in DIMENSIONS.items():
        members = collect_multiset(facts_df, id_column, *columns)
        assert (
            len({row[0] for row in members})
            == len({row[1:] for row in members})
            == len(members)
        )


def test_surrogate_keys_are_stable_across_interrupted_and_repeated_loads(spark, folder):
    star = StarSchema.under(folder)
    star.load(
        curate(create_df(spark, [make_spec(), make_spec(), make_spec(cooling="")])),
        load_no=1,
    )
    first_load_rows = collect_multiset(star.read())
    second_load_df = curate(
        create_df(spark, [make_spec(), make_spec(model="A", cooling="Air")])
    )
    with stopped_halfway(BucketedTable, "_write_files", after_calls=2):
        star.load(second_load_df, load_no=2)
    assert collect_multiset(star.read()) == first_load_rows

    for _ in range(2):
        star.load(second_load_df, load_no=2)
    assert collect_multiset(star.read().filter("load_no = 1")) == first_load_rows
    assert collect_multiset(star.read(), "load_no") == Counter({1: 3, 2: 2})
    assert [dimension.table.read().count() for dimension in star.dimensions] == [2, 3]
