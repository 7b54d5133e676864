"""Test that sketches and samples stay within their documented bounds of the exact results."""

import bisect
import random
from collections import Counter, defaultdict

import pytest

from tests.support import (
    collect_multiset,
    collect_dicts,
    create_df,
    make_spec,
    write_parquet,
)
from weighbridge.reports import profile, queries
from weighbridge.reports.defects import sample_invalid_records
from weighbridge.sources.tables import read_table


@pytest.fixture(scope="module")
def records():
    """Generate records whose cardinality exceeds sketch capacity; a third are duplicates of one row."""
    rng = random.Random(0)
    random_records = [
        make_spec(
            make=f"Make {int(rng.paretovariate(0.7))}",
            model=f"Model {rng.randrange(20_000)}",
            year=rng.choice(["2019", "2020", "2021"]),
            type=rng.choice(["Sport", "Sport", "", None]),
            total_weight=f"{rng.lognormvariate(5, 1):.3f} kg",
        )
        for _ in range(24_000)
    ]
    edge_cases = [
        {},
        make_spec(model=None, total_weight=None),
        make_spec(year="1999", total_weight="-3 kg"),
    ]
    return [*random_records, *[make_spec()] * 12_000, *edge_cases]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, records):
    path = tmp_path_factory.mktemp("estimates")
    write_parquet(path / "raw_specs.parquet", records)
    return str(path)


def test_quantile_estimates_are_within_rank_error_bounds(spark, data_dir, records):
    weights_by_type = defaultdict(list)
    for record in records:
        if record.get("total_weight"):
            bisect.insort(
                weights_by_type[record["type"]],
                float(record["total_weight"].split()[0]),
            )

    estimates = collect_dicts(queries.approx_weight_quantiles(spark, data_dir))

    assert Counter(row["type"] for row in estimates) == dict.fromkeys(
        weights_by_type, 7
    )
    for row in estimates:
        values = weights_by_type[row["type"]]
        quantile = row["permille"] / 1000
        estimate = row["estimate_kg"]
        assert (row["column_name"], row["n_values"]) == ("total_weight_kg", len(values))
        assert estimate in values
        assert (
            bisect.bisect_left(values, estimate)
            <= (quantile + 0.0005) * len(values) + 1
        )
        assert (
            bisect.bisect_right(values, estimate)
            >= (quantile - 0.0005) * len(values) - 1
        )


def test_distinct_model_counts_are_within_tolerance_and_ignore_order_and_duplicates(
    spark, data_dir, records
):
    model_keys = [
        (int(row["year"]), row["make"], row["model"])
        for row in records
        if row.get("model")
    ]

    estimates_df = queries.approx_distinct_models(spark, data_dir)

    assert dict(collect_multiset(estimates_df, "year", "n_rows").keys()) == Counter(
        row[0] for row in model_keys
    )
    counts = collect_multiset(estimates_df.drop("n_rows"))
    for year, yearly_count, cumulative_count in counts:
        assert yearly_count == pytest.approx(
            len({row for row in model_keys if row[0] == year}), rel=0.05
        )
        models_to_date = {row[1:] for row in model_keys if row[0] <= year}
        assert cumulative_count == pytest.approx(len(models_to_date), rel=0.05)
    raw_df = read_table(spark, data_dir, "raw_specs")
    duplicated_df = raw_df.union(raw_df).repartition(5)
    assert (
        collect_multiset(profile.estimate_distinct_models(duplicated_df).drop("n_rows"))
        == counts
    )


def test_finds_all_frequent_values_with_counts_within_tolerance(
    spark, data_dir, records, monkeypatch
):
    monkeypatch.setattr(profile, "_SKETCHES_PER_MERGE", 3)
    counts = Counter(
        item for record in records for item in record.items() if item[1] is not None
    )
    totals = Counter(column for column, _ in counts.elements())

    rows = collect_multiset(queries.approx_frequent_values(spark, data_dir))

    frequent_items = Counter(row[:2] for row in rows.elements())
    assert set(frequent_items.values()) == {1}
    assert frequent_items.keys() >= {
        item for item, n in counts.items() if n >= 0.01 * totals[item[0]]
    }
    for column, value, n_values, estimate in rows:
        assert n_values == totals[column] and counts[column, value] >= 0.005 * n_values
        assert abs(estimate - counts[column, value]) <= 0.005 * n_values


def test_samples_distinct_invalid_records_regardless_of_input_order(spark, tmp_path):
    underweight_records = [
        make_spec(model=f"Light {n}", total_weight="9 kg") for n in range(50)
    ]
    multi_violation = make_spec(model="Both", year="n/a", total_weight="900 kg")
    records = [
        *underweight_records,
        *underweight_records[:1] * 40,
        multi_violation,
        multi_violation | {"year": ""},
        make_spec(),
        {},
    ]
    write_parquet(tmp_path / "raw_specs.parquet", records)

    sample_df = queries.review_sample(spark, str(tmp_path))

    strata = {
        ("below_min", 2020): 50,
        ("above_max", None): 2,
        ("missing_required", None): 3,
    }
    assert collect_multiset(sample_df, "rule", "year", "n_stratum", "draw_no") == {
        (*stratum, size, draw_no): 1
        for stratum, size in strata.items()
        for draw_no in range(1, min(size, 20) + 1)
    }
    sampled_models = collect_multiset(sample_df.filter("rule = 'below_min'"), "model")
    assert len(sampled_models) == 20 and sampled_models.keys() <= {
        record["model"] for record in underweight_records
    }
    reordered_df = create_df(spark, records[::-1])
    assert collect_multiset(sample_invalid_records(reordered_df)) == collect_multiset(
        sample_df
    )
    assert collect_multiset(
        sample_invalid_records(reordered_df, seed=1)
    ) != collect_multiset(sample_df)
