"""Test the ML jobs against held-out rows, brute-force results and injected errors."""

import itertools
import math
import random
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import collect_multiset, collect_dicts, create_df, run_sql, make_spec
from weighbridge.learning import queries, type_model
from weighbridge.learning.anomalies import score_anomalies
from weighbridge.learning.expected_sql import MODEL_SIZES, ROWS_PER_NAME
from weighbridge.learning.features import SIZE_COLUMNS
from weighbridge.learning.names import resolve_canonical_names
from weighbridge.learning.predict import predict_types, predict_weights
from weighbridge.learning.segments import (
    find_nearest_competitors,
    cluster_by_size,
    reseed_empty_clusters,
)
from weighbridge.operators import joins
from weighbridge.sources.tables import read_table

EDGE_CASE_RECORDS = [
    {},
    make_spec(type=" ", total_weight="9 kg", power="1e300 HP", displacement="-1 ccm"),
]


def model_sizes_by_sql(data_dir):
    rows = (row.values() for row in run_sql(MODEL_SIZES, data_dir).to_pylist())
    return {(make, model): sizes for make, model, *sizes in rows}


def make_sized_spec(ccm, hp, kg, **overrides):
    return (
        make_spec(displacement=f"{ccm} ccm", power=f"{hp} HP", total_weight=f"{kg} kg")
        | overrides
    )


def generate_correlated_specs(n=600):
    """Generate records of three types with power and weight correlated with displacement."""
    rng = random.Random(0)
    base_measures = {
        "Scooter": (125, 10, 110),
        " SPORT": (900, 140, 195),
        "Touring": (1500, 90, 360),
    }
    records = []
    for _ in range(n):
        type_name, scale = rng.choice(list(base_measures)), rng.lognormvariate(0, 0.15)
        measures = (
            value * scale * rng.lognormvariate(0, 0.02)
            for value in base_measures[type_name]
        )
        records.append(
            make_sized_spec(
                *measures, type=type_name, year=rng.choice(["2020", "n/a", "2022"])
            )
        )
    return records


def generate_specs_by_type(class_sizes):
    """Generate clean records of well-separated types, given the record count for each type."""
    rng = random.Random(0)
    return [
        make_sized_spec(
            *(
                base * 1.5**step * rng.uniform(0.97, 1.03)
                for base, step in zip((50, 5, 60), steps)
            ),
            type=f"Type {type_no}",
            year=str(2019 + n % 4),
        )
        for type_no, (class_size, steps) in enumerate(
            zip(class_sizes, itertools.product(range(5), repeat=3))
        )
        for n in range(class_size)
    ]


def filter_by_role(rows, role):
    return [row for row in rows if row["row_role"] == role]


def relative_weight_error(rows):
    """Return the test-set absolute error relative to a baseline predicting the training median."""
    median = statistics.median(
        row["total_weight_kg"] for row in filter_by_role(rows, "train")
    )
    test_pairs = [
        (row["total_weight_kg"], row["predicted_kg"])
        for row in filter_by_role(rows, "test")
    ]
    return sum(abs(kg - predicted) for kg, predicted in test_pairs) / sum(
        abs(kg - median) for kg, _ in test_pairs
    )


def type_accuracy(rows):
    test_rows = filter_by_role(rows, "test")
    return statistics.mean(
        row["known_type"] == row["predicted_type"] for row in test_rows
    )


def test_weight_model_beats_baseline_on_held_out_year(spark, sample_dir):
    assert (
        relative_weight_error(
            collect_dicts(queries.predict_total_weight(spark, sample_dir))
        )
        <= 0.35
    )


def test_type_model_is_accurate_on_held_out_year(spark, sample_dir):
    assert type_accuracy(collect_dicts(queries.predict_type(spark, sample_dir))) >= 0.7


def test_predicts_in_range_weight_for_every_record_without_target_leakage(spark):
    same_feature_specs = [
        make_sized_spec(500, 50, kg, model="Twin") for kg in (150, 900, "n/a")
    ]
    rows = collect_dicts(
        predict_weights(
            create_df(
                spark,
                [*generate_correlated_specs(), *same_feature_specs, *EDGE_CASE_RECORDS],
            )
        )
    )
    assert len(rows) == 605 and len(filter_by_role(rows, "fill")) == 4
    assert all(45 <= row["predicted_kg"] <= 600 for row in rows)
    assert len({row["predicted_kg"] for row in rows if row["model"] == "Twin"}) == 1
    assert relative_weight_error(rows) <= 0.35


def test_predicts_type_seen_in_training_for_every_record(spark):
    unseen = make_sized_spec(50, 3, 60, type="Moped", year="2022")
    rows = collect_dicts(
        predict_types(
            create_df(spark, [*generate_correlated_specs(), unseen, *EDGE_CASE_RECORDS])
        )
    )
    assert len(rows) == 603 and len(filter_by_role(rows, "fill")) == 2
    assert {row["predicted_type"] for row in rows} == {"scooter", "sport", "touring"}
    assert type_accuracy(rows) >= 0.95


@pytest.mark.parametrize("types_per_block", [40, 4_096])
def test_type_model_learns_100_classes(spark, monkeypatch, types_per_block):
    monkeypatch.setattr(type_model, "TYPES_PER_BLOCK", types_per_block)
    assert (
        type_accuracy(
            collect_dicts(
                predict_types(create_df(spark, generate_specs_by_type([12] * 100)))
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("year", "kg", "kind"), [("2020", 180, "sport"), ("2022", None, None)]
)
def test_predictions_with_one_or_zero_training_rows(spark, year, kg, kind):
    raw_df = create_df(spark, [make_spec(year=year), {}])
    assert [
        row["predicted_kg"] for row in collect_dicts(predict_weights(raw_df))
    ] == pytest.approx([kg, kg])
    assert collect_multiset(predict_types(raw_df), "predicted_type") == {kind: 2}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_and_models_are_assigned_to_nearest_centroid(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = collect_dicts(queries.spec_segments(spark, data_dir))
    sizes = {
        (row["make"], row["model"]): [row[name] for name in SIZE_COLUMNS]
        for row in rows
    }
    assert len(rows) == len(sizes) and sizes == model_sizes_by_sql(data_dir)

    points = np.log(list(sizes.values()))
    segments = np.array([row["segment_no"] for row in rows])
    assert set(segments) == set(range(8))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.1 * len(
        points
    ) * points.var(axis=0).sum()


def test_few_distinct_sizes_yield_one_segment_each(spark):
    records = [
        make_sized_spec(900, 90, 200, model="A"),
        make_sized_spec(900, 90, 200, model="B"),
        make_sized_spec(50, 3, 60),
    ]
    segments_df = cluster_by_size(create_df(spark, records + EDGE_CASE_RECORDS))
    assert collect_multiset(segments_df, "model", "segment_no") == {
        ("Dart", 0): 1,
        ("A", 1): 1,
        ("B", 1): 1,
    }


def test_clustering_logs_non_convergence(spark, caplog):
    records = [
        record | {"model": str(n)}
        for n, record in enumerate(generate_correlated_specs())
    ]
    cluster_by_size(create_df(spark, records), max_steps=1)
    assert "had not settled" in caplog.text


def test_empty_cluster_is_reseeded(spark):
    points_df = spark.sql(
        "SELECT array(x, 0D, 0D) AS point FROM VALUES 0D, 1D, 9D AS points (x)"
    )
    centroids = reseed_empty_clusters(
        points_df, [[0.0, 0.0, 0.0], [99.0, 0.0, 0.0]], k=2
    )
    assert centroids == [[0.5, 0, 0], [9, 0, 0]]


def test_similar_models_match_brute_force_search(spark, any_data_dir):
    sizes = model_sizes_by_sql(any_data_dir)
    points = np.log(list(sizes.values()))
    makes = np.array([make for make, _ in sizes], object)
    neighbours_by_model = defaultdict(list)
    for row in collect_dicts(queries.similar_models(spark, any_data_dir)):
        neighbours_by_model[row["make"], row["model"]].append(row)

    assert neighbours_by_model.keys() == sizes.keys()
    for name, point in zip(sizes, points):
        rows = sorted(neighbours_by_model[name], key=lambda row: row["rank_no"])
        neighbours = [(row["other_make"], row["other_model"]) for row in rows]
        assert [row["rank_no"] for row in rows] == [1, 2, 3, 4, 5]
        assert len(set(neighbours)) == 5 and all(
            make != name[0] for make, _ in neighbours
        )
        expected_distances = np.sort(
            np.linalg.norm(points[makes != name[0]] - point, axis=1)
        )[:5]
        assert np.allclose(
            [row["distance"] for row in rows], expected_distances, rtol=0, atol=1e-9
        )
        assert np.allclose(
            [math.dist(np.log(sizes[other]), point) for other in neighbours],
            expected_distances,
        )


def test_returns_all_competitors_when_fewer_than_k_exist(spark):
    records = [make_sized_spec(100 + n, 10, 100, model=f"M{n}") for n in range(7)]
    records += [make_sized_spec(100, 10, 100, make="Rival"), *EDGE_CASE_RECORDS]
    competitor_counts = collect_multiset(
        find_nearest_competitors(create_df(spark, records)), "make", "other_make"
    )
    assert competitor_counts == {("Acme", "Rival"): 7, ("Rival", "Acme"): 5}


def test_inconsistent_measures_are_flagged_as_anomalies(spark):
    anomalous = make_sized_spec(1500, 90, 110, model="Planted", type="Touring")
    mislabelled = make_sized_spec(125, 10, 110, model="Mislabelled", type="Touring")
    rows = collect_dicts(
        score_anomalies(
            create_df(spark, [*generate_correlated_specs(), anomalous, mislabelled, {}])
        )
    )

    (flagged,) = (row for row in rows if row["is_anomaly"])
    assert (flagged["model"], flagged["suspect_column"]) == ("Planted", "total_weight")
    assert flagged["expected_value"] == pytest.approx(360, rel=0.1)
    assert Counter(row["anomaly_score"] is None for row in rows) == {
        False: 602,
        True: 1,
    }


def test_clean_records_are_not_flagged_with_many_imbalanced_types(spark):
    scores_df = score_anomalies(
        create_df(spark, generate_specs_by_type([100] * 40 + [9, 2, 1]))
    )
    assert collect_multiset(scores_df, "is_anomaly") == {False: 4_012}


def test_detects_injected_scale_errors_with_few_false_positives(spark, sample_dir):
    records = collect_dicts(read_table(spark, sample_dir, "raw_specs"))
    # Inject errors by multiplying one measure by 10 in every 50th record.
    for record, column in zip(
        records[::50], itertools.cycle(["power", "wheelbase", "top_speed"])
    ):
        number, _, unit = (record[column] or "").partition(" ")
        if number.replace(".", "").isdigit() and unit.startswith(("HP", "mm", "km/h")):
            record |= {column: f"{float(number) * 10} {unit}", "model": "Planted"}
    scores_df = score_anomalies(create_df(spark, records))
    counts = collect_multiset(
        scores_df.selectExpr("model <=> 'Planted' AS planted", "is_anomaly")
    )
    assert counts[True, True] >= 0.95 * (counts[True, True] + counts[True, False]) > 100
    # The sample already contains incorrect measures, so some of these are true positives.
    assert counts[False, True] <= 0.05 * len(records)


def test_every_record_is_scored(spark, any_data_dir):
    rows = collect_dicts(queries.spec_anomaly_scores(spark, any_data_dir))
    assert len(rows) == read_table(spark, any_data_dir, "raw_specs").count()
    assert all(math.isfinite(row["anomaly_score"]) for row in rows if row["n_measures"])


def test_names_are_corrected_only_when_specs_match(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 3)

    def make_listing(make, model, ccm=650):
        return make_spec(make=make, model=model, displacement=f"{ccm} ccm")

    canonical = ("Norvale", "Falcon 650")
    long_model = "Abcdefg" * 300
    expected = {
        canonical: (*canonical, "canonical"),
        ("NORVALE ", "falcon-650"): (*canonical, "restyled"),
        ("Norvle", "Falcon 650"): (*canonical, "misspelt"),
        ("Norvale", "Falcn 650"): (*canonical, "misspelt"),
        ("Norvale", long_model[:-1]): ("Norvale", long_model, "misspelt"),
    }
    distinct_names = [
        ("Norvale", "Falcon 650 S"),
        ("Norvale", "Falcon 65"),
        ("Norval", "Heron"),
        ("", ""),
    ]
    expected |= {
        name: (*name, "canonical")
        for name in [*distinct_names, ("Norvale", long_model)]
    }
    records = [make_listing(*name) for name in [*expected, canonical, canonical]]
    records += [
        make_listing("Norvale", "Falco 650", ccm=125),
        make_listing(None, "Falcon 650"),
        {},
    ]
    expected["Norvale", "Falco 650"] = ("Norvale", "Falco 650", "canonical")

    resolved_df = resolve_canonical_names(create_df(spark, records)).drop("n_rows")
    assert collect_multiset(resolved_df) == {
        (*name, *outcome): 1 for name, outcome in expected.items()
    }


@pytest.mark.parametrize("ccm", [124, 999])
def test_makes_sharing_one_model_are_not_merged(spark, ccm):
    def make_catalogue(make, shared_ccm):
        unique_specs = [
            make_sized_spec(200 + n, 20, 150, make=make, model=f"{make[0]} {n}")
            for n in range(40)
        ]
        return [
            make_sized_spec(shared_ccm, 10, 110, make=make, model="Sport 125"),
            *unique_specs,
        ]

    resolved_df = resolve_canonical_names(
        create_df(spark, make_catalogue("Beta", 124) * 2 + make_catalogue("Zeta", ccm))
    )
    assert collect_multiset(resolved_df, "make", "canonical_make") == {
        ("Beta", "Beta"): 41,
        ("Zeta", "Zeta"): 41,
    }


def test_corrects_injected_typos_in_sample_names(spark, sample_dir):
    records = collect_dicts(read_table(spark, sample_dir, "raw_specs"))
    rng = random.Random(0)
    counts = Counter((record["make"], record["model"]) for record in records)
    # Inject typos: copy records with frequent names and drop the third letter of the make or model.
    ground_truth = {}
    for record in rng.sample(records, 1_500):
        name, column = (record["make"], record["model"]), rng.choice(["make", "model"])
        if all(name) and counts[name] >= 3 and re.match(r"[^\W\d_]{5}", record[column]):
            records.append(record | {column: record[column][:2] + record[column][3:]})
            ground_truth[records[-1]["make"], records[-1]["model"]] = name

    resolved = {
        row[:2]: row[2:4]
        for row in collect_multiset(resolve_canonical_names(create_df(spark, records)))
    }
    changed = [name for name in ground_truth if resolved[name] != name]
    corrected = [name for name in changed if resolved[name] == ground_truth[name]]
    assert (
        len(corrected) >= 0.98 * len(changed)
        and len(corrected) >= 0.9 * len(ground_truth) > 200
    )


def test_every_name_resolves_once_to_a_canonical_name(spark, sample_dir):
    rows = collect_multiset(queries.resolve_model_names(spark, sample_dir))
    name_counts = run_sql(ROWS_PER_NAME, sample_dir).to_pylist()
    expected = Counter(tuple(row.values()) for row in name_counts)
    assert Counter((*row[:2], row[4]) for row in rows.elements()) == expected
    canonical = {row[:2]: row[2:4] for row in rows}
    assert all(canonical.get(name, name) == name for name in canonical.values())
