import itertools
import re
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, write_tables
from tests.support import collect_multiset, collect_dicts, get_physical_plan
from weighbridge.llm import queries
from weighbridge.llm.mixing import SourceMix


def reference_targets(sizes):
    """Allocate the budget by weight in exact arithmetic, redistributing any excess over the caps."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, itertools.cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        unit_share = remaining_budget / sum(weights.values())
        capped = [
            source
            for source in weights
            if unit_share * weights[source] > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: unit_share * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    report = collect_dicts(queries.source_mixing(spark, data_dir))
    assert len(report) == len(docs)
    rows_by_id = {row["doc_id"]: row for row in report}
    rows_by_source = defaultdict(list)
    for doc in docs:
        row = rows_by_id[doc["doc_id"]]
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        rows_by_source[doc["source"]].append(row)

    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(row["source_size"] == sizes[source] for row in rows)
        assert all(row["target"] == pytest.approx(float(target)) for row in rows)
        abs_error = abs(sum(row["taken"] for row in rows) - target)
        assert abs_error <= max(row["size"] for row in rows) / 2
    return rows_by_id


def test_sample_corpus_meets_targets_deterministically(spark, sample_dir):
    assert assert_meets_targets(spark, sample_dir) == assert_meets_targets(
        spark, sample_dir
    )


def test_edge_case_texts_and_sources_meet_targets(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(60)),
        generate_text(0, 20_000),
    ]
    sources = itertools.cycle(["b", None, "B", "", "￿", "🙂", "é"])
    rows = [(n, text, None, next(sources)) for n, text in enumerate(texts)]
    assert_meets_targets(
        spark, write_tables(tmp_path, documents=[*rows, (-1, " ", None, "void")])
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert not collect_multiset(queries.source_mixing(spark, write_tables(tmp_path)))


def test_smaller_budget_mix_is_subset_of_larger(spark):
    rows = [(n, "one two", None, "hot" if n % 3 else "cold") for n in range(600)]
    docs = create_df(spark, rows + [(None, "one two", None, "unwanted")] * 400)
    weight_rows = [("hot", 1), ("cold", 3), ("absent", 9)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight int")
    mix = SourceMix.plan(
        docs, weights_df, budgets=[0.1, 0.4, 1.0], max_epochs=3, bucket_bits=4
    )

    small_df, medium_df, large_df = (mix.apply(docs, budget) for budget in mix.budgets)
    assert collect_multiset(small_df, "source") == {"hot": 25, "cold": 75}
    assert collect_multiset(medium_df, "source") == {"hot": 100, "cold": 300}
    assert collect_multiset(large_df, "source") == {"hot": 400, "cold": 600}
    assert (
        collect_multiset(small_df)
        <= collect_multiset(medium_df)
        <= collect_multiset(large_df)
    )
    assert large_df.dtypes == docs.dtypes and "Sort" not in get_physical_plan(large_df)
