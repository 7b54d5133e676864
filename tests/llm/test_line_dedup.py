import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_df,
    write_tables,
)
from tests.support import assert_matches_sql, collect_multiset, get_physical_plan
from weighbridge.llm import queries
from weighbridge.llm.expected_sql import TEXTS_WITHOUT_BOILERPLATE
from weighbridge.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from weighbridge.operators import joins


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    cleaned_df = queries.line_dedup(spark, sample_dir)
    assert_matches_sql(cleaned_df, TEXTS_WITHOUT_BOILERPLATE, sample_dir)
    assert 0 < cleaned_df.filter("n_removed > 0").count() < cleaned_df.count()
    assert not any(
        keyword in get_physical_plan(cleaned_df)
        for keyword in ("Python", "Arrow", "RDD")
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_edge_case_texts_match_reference_sql(spark, tmp_path, monkeypatch, texts):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 11)
    text_site_pairs = [
        (text, f"s{site}") for n, text in enumerate(texts) for site in range(n + 3)
    ]
    rows = [
        (doc_id, text, None, site)
        for doc_id, (text, site) in enumerate(text_site_pairs)
    ]
    data_dir = write_tables(tmp_path, documents=rows)
    assert_matches_sql(
        queries.line_dedup(spark, data_dir), TEXTS_WITHOUT_BOILERPLATE, data_dir
    )


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        *[(1, "menu\nhouse style\n\npair", None, "a")] * 5,
        (1, "own\n  menu\r\npair\nmenu", None, "b"),
        (None, "menu", None, None),
        (None, "house style\n", None, None),
        (4, None, None, "c"),
    ]
    cleaned_df = remove_boilerplate(create_df(spark, rows), min_sites=3)
    assert collect_multiset(cleaned_df, "doc_id", "text", "n_lines", "n_removed") == {
        (1, "house style\n\npair", 4, 1): 5,
        (1, "own\npair", 4, 2): 1,
        (None, "", 1, 1): 1,
        (None, "house style\n", 2, 0): 1,
        (4, None, 0, 0): 1,
    }
    passthrough_cols = [name for name in CONFLICTING_COLUMNS if name != "n_lines"]
    assert collect_multiset(cleaned_df, *passthrough_cols) == {
        ("mine",) * len(passthrough_cols): 9
    }


def test_spare_first_keeps_line_in_first_document(spark):
    rows = [(doc_id, "menu\nstory", None, f"s{doc_id}") for doc_id in range(2, 14)]
    cleaned_df = remove_boilerplate(
        create_df(spark, [(1, "menu"), *rows]), spare_first=True
    )
    assert collect_multiset(cleaned_df.filter("text != ''"), "doc_id", "text") == {
        (1, "menu"): 1,
        (2, "story"): 1,
    }


def test_spare_first_orders_null_ids_last(spark):
    rows = [
        (None, "story\nmenu", None, "a"),
        (None, "story\nmenu", None, "b"),
        (7, "story"),
    ]
    cleaned_df = remove_boilerplate(
        create_df(spark, rows), min_sites=2, spare_first=True
    )
    assert collect_multiset(cleaned_df, "doc_id", "text") == {
        (None, "menu"): 2,
        (7, "story"): 1,
    }


def test_preserves_line_order_in_long_text(spark):
    unique_lines = [f"line {n}" for n in range(60_000)]
    rows = [(1, "\nmenu\n".join(unique_lines), None, "a"), (2, "menu", None, "b")]
    cleaned_df = remove_boilerplate(create_df(spark, rows), min_sites=2)
    assert collect_multiset(cleaned_df, "text", "n_removed") == {
        ("\n".join(unique_lines), 59_999): 1,
        ("", 1): 1,
    }
    assert collect_multiset(cleaned_df.filter("text != ''"), "doc_id") == {1: 1}


def test_threshold_is_exact_with_low_precision_sketches(spark):
    lines_df = spark.range(1, 700).selectExpr(
        "id AS line_hash", "explode(sequence(1, id)) AS n"
    )
    line_sites_df = lines_df.selectExpr("line_hash", "xxhash64(line_hash, n) AS site")
    result_df = find_boilerplate_lines(
        line_sites_df.union(line_sites_df), min_sites=300, sketch_bits=7
    )
    assert sorted(collect_multiset(result_df, "line_hash").elements()) == list(
        range(300, 700)
    )
