from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, write_tables
from tests.support import collect_multiset, collect_dicts
from weighbridge.llm import queries
from weighbridge.llm.language_id import LanguageIdentifier

# Synthetic languages with real language codes. Languages in the same family share most syllables.
SYLLABLES = {
    "da": "sk en er et og ig de hv æ ø",
    "nb": "sk en er et og ig de kj ei ø",
    "sv": "sk en er et och ig de ck ä ö",
    "es": "la de os ar es co ra ción ll ñ",
    "pt": "la de os ar es co ra ção lh nh",
    "el": "το και ος να ει ρα",
}


def generate_labelled_texts(seeds):
    return [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [(1, None, "xx"), (2, "123 ...", "xx"), (3, generate_text(0), None)]
    return LanguageIdentifier.fit(
        create_df(spark, generate_labelled_texts(range(40)) * 2 + unusable_rows),
        max_rows=180,
    )


def test_distinguishes_languages_in_same_family(spark, model):
    assert {
        family: list(classifier.classes)
        for family, classifier in model.languages.items()
    } == {
        "Germanic": ["da", "nb", "sv"],
        "Romance": ["es", "pt"],
        "el": ["el"],
    }
    predictions_df = model.predict(
        create_df(spark, generate_labelled_texts(range(100, 130)))
    )
    assert collect_multiset(predictions_df, "lang", "lang_pred") == {
        (lang, lang): 30 for lang in SYLLABLES
    }


def test_learns_language_from_few_heavily_duplicated_texts(spark):
    greek_rows = [(n, generate_text(n, 40, SYLLABLES["el"]), "el") for n in range(3)]
    danish_rows = [(n, generate_text(n, 40, SYLLABLES["da"]), "da") for n in range(20)]
    docs = create_df(spark, greek_rows * 3_000 + danish_rows)
    predictions_df = LanguageIdentifier.fit(docs, max_rows=20).predict(docs)
    assert collect_multiset(predictions_df, "lang", "lang_pred") == {
        ("el", "el"): 9_000,
        ("da", "da"): 20,
    }


def test_prediction_does_not_truncate_long_text(spark, model):
    text = generate_text(0, 5, SYLLABLES["da"]) * 2_000 + generate_text(
        0, 100_000, SYLLABLES["pt"]
    )
    assert collect_multiset(
        model.predict(create_df(spark, [(1, text, "da")])), "lang_pred"
    ) == {"pt": 1}


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = collect_dicts(
        model.predict(create_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]))
    )
    assert Counter(row["text"] for row in rows) == Counter(EDGE_CASE_TEXTS * 2)
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["doc"]) == ("und", 0, "mine")


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    ground_truth_df = spark.createDataFrame(
        pq.read_table(f"{sample_dir}/documents.parquet")
    )
    held_out_df = (
        queries.language_id(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    counts = collect_multiset(
        held_out_df.selectExpr("lang = lang_pred AS right"), "right"
    )
    assert counts[True] >= 0.98 * counts.total() > 0


@pytest.mark.parametrize(
    ("langs", "expected"), [([], {}), ([None] * 9, {"und": 9}), (["en"] * 9, {"en": 9})]
)
def test_handles_zero_or_one_training_language(spark, tmp_path, langs, expected):
    rows = [(n, generate_text(n), lang) for n, lang in enumerate(langs)]
    predictions_df = queries.language_id(spark, write_tables(tmp_path, documents=rows))
    assert collect_multiset(predictions_df, "lang_pred") == expected
