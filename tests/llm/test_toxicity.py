import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text, write_tables
from tests.support import collect_multiset, collect_dicts
from weighbridge.llm import queries
from weighbridge.llm.string_kernel import DECAY, WORD_DTYPE, NystroemFeatureMap
from weighbridge.llm.toxicity import ToxicityModel

SENTENCES = pa.schema({"sentence": pa.string(), "toxic": pa.int32()})

# The insults, their obfuscated variants and the surrounding sentences are synthetic test data.
INSULTS = ["nitwit", "dimwit", "buffoon", "blockhead"]
OBFUSCATED_INSULTS = [
    "NITWIT!",
    "nittwit",
    "buf-foon",
    "b.l.o.c.k.h.e.a.d",
    "d i m w i t",
    "blockxhead",
]


def generate_text_with_word(word, seed, n_words=6):
    return f"{generate_text(seed, n_words)} {word} {generate_text(-seed, n_words)}."


@pytest.fixture(scope="module")
def model(spark):
    clean = [(f"{generate_text(seed, 12)}.", 0) for seed in range(600)]
    toxic = [
        (generate_text_with_word(INSULTS[seed % 4], seed), 1)
        for seed in range(1_000, 1_080)
    ]
    edge_cases = [(None, 1), ("", 1), ("...", 0), ("nitwit", None), *toxic[:5]]
    return ToxicityModel.fit(
        create_df(spark, clean + toxic + edge_cases, SENTENCES), n_landmarks=64
    )


def reference_kernel(left, right):
    def subsequence_weights(word):
        weights, padded = Counter(), b"\0" + word + b"\0"
        for first, second, third in itertools.combinations(range(len(padded)), 3):
            weights[padded[first], padded[second], padded[third]] += DECAY ** (
                third - first + 1
            )
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    right_weights = subsequence_weights(right)
    return sum(
        weight * right_weights.get(key, 0)
        for key, weight in subsequence_weights(left).items()
    )


def test_nystroem_features_match_reference_kernel():
    landmarks = [b"banana", b"bandana", b"a", "año".encode(), b"x" * 24]
    words = [*landmarks, b"baxnaxna", b"nab", b"zzz", "añejo".encode()]
    feature_map = NystroemFeatureMap(np.array(landmarks, WORD_DTYPE))
    word_array = np.array(words, WORD_DTYPE)
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    features = feature_map.embed(word_array)
    assert np.allclose(features @ features[: len(landmarks)].T, expected, atol=1e-4)

    weights = np.arange(features.shape[1], dtype=np.float32)
    margins = feature_map.machine(weights, -1.0).margins(word_array)
    assert np.allclose(margins, features @ weights - 1, atol=1e-4)


def test_detects_insults_when_obfuscated_or_at_end_of_long_text(spark, model):
    toxic = [
        generate_text_with_word(word, 5_000, 40)
        for word in INSULTS + OBFUSCATED_INSULTS
    ]
    toxic += [f"{generate_text(1, 100_000)} buffoon"]
    clean = [
        *(generate_text(seed) for seed in range(7_000, 7_200)),
        generate_text(1, 100_000),
        "d i m",
        "w i t",
    ]
    scored_df = model.score(create_df(spark, enumerate(toxic + clean)))
    assert sorted(
        collect_multiset(scored_df.filter("predicted = 1"), "doc_id")
    ) == list(range(len(toxic)))


def test_edge_case_rows_score_non_toxic_and_preserve_other_columns(spark, model):
    rows = collect_dicts(
        model.score(create_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]))
    )
    assert Counter(row["text"] for row in rows) == Counter(EDGE_CASE_TEXTS * 2)
    assert all(0 <= row["score"] < 0.5 for row in rows)
    assert {(row["predicted"], row["doc"]) for row in rows} == {(0, "mine")}
    assert {row["score"] for row in rows if not (row["text"] or "").strip()} == {0}


def test_held_out_recall_and_precision_meet_thresholds(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels_df = spark.createDataFrame(pq.read_table(f"{data_dir}/labels.parquet"))
    predictions_df = (
        queries.toxicity(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    counts = collect_multiset(predictions_df, "toxic", "predicted")
    # About one in fifteen toxic documents is junk text with no detectable insult, which limits recall.
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts[1, 0])
    assert counts[1, 1] >= 0.95 * (counts[1, 1] + counts[0, 1])


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    texts = [
        generate_text_with_word("dimwit" if n % 4 == 0 else "", n, 20)
        for n in range(1, 120)
    ] + EDGE_CASE_TEXTS
    labels = [(n, int("dimwit" in (text or "dimwit"))) for n, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, documents=enumerate(texts), labels=labels)
    scores = collect_multiset(queries.toxicity(spark, data_dir))

    held_out_ids = {row[0] for row in scores if row[1]}
    rng = random.Random(0)
    perturbed_labels = [
        (n, rng.choice([1 - label, None]) if n in held_out_ids else label)
        for n, label in labels
    ]
    write_tables(tmp_path, documents=enumerate(texts), labels=perturbed_labels)
    assert (
        held_out_ids and collect_multiset(queries.toxicity(spark, data_dir)) == scores
    )


@pytest.mark.parametrize("texts", [[], ["dimwit", None]], ids=["empty", "clean"])
def test_scores_are_zero_without_toxic_labels(spark, tmp_path, texts):
    data_dir = write_tables(
        tmp_path, documents=enumerate(texts), labels=[(0, 0), (1, None)]
    )
    assert list(
        collect_multiset(queries.toxicity(spark, data_dir), "score").elements()
    ) == [0] * len(texts)


def test_model_fits_with_only_toxic_sentences(spark):
    model = ToxicityModel.fit(create_df(spark, [("dimwit", 1)], SENTENCES))
    assert collect_multiset(
        model.score(create_df(spark, [(1, "dimwit")])), "predicted"
    ) == {1: 1}
