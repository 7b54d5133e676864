"""Two-stage language identification: first the family, then the language within it.

The features are hashed byte n-grams (n = 1 to 3) of a text's words. One-vs-one linear support
vector machines (SVMs) predict the family, and a second set of one-vs-one SVMs predicts the language
within it. The second stage is trained on that family only, so its weights focus on the features
that distinguish closely related languages.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from weighbridge.llm.training import (
    balanced_sample,
    margin_to_confidence,
    fit_linear_svm,
)
from weighbridge.llm.workers import batch_udf, configure_workers

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 3_000

# Families of closely related languages, by ISO 639-1 code. An unlisted language is its own family.
FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Finnic": "et fi",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "bn gu hi mr ne pa ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv ms su tl",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
}
FAMILY_BY_LANGUAGE = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}

_FEATURE_BITS = 12
_SVM_COST = 10.0
_TEXTS_PER_BATCH = 256
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """One linear SVM per pair of classes, in `itertools.combinations` order."""

    classes: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, classes: np.ndarray
    ) -> _OneVsOneClassifier:
        pairs = list(itertools.combinations(classes, 2))
        weights = np.zeros((len(pairs), features.shape[1]), np.float32)
        biases = np.zeros(len(pairs))
        for i, (positive, negative) in enumerate(pairs):
            mask = (labels == positive) | (labels == negative)
            weights[i], biases[i] = fit_linear_svm(
                features[mask], labels[mask] == positive, _SVM_COST
            )
        return cls(classes, weights, biases)

    def winners(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class with the largest minimum pairwise margin, and its confidence."""
        n_classes = len(self.classes)
        positive, negative = np.triu_indices(n_classes, 1)
        margins = np.full((len(features), n_classes, n_classes), np.inf)
        margins[:, positive, negative] = features @ self.weights.T + self.biases
        margins[:, negative, positive] = -margins[:, positive, negative]
        min_margins = margins.min(axis=2)
        return self.classes[min_margins.argmax(axis=1)], margin_to_confidence(
            min_margins.max(axis=1)
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts one of the training languages, using the full text as its only input.

    A text that is null or has no letters gets `und` with a score of 0, as does every text if the
    training set was empty. Ties are broken by name, in code point order.
    """

    families: _OneVsOneClassifier
    languages: Mapping[str, _OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    ) -> LanguageIdentifier:
        """Train on every language in `labelled` (`text`, `lang`), using at most `max_rows` rows.

        Duplicate rows count once, and rows with no language or no letters are ignored. Only the
        sample's features are collected to the driver, at 8 KB per row regardless of text length.
        """
        configure_workers(labelled.sparkSession)

        @batch_udf("binary")
        def extract_packed_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _extract_ngram_features(text).astype(np.float16).tobytes()
                    for text in _to_lowercase_bytes(texts)
                ]
            )

        valid_docs = labelled.filter(_has_letter(col("text")))
        sample = balanced_sample(valid_docs, "text", "lang", max_rows)
        rows = sample.select(
            "lang", extract_packed_features("text").alias("profile")
        ).toArrow()
        rows = rows.sort_by([("lang", "ascending"), ("profile", "ascending")])
        packed = b"".join(rows["profile"].to_pylist())
        features = np.frombuffer(packed, np.float16).reshape(-1, 2**_FEATURE_BITS)
        langs = rows["lang"].to_numpy()
        families = np.array(
            [family_by_language.get(lang, lang) for lang in langs], object
        )
        lang_classifiers = {
            family: _OneVsOneClassifier.fit(
                features, langs, np.unique(langs[families == family])
            )
            for family in np.unique(families)
        }
        return cls(
            _OneVsOneClassifier.fit(features, families, np.unique(families)),
            lang_classifiers,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and a `score` from 0 to 1, replacing any columns with those names."""
        prediction = self._verdict(docs)
        return docs.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def keep_identified(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows, unchanged, whose predicted language scores above `min_score`."""
        return docs.filter(self._verdict(docs)["score"] > min_score)

    def _verdict(self, docs: DataFrame) -> Column:
        configure_workers(docs.sparkSession)

        @batch_udf("lang string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            langs = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            valid_indices = np.flatnonzero(texts.is_valid()) if self.languages else []
            for start in range(0, len(valid_indices), _TEXTS_PER_BATCH):
                indices = valid_indices[start : start + _TEXTS_PER_BATCH]
                langs[indices], scores[indices] = self._decide(texts.take(indices))
            return pa.record_batch({"lang": langs, "score": scores}).to_struct_array()

        return identify(when(_has_letter(col("text")), col("text")))

    def _decide(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        features = np.stack(
            [_extract_ngram_features(text) for text in _to_lowercase_bytes(texts)]
        )
        families, scores = self.families.winners(features)
        langs = np.empty(len(texts), object)
        for family in set(families):
            mask = families == family
            langs[mask], lang_scores = self.languages[family].winners(features[mask])
            scores[mask] *= lang_scores
        return langs, scores


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.binary()).to_pylist()


def _extract_ngram_features(text: bytes) -> np.ndarray:
    """Return the square roots of the relative frequencies of the hashed byte n-grams.

    Words are deduplicated first to limit the effect of spam.
    """
    words = dict.fromkeys(text.translate(_NON_LETTERS_TO_SPACES).split())
    unigrams = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    bigrams = unigrams[:-1] << 8 | unigrams[1:]
    ngrams = np.concatenate([unigrams, bigrams, bigrams[:-1] << 8 | unigrams[2:]])
    buckets = ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
    return np.sqrt(np.bincount(buckets, minlength=2**_FEATURE_BITS) / len(ngrams))
