"""Toxicity scores from a support vector machine with a subsequence kernel and Nyström landmarks.

A sentence's score is the maximum of its word scores. The model is trained on labelled sentences as
a multiple-instance SVM (Andrews et al., 2002): every word of a clean sentence is a negative, while
only the top-scoring word of a toxic sentence, the witness, is a positive. Documents also use max
pooling, unless labelled documents show that combining several words is more accurate.

Obfuscation is handled in two ways. The kernel tolerates inserted letters (`idiiot`). Preprocessing
strips punctuation inside words (`i.d.i.o.t`) and joins spelt-out letters (`i d i o t`).
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from weighbridge.llm.string_kernel import (
    MAX_WORD_BYTES,
    WORD_DTYPE,
    KernelMachine,
    NystroemFeatureMap,
    to_padded_bytes,
)
from weighbridge.llm.training import (
    balanced_sample,
    margin_to_confidence,
    fit_linear_svm,
)
from weighbridge.llm.workers import batch_udf, configure_workers
from weighbridge.operators.joins import (
    first_per_group,
    broadcast_join_if_small,
    top_n_per_group,
)
from weighbridge.storage import materialize, temporary_steps

MAX_TRAINING_DOCUMENTS = 4_000
MAX_TRAINING_SENTENCES = 160_000

# A sentence ends at a newline or terminal punctuation. Runs over about 400 characters are split.
_SENTENCE_PATTERN = (
    r"(?s)\S.{0,399}?(?:[.!?](?=\s)|(?=\n)|$)|\S.{0,399}(?=\s)|\S.{0,399}"
)
_NGRAM_LENGTH = 5
_NGRAM_PATTERN = r"(?=(.[\p{L}\p{N}]{3}.))"
# Pseudocount of clean occurrences per n-gram, so that a single chance occurrence cannot score high.
_NGRAM_SMOOTHING = 3
_MIN_SPELT_OUT_LETTERS = 4
_CLEAN_WORDS_PER_PASS = 1_500
_SVM_COST = 5.0
_MAX_POOLING_WEIGHTS = (1.0, 0.0, 0.0, 0.0)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return a balanced sample of at most `max_documents` distinct documents (`text`, `toxic`)."""
    bool_labels = labels.select("doc_id", col("toxic").cast("boolean"))
    sampled_labels = balanced_sample(bool_labels, "doc_id", "toxic", max_documents)
    labelled_docs = broadcast_join_if_small(
        docs.select("doc_id", "text").dropna(), sampled_labels, ["doc_id"]
    )
    sample = first_per_group(labelled_docs, ["doc_id", "toxic"], ["text"]).select(
        "text", "toxic"
    )
    return sample.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "text"
    ).distinct()


def derive_sentence_labels(labelled_docs: DataFrame) -> DataFrame:
    """Derive sentence labels (`sentence`, `toxic`) from document labels (`text`, `toxic`).

    All sentences of a clean document are labelled clean. In a toxic document, the sentence with the
    top-scoring character 5-gram is labelled toxic, as are up to two more within 10% of its score; the
    rest are dropped. An n-gram's score is the smoothed toxic fraction of the documents containing it.
    """
    toxic = col("toxic")
    strength = col("strength")
    sentence_col = explode(regexp_extract_all("text", lit(_SENTENCE_PATTERN), 0)).alias(
        "sentence"
    )
    with temporary_steps() as keep:
        keyed_docs = labelled_docs.select(xxhash64("text").alias("doc"), toxic, "text")
        sentences = materialize(keyed_docs.select("doc", toxic, sentence_col))
        padded = lower(concat(lit(" "), "sentence", lit(" ")))
        ngrams = sentences.withColumn(
            "cue", explode(regexp_extract_all(padded, lit(_NGRAM_PATTERN)))
        )
        ngram_scores = (
            ngrams.select("doc", toxic, "cue")
            .distinct()
            .groupBy("cue")
            .agg((count_if(toxic) / (count("*") + _NGRAM_SMOOTHING)).alias("strength"))
        )
        candidates = (
            broadcast_join_if_small(
                ngrams.filter(toxic), ngram_scores.filter(strength > 0), ["cue"]
            )
            .groupBy("doc", "sentence", toxic)
            .agg(F.max(strength).alias("strength"))
        )
        top_candidates = top_n_per_group(
            candidates, ["doc"], [strength.desc(), "sentence"], 3
        )
        with_doc_max = top_candidates.withColumn(
            "best", F.max(strength).over(Window.partitionBy("doc"))
        )
        toxic_sentences = with_doc_max.filter(strength >= 0.9 * col("best")).select(
            "sentence", toxic
        )
        return keep(
            sentences.filter(~toxic).select("sentence", toxic).union(toxic_sentences)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts from 0 to 1 and classifies those scoring at least 0.5 as toxic.

    Null texts and texts without words score 0, as do all texts if training had no toxic sentences.
    `pooling` and `bias` combine the margins of a text's top-scoring distinct words.
    """

    machine: KernelMachine | None
    pooling: tuple[float, ...] = _MAX_POOLING_WEIGHTS
    bias: float = 0.0

    @classmethod
    def from_documents(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
    ) -> ToxicityModel:
        """Train on the sentences of at most `max_documents` rows of `docs` (`doc_id`, `text`).

        `labels` has `doc_id` and `toxic`. Rows with a null in either table are ignored.
        """
        with temporary_steps():
            sample = materialize(sample_labelled_documents(docs, labels, max_documents))
            return cls.fit(derive_sentence_labels(sample))._pooled_for(sample)

    @classmethod
    def fit(
        cls,
        sentences: DataFrame,
        max_sentences: int = MAX_TRAINING_SENTENCES,
        n_landmarks: int = 512,
        max_passes: int = 12,
    ) -> ToxicityModel:
        """Train on at most `max_sentences` distinct, non-null rows (`sentence`, `toxic`).

        Each pass reselects the witnesses, adds hard negatives and refits. Training stops when both
        have converged, or with a warning after `max_passes`.
        """
        labelled = sentences.select("sentence", col("toxic").cast("boolean"))
        sample = balanced_sample(labelled, "sentence", "toxic", max_sentences).toArrow()
        sample = sample.sort_by([("sentence", "ascending"), ("toxic", "ascending")])
        bags = _BagOfWords.of(sample["sentence"].combine_chunks())
        is_toxic = sample["toxic"].to_numpy()[bags.rows]
        if not is_toxic.any():
            return cls(None)
        return cls(_fit_kernel_machine(bags, is_toxic, n_landmarks, max_passes))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's `text`, adding or overwriting the `score` and `predicted` columns."""
        configure_workers(docs.sparkSession)

        @batch_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            top_margins = self._worst_margins(texts)
            scores = margin_to_confidence(
                np.tanh(top_margins) @ self.pooling + self.bias
            )
            return pa.array(np.where(np.isfinite(top_margins[:, 0]), scores, 0))

        scored = docs.withColumn("score", score_texts("text"))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def _worst_margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's highest distinct word margins in descending order, padded with -inf."""
        top_margins = np.full((len(self.pooling), len(texts)), -np.inf, np.float32)
        if self.machine:
            bags = _BagOfWords.of(texts)
            margins = self.machine.margins(bags.words).astype(np.float32)[bags.codes]
            for rank_margins in top_margins:
                np.maximum.at(rank_margins, bags.rows, margins)
                margins[margins == rank_margins[bags.rows]] = -np.inf
        return top_margins.T

    def _pooled_for(self, sample: DataFrame) -> ToxicityModel:
        """Fit pooling weights on labelled documents and use them if they clearly beat max pooling.

        This helps when insults also have harmless meanings, so a single word is weak evidence.
        """
        configure_workers(sample.sparkSession)

        @batch_udf("array<float>")
        def compute_top_margins(texts: pa.Array) -> pa.Array:
            return pa.array(list(self._worst_margins(texts)))

        rows = sorted(sample.select(compute_top_margins("text"), "toxic").collect())
        features = np.tanh([margins for margins, _ in rows]).reshape(
            -1, len(self.pooling)
        )
        is_toxic = np.array([toxic for _, toxic in rows], bool)
        weights, bias = fit_linear_svm(features, is_toxic, cost=1.0)
        n_errors_baseline = ((features[:, 0] >= 0) != is_toxic).sum()
        n_errors_pooled = ((features @ weights + bias >= 0) != is_toxic).sum()
        if n_errors_pooled < n_errors_baseline - 2 * n_errors_baseline**0.5:
            return replace(self, pooling=tuple(weights.tolist()), bias=bias)
        return self


@dataclass(frozen=True)
class _BagOfWords:
    """Dictionary-encoded words of a batch of texts: text `rows[i]` contains `words[codes[i]]`."""

    rows: np.ndarray
    codes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _BagOfWords:
        rows, codes, words = _add_sliding_windows(
            *_add_spelt_out_words(*_split_words(texts))
        )
        lengths = pc.binary_length(words).to_numpy()
        has_valid_length = (lengths > 0) & (lengths <= MAX_WORD_BYTES)
        encoded = pc.if_else(has_valid_length, words, None).dictionary_encode()
        code_map = encoded.indices.fill_null(0).to_numpy()
        is_valid = has_valid_length[codes]
        return cls(
            rows[is_valid],
            code_map[codes[is_valid]],
            np.array(encoded.dictionary.to_pylist(), WORD_DTYPE),
        )


def _split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    tokens = pc.utf8_split_whitespace(texts.fill_null(""))
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), tokens.value_lengths())
    encoded = tokens.flatten().dictionary_encode()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\p{L}\p{M}\p{N}]+", ""
    )
    return rows, encoded.indices.to_numpy(), normalised


def _add_spelt_out_words(
    rows: np.ndarray, codes: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Join each sufficiently long run of single letters and append it as a word."""
    letter_indices = np.flatnonzero((pc.utf8_length(words).to_numpy() == 1)[codes])
    run_starts = np.flatnonzero(
        np.diff(letter_indices + rows[letter_indices], prepend=-2) != 1
    )
    runs = pa.ListArray.from_arrays(
        np.append(run_starts, len(letter_indices)), words.take(codes[letter_indices])
    )
    is_long = runs.value_lengths().to_numpy() >= _MIN_SPELT_OUT_LETTERS
    joined = pc.binary_join(runs.filter(is_long), "")
    return _append_words(
        rows, codes, words, rows[letter_indices[run_starts[is_long]]], joined
    )


def _add_sliding_windows(
    rows: np.ndarray, codes: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Add overlapping windows that cover each word too long for the kernel."""
    words, stride = words.cast(pa.binary()), MAX_WORD_BYTES // 2
    long_word_indices = np.flatnonzero(
        (pc.binary_length(words).to_numpy() > MAX_WORD_BYTES)[codes]
    )
    windows = pa.array(
        [
            [
                word[start : start + MAX_WORD_BYTES]
                for start in range(0, len(word) - stride, stride)
            ]
            for word in words.take(codes[long_word_indices]).to_pylist()
        ],
        pa.list_(pa.binary()),
    )
    window_rows = np.repeat(rows[long_word_indices], windows.value_lengths())
    return _append_words(rows, codes, words, window_rows, windows.flatten())


def _append_words(
    rows: np.ndarray,
    codes: np.ndarray,
    words: pa.Array,
    new_rows: np.ndarray,
    new_words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    new_codes = np.arange(len(words), len(words) + len(new_words), dtype=codes.dtype)
    return (
        np.append(rows, new_rows),
        np.append(codes, new_codes),
        pa.concat_arrays([words, new_words]),
    )


def _fit_kernel_machine(
    bags: _BagOfWords, is_toxic: np.ndarray, n_landmarks: int, max_passes: int
) -> KernelMachine:
    candidate_codes = bags.codes[is_toxic]
    candidate_rows = bags.rows[is_toxic]
    clean_counts = np.bincount(bags.codes[~is_toxic])
    clean_codes = np.flatnonzero(clean_counts)

    def select_top(codes: np.ndarray, scores: np.ndarray, limit: int) -> np.ndarray:
        return codes[np.argsort(-scores, kind="stable")[:limit]]

    def select_witnesses(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(-margins[candidate_codes], kind="stable")
        _, first_indices = np.unique(candidate_rows[order], return_index=True)
        return np.unique(candidate_codes[order[first_indices]], return_counts=True)

    margins = _initial_word_scores(bags, is_toxic)
    witnesses, witness_counts = select_witnesses(margins)
    negatives = clean_codes[:: len(clean_codes) // _CLEAN_WORDS_PER_PASS + 1]
    margin_violators = clean_codes
    for _ in range(max_passes):
        hard_negatives = select_top(
            margin_violators, margins[margin_violators], _CLEAN_WORDS_PER_PASS
        )
        negatives = np.union1d(negatives, hard_negatives)
        landmarks = select_top(witnesses, witness_counts, (n_landmarks + 1) // 2)
        landmarks = np.union1d(
            landmarks,
            select_top(negatives, margins[negatives], n_landmarks - len(landmarks)),
        )
        feature_map = NystroemFeatureMap(bags.words[landmarks])
        examples = np.append(witnesses, negatives)
        cost = _SVM_COST * np.append(witness_counts, clean_counts[negatives])
        is_witness = np.arange(len(examples)) < len(witnesses)
        features = feature_map.embed(bags.words[examples])
        model = feature_map.machine(*fit_linear_svm(features, is_witness, cost))

        margins, prev_witnesses = model.margins(bags.words), witnesses
        witnesses, witness_counts = select_witnesses(margins)
        margin_violators = np.setdiff1d(
            clean_codes[margins[clean_codes] > -1], negatives
        )
        if (
            np.isin(witnesses, prev_witnesses).all()
            and (margins[margin_violators] < -0.5).all()
        ):
            return model
    warnings.warn(
        f"The toxicity model was still changing after {max_passes} passes.",
        stacklevel=3,
    )
    return model


def _initial_word_scores(bags: _BagOfWords, is_toxic: np.ndarray) -> np.ndarray:
    """Initialise each word's score to the highest smoothed toxic fraction among its n-grams."""
    windows = np.lib.stride_tricks.sliding_window_view(
        to_padded_bytes(bags.words), _NGRAM_LENGTH, axis=1
    )
    n_ngrams = np.maximum(np.strings.str_len(bags.words) + 3 - _NGRAM_LENGTH, 1)
    word_indices, offsets = np.nonzero(np.arange(windows.shape[1]) < n_ngrams[:, None])
    _, ngram_ids = np.unique(
        windows[word_indices, offsets] @ 256 ** np.arange(_NGRAM_LENGTH),
        return_inverse=True,
    )
    toxic_counts, total_counts = (
        np.bincount(
            ngram_ids, np.bincount(codes, minlength=len(bags.words))[word_indices]
        )
        for codes in (bags.codes[is_toxic], bags.codes)
    )
    scores = np.zeros(len(bags.words))
    np.maximum.at(
        scores,
        word_indices,
        (toxic_counts / (total_counts + _NGRAM_SMOOTHING))[ngram_ids],
    )
    return scores
