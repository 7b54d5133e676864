"""The gap-weighted subsequence kernel (Lodhi et al., 2002) on words, and its Nyström approximation.

Two words are similar if they share three-byte subsequences. Each occurrence is weighted by a factor
of `DECAY` per skipped byte, which makes the kernel robust to inserted letters. The start and end of
a word each count as one byte, and the kernel is normalised to 1 for identical words.

Words are passed as numpy arrays of dtype `WORD_DTYPE`: UTF-8 without zero bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

MAX_WORD_BYTES = 24
WORD_DTYPE = np.dtype(f"S{MAX_WORD_BYTES}")
DECAY = 0.6

_SUBSEQUENCES_PER_BATCH = 200_000


class NystroemFeatureMap:
    """Maps words to vectors whose inner products approximate the kernel.

    The approximation (Williams and Seeger, 2001) is exact when either word is a landmark.
    """

    def __init__(self, landmarks: np.ndarray) -> None:
        self._alphabet = _Alphabet.of(landmarks)
        batches = list(self._alphabet.subsequences(landmarks))
        self._codes = np.unique(
            np.concatenate([codes.ravel() for _, codes, _ in batches])
        )
        # Subsequences that occur in no landmark map to the last profile row, which stays zero.
        self._row_of = np.full(self._alphabet.size**3, -1, np.int32)
        self._row_of[self._codes] = np.arange(len(self._codes))
        self._profiles = np.zeros((len(self._codes) + 1, len(landmarks)), np.float32)
        for word_indices, codes, weights in batches:
            np.add.at(self._profiles, (self._row_of[codes], word_indices), weights)

        eigvals, eigvecs = np.linalg.eigh(self.kernel(landmarks).astype(float))
        significant = eigvals > 1e-4 * eigvals.max()
        self._whitening = (
            eigvecs[:, significant] / np.sqrt(eigvals[significant])
        ).astype(np.float32)

    def kernel(self, words: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between `words` and the landmarks."""
        kernel_matrix = np.zeros((len(words), self._profiles.shape[1]), np.float32)
        for word_indices, codes, weights in self._alphabet.subsequences(words):
            for word_idx, rows, row_weights in zip(
                word_indices, self._row_of[codes].T, weights.T
            ):
                is_shared = rows >= 0
                kernel_matrix[word_idx] = (
                    row_weights[is_shared] @ self._profiles[rows[is_shared]]
                )
        return kernel_matrix

    def embed(self, words: np.ndarray) -> np.ndarray:
        return self.kernel(words) @ self._whitening

    def machine(self, weights: np.ndarray, bias: float) -> KernelMachine:
        """Convert a linear model over `embed` features into one with a weight per subsequence."""
        row_weights = self._profiles @ (self._whitening @ weights)
        return KernelMachine(self._alphabet, row_weights[self._row_of], bias)


@dataclass(frozen=True)
class KernelMachine:
    """A weighted sum of landmark kernels. Evaluation cost is independent of the landmark count."""

    alphabet: _Alphabet
    weight_of_code: np.ndarray
    bias: float

    def margins(self, words: np.ndarray) -> np.ndarray:
        margins = np.full(len(words), self.bias)
        for word_indices, codes, weights in self.alphabet.subsequences(words):
            margins[word_indices] += np.einsum(
                "ij,ij->j", self.weight_of_code.take(codes), weights
            )
        return margins


@dataclass(frozen=True)
class _Alphabet:
    """Maps landmark bytes to symbols starting at 1. All other bytes map to 0 and never match."""

    symbol_of_byte: np.ndarray
    size: int

    @classmethod
    def of(cls, words: np.ndarray) -> _Alphabet:
        unique_bytes = np.unique(to_padded_bytes(words))
        symbol_of_byte = np.zeros(256, np.int32)
        symbol_of_byte[unique_bytes] = np.arange(1, len(unique_bytes) + 1)
        return cls(symbol_of_byte, len(unique_bytes) + 1)

    def subsequences(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (word indices, codes, weights) per batch of equal-length words, one column per word."""
        lengths = np.strings.str_len(words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            first, second, third, decay = _index_triples(length + 2)
            same_length_indices = np.flatnonzero(lengths == length)
            n_batches = (
                len(same_length_indices) * len(decay) // _SUBSEQUENCES_PER_BATCH + 1
            )
            for word_indices in np.array_split(same_length_indices, n_batches):
                word_bytes = np.ascontiguousarray(
                    to_padded_bytes(words[word_indices])[:, : length + 2].T
                )
                symbols = self.symbol_of_byte[word_bytes]
                codes = (symbols * self.size**2)[first] + (symbols * self.size)[second]
                codes += symbols[third]
                yield word_indices, codes, np.outer(
                    decay, _self_kernel(word_bytes) ** -0.5
                )


def to_padded_bytes(words: np.ndarray) -> np.ndarray:
    """Return one row of bytes per word, padded with one leading and at least one trailing zero."""
    padded = np.zeros((len(words), MAX_WORD_BYTES + 2), np.uint8)
    padded[:, 1:-1] = (
        words.astype(WORD_DTYPE).view(np.uint8).reshape(-1, MAX_WORD_BYTES)
    )
    return padded


@cache
def _index_triples(length: int) -> tuple[np.ndarray, ...]:
    first, second, third = np.array(list(combinations(range(length), 3))).T
    return first, second, third, (DECAY ** (third - first - 2)).astype(np.float32)


def _self_kernel(word_bytes: np.ndarray) -> np.ndarray:
    """Compute the unnormalised kernel of each word (column) with itself.

    Sums, over all matching middle bytes, the product of the weighted matches before and after.
    """
    length = len(word_bytes)
    gaps = np.subtract.outer(np.arange(length), np.arange(length)) - 1
    gap_weights = np.tril(DECAY**gaps, -1).astype(np.float32)
    matches = (word_bytes[:, None] == word_bytes).astype(np.float32)
    before, after = (
        weights @ (weights @ matches.reshape(length, -1)).reshape(matches.shape)
        for weights in (gap_weights, np.ascontiguousarray(gap_weights.T))
    )
    return np.einsum("ijk,ijk,ijk->k", matches, before, after)
