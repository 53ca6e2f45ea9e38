"""A word-level support vector machine (SVM) with a gap-weighted subsequence kernel.

Two words are similar if they share short subsequences, whose weights decay with each skipped
character (Lodhi et al., 2002). This keeps "idixot" and "idot" close to "idiot". The SVM is trained
on a Nystroem approximation built from landmark words (Williams and Seeger, 2001), then collapsed
into one weight per subsequence, so that inference does not depend on the landmarks.
A *phrase* is a sequence of adjacent words, concatenated without spaces and scored as one word.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from probelake.llm import arrays

_FEATURE_BITS = 21
_WORD_START, _WORD_END = 2, 3
_LETTER_BATCH_SIZE = 2**16
_WORD_BATCH_SIZE = 1024
_NEWTON_STEPS = 20

# Fixed-point unit for prefix sums, so that contributions from before a phrase cancel exactly.
_UNIT = 2.0**-24


@dataclass(frozen=True)
class SubsequenceKernel:
    """A gap-weighted subsequence kernel with hashed features.

    ``skips`` holds (subsequence length, maximum skipped characters) pairs. Each skipped character
    multiplies the subsequence's weight by ``decay``.
    """

    skips: tuple[tuple[int, int], ...] = ((3, 2), (4, 1), (5, 1), (6, 0))
    decay: float = 0.7

    @property
    def reach(self) -> int:
        """The maximum number of characters that a subsequence can span."""
        return max(map(sum, self.skips))

    def _patterns(self, chars: np.ndarray) -> Iterator[tuple[int, float, np.ndarray]]:
        """Yield each skip pattern's span, weight and feature ID at every start position."""
        padded = np.pad(chars, (0, self.reach))
        return self._patterns_in(
            [padded[step:][: len(chars)] for step in range(self.reach)]
        )

    def _patterns_in(
        self, columns: list[np.ndarray]
    ) -> Iterator[tuple[int, float, np.ndarray]]:
        """Yield the skip patterns that start in the first character column and end in any column."""
        max_skips = dict(self.skips)
        stack = [(1, 1, columns[0] * np.uint32(0x9E3779B1))]
        while stack:
            length, span, hashes = stack.pop()
            if span - length <= max_skips.get(length, -1):
                yield span, self.decay ** (span - length), hashes >> 32 - _FEATURE_BITS
            skip_budget = max(
                (limit for size, limit in self.skips if size > length), default=-1
            )
            for step in range(span, min(length + skip_budget + 1, len(columns))):
                next_hashes = ((hashes ^ hashes >> 15) + columns[step]) * 0x9E3779B1
                stack.append((length + 1, step + 1, next_hashes))

    def _norms(self, sizes: np.ndarray) -> np.ndarray:
        patterns = self._patterns(np.zeros(0, np.uint32))
        return np.sqrt(
            sum(w**2 * (sizes - span + 1).clip(0) for span, w, _ in patterns).clip(1)
        )

    def _spelled(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode words as code points with start and end markers.

        Returns the code points, word offsets, remaining word length at each position, and word
        norms. A norm depends only on the length, as it assumes that no subsequence occurs twice.
        """
        code_points, offsets = arrays.decode_code_points(words)
        markers = np.tile([_WORD_START, _WORD_END], len(words))
        chars = np.insert(code_points, np.repeat(offsets, 2)[1:-1], markers).view(
            np.uint32
        )
        sizes = np.diff(offsets) + 2
        remaining = (np.repeat(sizes, sizes) - arrays.ranges(0, sizes)).astype(np.int32)
        return chars, arrays.sizes_to_offsets(sizes), remaining, self._norms(sizes)

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, feature ID and normalized weight of each subsequence occurrence."""
        chars, offsets, remaining, norms = self._spelled(words)
        rows = arrays.offsets_to_row_indices(offsets)
        occurrences = [
            (
                rows[remaining >= span],
                features[remaining >= span],
                weight / norms[rows[remaining >= span]],
            )
            for span, weight, features in self._patterns(chars)
        ]
        return tuple(map(np.concatenate, zip(*occurrences)))

    def products(self, words: pa.Array, weight_table: np.ndarray) -> np.ndarray:
        """Return the inner product of each word's feature vector with ``weight_table``."""
        products = np.zeros(len(words))
        for batch in arrays.slice_texts_by_bytes(words, _LETTER_BATCH_SIZE * 2):
            chars, offsets, remaining, norms = self._spelled(words[batch])
            totals = np.zeros(len(chars), np.float32)
            for span, weight, features in self._patterns(chars):
                totals += weight_table.take(features) * (
                    (remaining >= span) * np.float32(weight)
                )
            products[batch] = arrays.row_sums(totals, offsets) / norms
        return products

    def _edges(
        self, chars: np.ndarray, boundaries: np.ndarray, weight_table: np.ndarray
    ) -> np.ndarray:
        """Return each word boundary's contribution as a phrase start and end, in units of ``_UNIT``.

        The two terms sum to the phrase's inner product, unless a subsequence spans both markers.
        """
        start, end = (
            np.full(len(boundaries), marker, np.uint32)
            for marker in (_WORD_START, _WORD_END)
        )
        before = [
            chars.take(boundaries + step, mode="clip")
            for step in range(1 - self.reach, 0)
        ]
        after = [
            chars.take(boundaries + step, mode="clip") for step in range(self.reach - 1)
        ]
        totals_by_span = defaultdict(int)
        marker_totals = np.zeros((2, len(boundaries)))
        for span, weight, features in self._patterns(chars):
            totals_by_span[span] += weight_table.take(features) * weight
        for _, weight, features in self._patterns_in([start, *after]):
            marker_totals[0] += weight_table.take(features) * weight
        for offset in range(self.reach):
            for span, weight, features in self._patterns_in([*before[offset:], end]):
                if offset + span == self.reach:
                    marker_totals[1] += weight_table.take(features) * weight
        contributions = (marker_totals / _UNIT).astype(np.int64)
        for span, totals in totals_by_span.items():
            prefix_sums = arrays.sizes_to_offsets((totals / _UNIT).astype(np.int64))
            contributions += -prefix_sums[boundaries], prefix_sums.take(
                boundaries - span + 1, mode="clip"
            )
        return contributions

    def _short_products(
        self, columns: list[np.ndarray], weight_table: np.ndarray
    ) -> np.ndarray:
        """Return unnormalized inner products for equal-length words given as character ``columns``."""
        start, end = (
            np.full_like(columns[0], marker) for marker in (_WORD_START, _WORD_END)
        )
        padded = [start, *columns, end]
        patterns = (
            pattern
            for i in range(len(padded))
            for pattern in self._patterns_in(padded[i:])
        )
        return sum(
            weight_table.take(features) * weight for _, weight, features in patterns
        )

    def best_phrases(
        self,
        chars: np.ndarray,
        boundaries: np.ndarray,
        counts: np.ndarray,
        weight_table: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inner product and word count of the top-scoring phrase starting at each word.

        ``boundaries`` holds the word offsets into ``chars``, and ``counts`` the maximum number of
        words per phrase. Each subsequence is looked up once, however many phrases contain it.
        """
        chars, offsets = chars.view(np.uint32), arrays.sizes_to_offsets(counts)
        start_terms, end_terms = self._edges(chars, boundaries, weight_table)
        stops = arrays.ranges(np.arange(len(counts)) + 1, counts)
        lengths = boundaries[stops] - np.repeat(boundaries[: len(counts)], counts)
        products = (
            np.repeat(start_terms[: len(counts)], counts) + end_terms[stops]
        ) * _UNIT
        short_indices = np.flatnonzero(lengths < self.reach - 1)
        for length in range(1, self.reach - 1):
            indices = short_indices[lengths[short_indices] == length]
            ends = boundaries[stops[indices]]
            columns = [chars[ends + step] for step in range(-length, 0)]
            products[indices] = self._short_products(columns, weight_table)
        products /= self._norms(np.arange(lengths.max() + 1) + 2)[lengths]
        maxima = np.maximum.reduceat(products, offsets[:-1])
        max_indices = np.flatnonzero(products == np.repeat(maxima, counts))
        return (
            maxima,
            max_indices[np.searchsorted(max_indices, offsets[:-1])] - offsets[:-1] + 1,
        )

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        columns, landmark_features, landmark_weights = self.features(landmarks)
        order = np.argsort(landmark_features, kind="stable")
        starts = np.append(arrays.find_run_starts(landmark_features[order]), len(order))
        index = pd.Index(landmark_features[order[starts[:-1]]])
        sizes = np.append(np.diff(starts), 0)
        matrix = np.zeros((len(words), len(landmarks)), np.float32)
        for batch in arrays.slice_texts_by_bytes(words, _LETTER_BATCH_SIZE // 4):
            rows, features, weights = self.features(words[batch])
            run_indices = index.get_indexer(features)
            match_counts = sizes[run_indices]
            matches = order[arrays.ranges(starts[run_indices], match_counts)]
            flat_indices = (
                np.repeat(rows, match_counts) * len(landmarks) + columns[matches]
            )
            values = np.repeat(weights, match_counts) * landmark_weights[matches]
            matrix[batch].flat = np.bincount(flat_indices, values, matrix[batch].size)
        return matrix


class WordSVM(NamedTuple):
    """A trained SVM. Margins are roughly >= 1 for positive words and <= -1 for negative words."""

    kernel: SubsequenceKernel
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        """Return a dense weight table indexed by feature ID."""
        weight_table = np.zeros(1 << _FEATURE_BITS, np.float32)
        weight_table[self.features] = self.weights
        return weight_table

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the decision function value for each word."""
        return self.kernel.products(words, self.table()) + self.bias


def _fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit linear SVM weights by minimizing ``|w|^2 + sum(cost * hinge^2)`` with Newton's method."""
    active = np.ones(len(features), bool)
    for _ in range(_NEWTON_STEPS):
        hessian = np.eye(features.shape[1])
        rhs = np.zeros(features.shape[1])
        for rows in np.array_split(
            np.flatnonzero(active), 1 + len(features) // _WORD_BATCH_SIZE
        ):
            weighted = features[rows] * costs[rows, None].astype(np.float32)
            hessian += weighted.T @ features[rows]
            rhs += labels[rows] @ weighted
        weights = np.linalg.solve(hessian, rhs)
        active, prev_active = (
            labels * (features @ weights.astype(np.float32)) < 1,
            active,
        )
        if (active == prev_active).all():
            break
    return weights


def train_svm(
    kernel: SubsequenceKernel,
    words: pa.Array,
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: pa.Array,
) -> WordSVM:
    """Train an SVM on ``words`` with ``labels`` of 1 or -1 and per-sample error ``costs``."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(landmarks, landmarks).astype(np.float64)
    )
    significant = eigenvalues > 1e-4 * eigenvalues.max()
    whitening = (
        eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])
    ).astype(np.float32)
    # The last column is a constant 1, so its weight is the bias.
    embeddings = np.ones((len(words), significant.sum() + 1), np.float32)
    for start in range(0, len(words), 4 * _WORD_BATCH_SIZE):
        batch = slice(start, start + 4 * _WORD_BATCH_SIZE)
        embeddings[batch, :-1] = kernel.matrix(words[batch], landmarks) @ whitening
    *weights, bias = _fit_squared_hinge(embeddings, labels, costs)
    landmark_indices, features, values = kernel.features(landmarks)
    weight_table = np.bincount(
        features, values * (whitening @ weights)[landmark_indices]
    )
    nonzero_ids = np.flatnonzero(weight_table).astype(np.int32)
    return WordSVM(
        kernel, nonzero_ids, weight_table[nonzero_ids].astype(np.float32), float(bias)
    )
