"""A small causal self-attention language model with manual backpropagation in NumPy.

One attention layer with a learned relative position bias and one feed-forward layer, both residual,
feed a hierarchical softmax that predicts a frequency class, then a token within it (Goodman, 2001).
This keeps the cost per token far below that of a full softmax, which corpus-scale scoring requires.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from probelake.llm import arrays

Weights = dict[str, np.ndarray]

# Clip logits to this magnitude to prevent overflow in exp().
_LOGIT_CLIP = 30

# Layer passes are sized to fit the CPU cache. Per-class softmaxes use larger chunks to amortize
# call overhead.
_WINDOWS_PER_PASS = 128
_WINDOW_CHUNK_SIZE = 2048

# An Adam step touches each weight about a dozen times, so it also runs in cache-sized chunks.
_WEIGHT_CHUNK_SIZE = 2**14


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Each ``window`` predicts the next token at its last ``stride`` positions.

    Consecutive windows overlap by ``window - stride`` tokens, which serve as context only.
    """

    width: int = 32
    hidden: int = 64
    window: int = 24
    stride: int = 16


class _ForwardCache(NamedTuple):
    """Activations for a batch of windows, cached for the backward pass."""

    inputs: np.ndarray
    embedded: np.ndarray
    keys: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    states: np.ndarray


class _SoftmaxGroups(NamedTuple):
    """Grouped softmaxes over the ``name`` weights, with each state's target id in ``wanted``.

    ``runs`` pairs each slice of states with its slice of candidate outputs. ``cells`` holds each
    target's flat index in its group's logit matrix, which has shape (candidates, states).
    """

    name: str
    runs: list[tuple[slice, slice]]
    wanted: np.ndarray
    cells: np.ndarray


def make_minibatches(
    num_windows: int, steps: int, batch: int, seed: int
) -> list[np.ndarray]:
    """Shuffle all window indices into ``steps`` minibatches, repeating to reach ``batch`` each."""
    rng = np.random.default_rng(seed)
    num_samples = max(num_windows, steps * batch)
    permutations = rng.permuted(
        np.tile(np.arange(num_windows), (-(-num_samples // num_windows), 1)), axis=1
    )
    return np.array_split(permutations.ravel()[:num_samples], steps)


def _transpose_last_axes(matrices: np.ndarray) -> np.ndarray:
    """Swap the last two axes into a contiguous copy. Small matmuls are much slower on a view."""
    return np.ascontiguousarray(matrices.swapaxes(-1, -2))


def _sum_last_axis(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis using a matrix-vector product, which is fast even for short rows."""
    size = values.shape[-1]
    return (values.reshape(-1, size) @ np.ones(size, values.dtype)).reshape(
        values.shape[:-1]
    )


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_LOGIT_CLIP, _LOGIT_CLIP, out=logits), out=logits)


def _offsets_to_slices(offsets: np.ndarray) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(offsets.tolist())]


def _view_as_complex(rows: np.ndarray) -> np.ndarray:
    """View even-width rows as complex numbers so that each addition covers two columns."""
    return rows if rows.shape[-1] % 2 else rows.view(np.result_type(rows, np.complex64))


def _adam_step(state: np.ndarray, step_size: float) -> None:
    """Apply one Adam update in place and zero the gradients.

    The rows of ``state`` are the weights, gradients, first moments and second moments.
    """
    for start in range(0, state.shape[1], _WEIGHT_CHUNK_SIZE):
        weights, grad, first_moment, second_moment = state[
            :, start : start + _WEIGHT_CHUNK_SIZE
        ]
        # A tiny offset keeps the moments of unused weights from decaying into slow denormals.
        grad += 1e-15
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad * grad - second_moment)
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
        grad.fill(0)


@dataclass(frozen=True)
class AttentionModel:
    """A language model over frequency-ranked token ids, which ``bounds`` splits into classes.

    The ``end`` token marks the end of every text and also serves as left padding.
    """

    architecture: Architecture
    bounds: np.ndarray
    end: int
    weights: Weights

    @classmethod
    def start(
        cls, counts: np.ndarray, eos_id: int, arch: Architecture
    ) -> "AttentionModel":
        """Initialize as a unigram model from ``counts``, which must be positive and descending."""
        cumulative_mass = arrays.sizes_to_offsets(
            np.ceil(np.sqrt(counts)).astype(np.int64)
        )
        num_classes = int(np.ceil(np.sqrt(len(counts) / 2)))
        bounds = np.unique(
            np.searchsorted(
                cumulative_mass, np.linspace(0, cumulative_mass[-1], num_classes + 1)
            )
        )
        class_counts = np.add.reduceat(counts, bounds[:-1])
        rng = np.random.default_rng(0)

        def init_matrix(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(fan_in), (fan_in, fan_out))

        weights = {
            "embedding": rng.normal(0, 0.3, (len(counts), arch.width)),
            "distance": np.append(-2.0, -1.0 * np.arange(arch.window - 1).clip(max=6)),
            "query": init_matrix(arch.width, arch.width) / 4,
            "value": init_matrix(arch.width, arch.width),
            "expand": init_matrix(arch.width, arch.hidden),
            "contract": init_matrix(arch.hidden, arch.width),
            "class": np.zeros((len(class_counts), arch.width)),
            "class_bias": np.log(class_counts / class_counts.sum()),
            "token": np.zeros((len(counts), arch.width)),
            "token_bias": np.log(counts / np.repeat(class_counts, np.diff(bounds))),
        }
        return cls(
            arch, bounds, eos_id, {name: np.float32(w) for name, w in weights.items()}
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def with_flat(self, flat: np.ndarray) -> "AttentionModel":
        """Return a copy of the model whose weights are views into ``flat``."""
        parts = np.split(flat, np.cumsum([w.size for w in self.weights.values()])[:-1])
        named_parts = zip(self.weights.items(), parts)
        reshaped = {name: part.reshape(old.shape) for (name, old), part in named_parts}
        return replace(self, weights=reshaped)

    def windows(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split texts into sliding windows that predict each token, and the end token, once.

        Returns each window's tokens plus the next token, the number of non-padding targets per
        window, and the offsets of each text's windows.
        """
        window = self.architecture.window
        stride = self.architecture.stride
        left_pad = window - stride + 1
        lengths = np.diff(offsets)
        window_counts = lengths // stride + 1
        starts = arrays.sizes_to_offsets(left_pad + window_counts * stride)
        padded = np.full(starts[-1], self.end, np.int32)
        padded[arrays.ranges(starts[:-1] + left_pad, lengths)] = tokens
        positions = arrays.ranges(0, window_counts) * stride
        windows = sliding_window_view(padded, window + 1)[
            np.repeat(starts[:-1], window_counts) + positions
        ]
        target_counts = (np.repeat(lengths + 1, window_counts) - positions).clip(
            max=stride
        )
        return windows, target_counts, arrays.sizes_to_offsets(window_counts)

    @cached_property
    def _distances(self) -> np.ndarray:
        """Relative positions (query minus key), with shape (stride, window)."""
        positions = np.arange(self.architecture.window)
        return positions[-self.architecture.stride :, None] - positions

    @cached_property
    def _classes(self) -> np.ndarray:
        """The frequency class of each token."""
        return arrays.offsets_to_row_indices(self.bounds).astype(
            np.min_scalar_type(len(self.bounds))
        )

    @cached_property
    def _embedding_cells(self) -> np.ndarray:
        """Flat indices of each token's row in the complex view of the embedding matrix."""
        packed = _view_as_complex(self.weights["embedding"])
        return np.arange(packed.size).reshape(packed.shape)

    @cached_property
    def _floor(self) -> np.ndarray:
        """Zeros for one pass's ReLU. ``np.maximum`` is faster with an array than with a scalar."""
        arch = self.architecture
        dtype = self.weights["expand"].dtype
        return np.zeros((_WINDOWS_PER_PASS * arch.stride, arch.hidden), dtype)

    def _queries(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query vectors of the unique ``tokens`` and each token's index into them."""
        embedding = self.weights["embedding"]
        is_present = np.zeros(len(embedding), bool)
        is_present[tokens] = True
        unique_ids = np.flatnonzero(is_present)
        id_to_row = np.empty(len(embedding), np.int64)
        id_to_row[unique_ids] = np.arange(len(unique_ids))
        return embedding.take(unique_ids, axis=0) @ self.weights[
            "query"
        ], id_to_row.take(tokens)

    def _forward(
        self,
        inputs: np.ndarray,
        queries: np.ndarray,
        position_weights: np.ndarray,
        states: np.ndarray,
    ) -> _ForwardCache:
        w, arch = self.weights, self.architecture
        embedded = w["embedding"].take(inputs, axis=0)
        query_inputs = embedded[:, -arch.stride :].reshape(-1, arch.width)
        keys = _transpose_last_axes(embedded)
        attention = _clipped_exp(queries @ keys)
        attention *= position_weights
        attention /= _sum_last_axis(attention)[..., None]
        context = (attention @ embedded).reshape(-1, arch.width)
        residual = context @ w["value"]
        residual += query_inputs
        hidden = residual @ w["expand"]
        np.maximum(hidden, self._floor[: len(hidden)], out=hidden)
        np.matmul(hidden, w["contract"], out=states)
        states += residual
        attention_cache = (
            inputs,
            embedded,
            keys,
            query_inputs,
            queries,
            attention,
            context,
        )
        return _ForwardCache(*attention_cache, residual, hidden, states)

    def _passes(
        self, windows: np.ndarray, states: np.ndarray
    ) -> Iterator[tuple[slice, _ForwardCache]]:
        """Fill ``states`` with chunked forward passes, yielding each slice and its activations."""
        stride = self.architecture.stride
        distances = self._distances
        position_weights = (distances >= 0) * np.exp(
            self.weights["distance"][distances]
        )
        unique_queries, query_indices = self._queries(
            windows[:, -stride - 1 : -1].astype(np.int64)
        )
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            end = start + _WINDOWS_PER_PASS
            chunk = slice(start * stride, end * stride)
            queries = unique_queries.take(query_indices[start:end], axis=0)
            yield chunk, self._forward(
                windows[start:end, :-1], queries, position_weights, states[chunk]
            )

    def _targets(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened targets, their classes and an uninitialized hidden state buffer."""
        targets = windows[:, -self.architecture.stride :].astype(np.int64).ravel()
        states = np.empty(
            (len(targets), self.architecture.width), self.weights["class"].dtype
        )
        return targets, self._classes.take(targets), states

    def _among_classes(self, classes: np.ndarray) -> _SoftmaxGroups:
        targets = classes.astype(np.int64)
        flat_indices = targets * len(targets) + np.arange(len(targets))
        return _SoftmaxGroups(
            "class", [(slice(None), slice(None))], targets, flat_indices
        )

    def _by_class(
        self, targets: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, _SoftmaxGroups]:
        """Return the indices that sort targets by class, and the within-class softmax groups."""
        order = np.argsort(classes, kind="stable")
        sizes = np.bincount(classes)
        sorted_targets = targets.take(order)
        starts = arrays.sizes_to_offsets(sizes)
        base_offsets = self.bounds[: len(sizes)] * sizes
        flat_indices = sorted_targets * sizes.repeat(sizes) + arrays.ranges(
            -base_offsets, sizes
        )
        group_slices = zip(_offsets_to_slices(starts), _offsets_to_slices(self.bounds))
        return order, _SoftmaxGroups(
            "token", list(compress(group_slices, sizes)), sorted_targets, flat_indices
        )

    def _chances(self, groups: _SoftmaxGroups, states: np.ndarray) -> np.ndarray:
        """Return the softmax probability of each state's target."""
        name, group_slices, targets, flat_indices = groups
        weights = self.weights[name]
        priors = np.exp(self.weights[f"{name}_bias"])
        target_scores, normalizers = np.empty((2, len(states)), states.dtype)
        for rows, candidates in group_slices:
            scores = _clipped_exp(weights[candidates] @ states[rows].T)
            target_scores[rows], normalizers[rows] = (
                scores.take(flat_indices[rows]),
                priors[candidates] @ scores,
            )
        return target_scores * priors.take(targets) / normalizers

    def window_log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probabilities of each window's ``stride`` targets."""
        targets, classes, states = self._targets(windows)
        probs = np.empty((2, len(targets)), states.dtype)
        for chunk, cache in self._passes(windows, states):
            probs[0, chunk] = self._chances(
                self._among_classes(classes[chunk]), cache.states
            )
        order, groups = self._by_class(targets, classes)
        probs[1][order] = self._chances(groups, states.take(order, axis=0))
        return np.log(probs).sum(axis=0).reshape(len(windows), self.architecture.stride)

    def log10_probabilities(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each text, including its end token."""
        windows, target_counts, window_offsets = self.windows(tokens, offsets)
        log_probs = np.zeros(len(windows))
        for start in range(0, len(windows), _WINDOW_CHUNK_SIZE):
            batch = slice(start, start + _WINDOW_CHUNK_SIZE)
            mask = np.arange(self.architecture.stride) < target_counts[batch, None]
            log_probs[batch] = (
                self.window_log_probabilities(windows[batch]) * mask
            ).sum(axis=1)
        return arrays.row_sums(log_probs, window_offsets) / np.log(10)

    def _choice_slopes(
        self,
        grads: Weights,
        groups: _SoftmaxGroups,
        states: np.ndarray,
        loss_weights: np.ndarray,
    ) -> np.ndarray:
        """Accumulate softmax gradients into ``grads``; overwrite ``states`` with their gradient."""
        name, group_slices, targets, flat_indices = groups
        priors = np.exp(self.weights[f"{name}_bias"])
        target_terms = loss_weights / priors.take(targets)
        ones = np.ones(len(states), states.dtype)
        for rows, candidates in group_slices:
            weights = self.weights[name][candidates]
            group_states = states[rows]
            prior = priors[candidates]
            # Apply the priors to the small matrices below to avoid scaling this large one.
            errors = _clipped_exp(weights @ group_states.T)
            errors *= loss_weights[rows] / (prior @ errors)
            np.subtract.at(errors.ravel(), flat_indices[rows], target_terms[rows])
            grads[name][candidates] += prior[:, None] * (errors @ group_states)
            grads[f"{name}_bias"][candidates] += prior * (errors @ ones[rows])
            np.matmul(errors.T, prior[:, None] * weights, out=group_states)
        return states

    def _backward(
        self, grads: Weights, cache: _ForwardCache, d_states: np.ndarray
    ) -> None:
        """Backpropagate ``d_states`` through the layers, accumulating into ``grads``."""
        w, arch = self.weights, self.architecture
        d_hidden = d_states @ _transpose_last_axes(w["contract"])
        d_hidden *= cache.hidden > 0
        d_residual = d_hidden @ _transpose_last_axes(w["expand"])
        d_residual += d_states
        grads["contract"] += (d_states.T @ cache.hidden).T
        grads["expand"] += cache.mixed.T @ d_hidden
        grads["value"] += cache.context.T @ d_residual

        d_context = (d_residual @ _transpose_last_axes(w["value"])).reshape(
            cache.queries.shape
        )
        d_logits = d_context @ cache.keys
        d_logits *= cache.attention
        d_logits -= cache.attention * _sum_last_axis(d_logits)[..., None]
        np.add.at(
            grads["distance"], self._distances.ravel(), d_logits.sum(axis=0).ravel()
        )
        d_queries = (d_logits @ cache.embedded).reshape(-1, arch.width)
        grads["query"] += cache.current.T @ d_queries

        d_embedded = cache.attention.transpose(0, 2, 1) @ d_context
        d_embedded += d_logits.transpose(0, 2, 1) @ cache.queries
        d_residual += d_queries @ _transpose_last_axes(w["query"])
        d_embedded[:, -arch.stride :] += d_residual.reshape(d_context.shape)
        flat_indices = self._embedding_cells.take(cache.inputs, axis=0)
        np.add.at(
            _view_as_complex(grads["embedding"]).ravel(),
            flat_indices.ravel(),
            _view_as_complex(d_embedded).ravel(),
        )

    def _add_gradients(
        self, grads: Weights, windows: np.ndarray, target_counts: np.ndarray
    ) -> None:
        mask = np.arange(self.architecture.stride) < target_counts[:, None]
        loss_weights = mask.ravel() / np.float32(target_counts.sum())
        targets, classes, states = self._targets(windows)
        passes = list(self._passes(windows, states))
        order, groups = self._by_class(targets, classes)
        d_sorted_states = self._choice_slopes(
            grads, groups, states.take(order, axis=0), loss_weights.take(order)
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        for chunk, cache in passes:
            groups = self._among_classes(classes[chunk])
            d_states = self._choice_slopes(
                grads, groups, cache.states, loss_weights[chunk]
            )
            d_states += d_sorted_states.take(inverse_order[chunk], axis=0)
            self._backward(grads, cache, d_states)

    def gradients(self, windows: np.ndarray, target_counts: np.ndarray) -> Weights:
        """Return the gradients of the mean negative log-likelihood over non-padding targets."""
        grads = self.with_flat(np.zeros_like(self.flat())).weights
        self._add_gradients(grads, windows, target_counts)
        return grads

    def trained(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        learning_rates: np.ndarray,
        batch: int,
        seed: int,
    ) -> "AttentionModel":
        """Return a copy trained for one Adam step per learning rate, covering every window."""
        windows, target_counts, _ = self.windows(tokens, offsets)
        batches = make_minibatches(len(windows), len(learning_rates), batch, seed)
        state = np.pad(self.flat()[None], ((0, 3), (0, 0)))
        model = self.with_flat(state[0])
        grads = self.with_flat(state[1]).weights
        for step, (lr, indices) in enumerate(zip(learning_rates.tolist(), batches), 1):
            model._add_gradients(
                grads, windows.take(indices, axis=0), target_counts.take(indices)
            )
            _adam_step(state, lr * (1 - 0.99**step) ** 0.5)
        return self.with_flat(model.flat())
