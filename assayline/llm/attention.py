"""A small causal self-attention language model, with forward and backward passes in NumPy.

A single attention head with a learned bias per position pair attends over a window of subword embeddings. The query
and key projections are fused into one matrix, and the value projection is folded into the feed-forward layer.
A two-level hierarchical softmax predicts the next subword's frequency class, then the subword within that class.
This gives a normalized distribution over the full vocabulary at the cost of a few dozen exponentials per token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from assayline.llm.ragged import lengths_to_bounds, ranges, segment_sums

Weights = dict[str, np.ndarray]

# Scores are clipped to this magnitude before a softmax, which is cheaper than subtracting their maximum.
_MAX_SCORE = 40

# The output layers compute base-2 logits because exp2 costs about half as much as exp.
_BITS_PER_NAT = 1 / math.log(2)

# Matmul block size, small enough to fit in the CPU cache and to keep BLAS from repacking its operands.
_COLUMNS_PER_PRODUCT = 896


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    Windows of ``window`` tokens start ``stride`` apart and predict the next token at their last ``stride`` positions.

    Each subword seen in training gets dedicated weights, limited to the ``symbols`` most frequent if set. All others
    share one out-of-vocabulary symbol, whose probability is split in proportion to their add-one smoothed counts.
    """

    window: int = 32
    stride: int = 16
    width: int = 16
    hidden: int = 32
    symbols: int | None = None
    classes: int = 32
    batch_windows: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("stride must lie between 1 and window")


class AttentionModel:
    """The model architecture and vocabulary mapping, built from the training ``counts`` of all subword ids."""

    def __init__(
        self, counts: np.ndarray, shape: Architecture = Architecture()
    ) -> None:
        self.shape = shape
        self.vocabulary_size = len(counts)
        self.padding = len(counts)
        top_ids = np.argsort(-counts, kind="stable")[
            : min(np.count_nonzero(counts), len(counts) - 1)
        ][: shape.symbols]
        self.symbol_of = np.full(len(counts) + 1, len(top_ids), np.intp)
        self.symbol_of[top_ids], self.symbol_of[self.padding] = (
            np.arange(len(top_ids)),
            len(top_ids) + 1,
        )
        self.frequencies = np.bincount(self.symbol_of[:-1], counts + 1)
        self.log_shares = np.append(
            np.log((counts + 1) / self.frequencies[self.symbol_of[:-1]]), 0
        )

        # Bin by equal square-root frequency mass so that frequent symbols fall into small classes.
        sqrt_freqs = np.sqrt(self.frequencies)
        bins = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs) / sqrt_freqs.sum() * shape.classes
        ).astype(int)
        _, class_starts, class_ids = np.unique(
            bins, return_index=True, return_inverse=True
        )
        self.class_bounds = np.append(class_starts, len(sqrt_freqs))
        self.class_of = class_ids.astype(np.int16)
        first_query = shape.window - shape.stride
        self.causal_mask = np.tri(
            shape.stride, shape.window, first_query, dtype=np.float32
        )
        packed_width = shape.width if shape.width % 2 else shape.width // 2
        self.embedding_cells = np.arange((len(sqrt_freqs) + 1) * packed_width).reshape(
            -1, packed_width
        )

    def initial_weights(self, seed: int = 0) -> Weights:
        """Initialize weights that predict the unigram distribution and attend mostly to the nearest tokens.

        The last column of each of the two output layers is its bias.
        """
        shape = self.shape
        rng = np.random.default_rng(seed)
        num_symbols = len(self.frequencies)
        distances = np.arange(shape.window - shape.stride, shape.window)[
            :, None
        ] - np.arange(shape.window)
        class_totals = np.bincount(self.class_of, self.frequencies)
        pad_width = ((0, 0), (shape.hidden, 0))
        weights = {
            "embedding": rng.normal(0, 0.3, (num_symbols + 1, shape.width)),
            "query": rng.normal(0, 0.1, (shape.width, shape.width)),
            "position": -0.7 * np.abs(distances - 1),
            "feed_forward": rng.normal(
                0, shape.width**-0.5, (2 * shape.width, shape.hidden)
            ),
            "class": np.pad(
                np.log(class_totals / class_totals.sum())[:, None], pad_width
            ),
            "symbol": np.pad(
                np.log(self.frequencies / class_totals[self.class_of])[:, None],
                pad_width,
            ),
        }
        return {name: values.astype(np.float32) for name, values in weights.items()}

    def windows(
        self, token_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of ``window + 1`` token ids and the bounds of each text's windows.

        Each token appears in the last ``stride`` positions of exactly one window. Texts are padded on both sides.
        """
        stride = self.shape.stride
        lengths = np.diff(bounds)
        left_padding = self.shape.window + 1 - stride
        window_counts = -(-lengths // stride)
        text_starts = lengths_to_bounds(left_padding + window_counts * stride)
        padded_ids = np.full(
            text_starts[-1] + self.shape.window + 1, self.padding, np.int32
        )
        padded_ids[ranges(text_starts[:-1] + left_padding, lengths)] = token_ids
        window_starts = np.repeat(text_starts[:-1], window_counts) + stride * ranges(
            0, window_counts
        )
        return sliding_window_view(padded_ids, self.shape.window + 1)[
            window_starts
        ], lengths_to_bounds(window_counts)

    def batches(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        return filter(
            len,
            np.array_split(
                windows, max(1, round(len(windows) / self.shape.batch_windows))
            ),
        )

    def log_probabilities(
        self, weights: Weights, token_ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each text."""
        windows, window_bounds = self.windows(token_ids, bounds)
        window_log_probs = [
            self.predict(weights, batch).sum(axis=1) for batch in self.batches(windows)
        ]
        return segment_sums(np.concatenate([[], *window_log_probs]), window_bounds)

    def predict(
        self, weights: Weights, windows: np.ndarray, gradients: Weights | None = None
    ) -> np.ndarray:
        """Return the log probabilities of each window's last ``stride`` tokens, with 0 for padding.

        If ``gradients`` is given, accumulate the gradient of the summed negative log-likelihood into it.
        """
        stride = self.shape.stride
        width = self.shape.width
        inputs = self.symbol_of.take(windows[:, :-1])
        target_ids = windows[:, -stride:].ravel().astype(np.intp)
        embeddings = weights["embedding"].take(inputs, axis=0)
        num_targets = len(target_ids)
        query_inputs, context = states = np.empty(
            (2, len(windows), stride, width), embeddings.dtype
        )
        query_inputs[:] = embeddings[:, -stride:]
        # Copy the keys: small matmuls take twice as long when the right operand is a transposed view.
        queries = query_inputs @ weights["query"]
        keys = embeddings.swapaxes(1, 2).copy()

        attention = queries @ keys
        attention += weights["position"]
        np.exp(_clip_in_place(attention), out=attention)
        attention *= self.causal_mask
        scale = 1 / (
            attention.reshape(num_targets, -1) @ np.ones_like(attention[0, 0])
        ).reshape(-1, stride, 1)
        np.matmul(attention, embeddings, out=context)
        context *= scale

        # Sort non-padding positions by target class so that each class needs a single matmul.
        targets = self.symbol_of.take(target_ids)
        valid_idx = np.flatnonzero(target_ids != self.padding)
        valid_idx = valid_idx.take(
            np.argsort(self.class_of.take(targets.take(valid_idx)), kind="stable")
        )
        sorted_states = (
            states.reshape(-1, width)
            .take(np.column_stack([valid_idx, valid_idx + num_targets]), axis=0)
            .reshape(-1, 2 * width)
        )
        symbol_log_probs, d_hidden = self._read_out(
            weights, sorted_states.T, targets.take(valid_idx), gradients
        )
        log_probs = self.log_shares.take(target_ids)
        log_probs[valid_idx] += symbol_log_probs

        if gradients is not None:
            # Restore the window order, mapping padding positions to an extra row of zeros.
            d_sorted_states = np.empty(
                (len(valid_idx) + 1, 2 * width), embeddings.dtype
            )
            inverse_idx = np.full(num_targets, len(valid_idx))
            _blockwise_matmul(weights["feed_forward"], d_hidden, d_sorted_states[:-1].T)
            d_sorted_states[-1], inverse_idx[valid_idx] = 0, np.arange(len(valid_idx))
            # Free arrays early so that their memory is reused while it is still in the CPU cache.
            del sorted_states, d_hidden
            d_states = d_sorted_states.reshape(-1, width).take(
                [2 * inverse_idx, 2 * inverse_idx + 1], axis=0
            )
            del d_sorted_states
            d_query_inputs, d_context = d_states.reshape(states.shape)
            d_context *= scale
            d_scores = d_context @ keys
            d_scores -= np.einsum("bqw,bqw->bq", d_context, context)[..., None]
            d_scores *= attention
            gradients["position"] += d_scores.sum(axis=0)
            d_queries = np.matmul(d_scores, embeddings, out=context)
            gradients["query"] += (query_inputs.swapaxes(1, 2) @ d_queries).sum(axis=0)
            d_query_inputs += np.matmul(
                d_queries, weights["query"].T.copy(), out=query_inputs
            )

            d_embeddings = np.matmul(d_scores.swapaxes(1, 2), queries, out=embeddings)
            del d_scores
            d_embeddings += attention.swapaxes(1, 2) @ d_context
            d_embeddings[:, -stride:] += d_query_inputs
            self._add_to_embedding(gradients["embedding"], inputs, d_embeddings)
        return log_probs.reshape(-1, stride)

    def _read_out(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        gradients: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, if ``gradients`` is given, the gradient of the ReLU input.

        Positions are stored as columns so that NumPy's inner loops run along the long axis of every array.
        """
        hidden = np.empty((self.shape.hidden + 1, len(targets)), states.dtype)
        _blockwise_matmul(weights["feed_forward"].T, states, hidden[:-1])
        hidden[-1] = 1
        np.maximum(hidden, np.zeros_like(hidden[-1]), out=hidden)

        classes = self.class_of.take(targets).astype(np.intp)
        d_class, d_symbol = (
            (gradients["class"], gradients["symbol"]) if gradients else (None, None)
        )
        class_log_probs, d_hidden = _softmax_log_probs(
            hidden, weights["class"], classes, d_class
        )
        in_class_log_probs, d_hidden_in_class = _grouped_softmax_log_probs(
            hidden, classes, weights["symbol"], self.class_bounds, targets, d_symbol
        )
        if gradients is not None:
            d_hidden += d_hidden_in_class
            d_hidden *= hidden[:-1] > 0
            _add_outer_products(gradients["feed_forward"].T, d_hidden, states)
        return class_log_probs + in_class_log_probs, d_hidden

    def _add_to_embedding(
        self, table: np.ndarray, symbols: np.ndarray, updates: np.ndarray
    ) -> None:
        """Scatter-add ``updates`` into ``table[symbols]``, accumulating over repeated symbols.

        For even widths, a complex view adds two columns at the cost of one.
        """
        dtype = (
            table.dtype if self.shape.width % 2 else np.result_type(table, np.complex64)
        )
        np.add.at(
            table.view(dtype).ravel(),
            self.embedding_cells.take(symbols, axis=0).ravel(),
            updates.view(dtype).ravel(),
        )


def flatten_weights(weights: Weights) -> np.ndarray:
    """Copy all weights into a single flat vector."""
    return np.concatenate(list(weights.values()), axis=None)


def unflatten_weights(weights: Weights, vector: np.ndarray) -> Weights:
    """Split a vector from :func:`flatten_weights` into views with the names and shapes of ``weights``."""
    parts = np.split(
        vector, lengths_to_bounds([values.size for values in weights.values()])[1:-1]
    )
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(weights.items(), parts)
    }


def _clip_in_place(scores: np.ndarray, limit: float = _MAX_SCORE) -> np.ndarray:
    """Clip ``scores`` in place and return it. Checking the range first is faster, as clipping is rarely needed."""
    if scores.max(initial=0) > limit or scores.min(initial=0) < -limit:
        scores.clip(-limit, limit, out=scores)
    return scores


def _exponentiate(base2_logits: np.ndarray, target_idx: np.ndarray) -> np.ndarray:
    """Clip and exponentiate base-2 logits in place, and return the target logits in nats."""
    target_logits = (
        _clip_in_place(base2_logits, _MAX_SCORE * _BITS_PER_NAT).take(target_idx)
        / _BITS_PER_NAT
    )
    np.exp2(base2_logits, out=base2_logits)
    return target_logits


def _column_blocks(num_columns: int) -> list[slice]:
    return [
        slice(start, start + _COLUMNS_PER_PRODUCT)
        for start in range(0, num_columns, _COLUMNS_PER_PRODUCT)
    ]


def _blockwise_matmul(
    left: np.ndarray, right: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``left @ right`` in column blocks."""
    out = np.empty((len(left), right.shape[1]), right.dtype) if out is None else out
    for cols in _column_blocks(right.shape[1]):
        np.matmul(left, right[:, cols], out=out[:, cols])
    return out


def _add_outer_products(total: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Compute ``total += left @ right.T`` in column blocks."""
    for cols in _column_blocks(left.shape[1]):
        total += left[:, cols] @ right[:, cols].T


def _softmax_log_probs(
    inputs: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    d_weights: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log probability of each input column's target under ``softmax(weights @ inputs)``.

    If ``d_weights`` is given, accumulate the weight gradient into it and also return the input gradient,
    excluding the last row, which is the constant bias input.
    """
    logits = _blockwise_matmul(_BITS_PER_NAT * weights, inputs)
    target_idx = targets * len(targets) + np.arange(len(targets))
    log_probs = _exponentiate(logits, target_idx)
    sum_exp = np.ones(len(weights), logits.dtype) @ logits
    log_probs -= np.log(sum_exp)
    if d_weights is None:
        return log_probs, None

    # Reuse the logits buffer for the gradient with respect to the logits.
    logits *= 1 / sum_exp
    logits.ravel()[target_idx] -= 1
    _add_outer_products(d_weights, logits, inputs)
    return log_probs, _blockwise_matmul(weights[:, :-1].T, logits)


def _grouped_softmax_log_probs(
    inputs: np.ndarray,
    groups: np.ndarray,
    weights: np.ndarray,
    row_bounds: np.ndarray,
    targets: np.ndarray,
    d_weights: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Like :func:`_softmax_log_probs`, but each group uses its own range of rows in ``weights``.

    Input columns must be sorted by ascending ``groups``. The logits of all groups share one flat buffer.
    """
    group_sizes = np.bincount(groups, minlength=len(row_bounds) - 1)
    block_sizes = group_sizes * (row_bounds[1:] - row_bounds[:-1])
    group_starts = group_sizes.cumsum() - group_sizes
    offsets = block_sizes.cumsum() - block_sizes
    base_idx = offsets - row_bounds[:-1] * group_sizes - group_starts
    target_idx = (
        base_idx.take(groups)
        + targets * group_sizes.take(groups)
        + np.arange(len(groups))
    )
    logits = np.empty(offsets[-1] + block_sizes[-1], inputs.dtype)
    sum_exp = np.empty(len(groups), inputs.dtype)
    layout = zip(
        group_starts.tolist(),
        group_sizes.tolist(),
        offsets.tolist(),
        pairwise(row_bounds.tolist()),
    )
    blocks = [
        (
            slice(start, start + size),
            slice(low, high),
            logits[offset : offset + size * (high - low)].reshape(-1, size),
        )
        for start, size, offset, (low, high) in layout
        if size
    ]
    base2_weights = _BITS_PER_NAT * weights
    for cols, rows, block in blocks:
        np.matmul(base2_weights[rows], inputs[:, cols], out=block)
    log_probs = _exponentiate(logits, target_idx)
    ones = np.ones(len(weights), logits.dtype)
    for cols, rows, block in blocks:
        ones[rows].dot(block, out=sum_exp[cols])
    log_probs -= np.log(sum_exp)
    if d_weights is None:
        return log_probs, None

    # The logit gradient is this buffer divided by sum_exp; the division is applied to all groups at once.
    logits[target_idx] -= sum_exp
    scale = 1 / sum_exp
    scaled_inputs = (inputs * scale).T
    d_inputs = np.empty_like(inputs[:-1])
    d_weights_batch = np.zeros_like(weights)
    for cols, rows, block in blocks:
        np.matmul(block, scaled_inputs[cols], out=d_weights_batch[rows])
        np.matmul(weights[rows, :-1].T, block, out=d_inputs[:, cols])
    d_weights += d_weights_batch
    d_inputs *= scale
    return log_probs, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates its own copy of the weights, one batch per step."""

    def __init__(
        self, model: AttentionModel, weights: Weights, learning_rate: float
    ) -> None:
        self.model = model
        self.rate = learning_rate
        self.steps = 0
        self._values = flatten_weights(weights)
        self._gradient, self._mean, self._square = np.zeros(
            (3, len(self._values)), self._values.dtype
        )
        self.weights, self._gradients = unflatten_weights(
            weights, self._values
        ), unflatten_weights(weights, self._gradient)

    def step(self, windows: np.ndarray) -> None:
        gradient = self._gradient
        first_moment = self._mean
        second_moment = self._square
        # Reset to a tiny nonzero value so that the moments of unused symbols do not decay into slow subnormal floats.
        gradient.fill(1e-15)
        self.model.predict(self.weights, windows, self._gradients)
        self.steps += 1
        # The moments are stored as exponentially decayed sums, since the factors 1 - 0.9 and sqrt(1 - 0.99) cancel.
        step_size = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        first_moment *= 0.9
        first_moment += gradient
        second_moment *= 0.99
        second_moment += np.square(gradient, out=gradient)
        second_moment += 1e-4
        update = np.divide(
            first_moment, np.sqrt(second_moment, out=gradient), out=gradient
        )
        self._values -= np.multiply(update, step_size, out=update)
