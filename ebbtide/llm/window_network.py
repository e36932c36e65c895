"""A small neural network that predicts a masked token from its left and right context.

Each window position has its own embeddings; their sum passes through ``tanh``. The output softmax is factored
into a class and a member of that class (Goodman, 2001). Larger vocabularies use hierarchical softmax to split the
members recursively (Morin and Bengio, 2005), so each doubling adds one binary decision per prediction. All weights
are stored in one flat vector, which Spark can partition and average.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ebbtide.llm.arrays import lengths_to_offsets, find_runs
from ebbtide.llm.weights import RowCache

# Small enough for a batch's arrays to stay in the CPU cache.
_SCORE_BATCH_SIZE = 1 << 11
# With at least this many examples per target, one matmul per target is cheaper than copying its weights per example.
_SHARED_PATH_EXAMPLES = 32
# Up to this magnitude, exponentiated logits and their sums stay within the normal float32 range.
_MAX_UNSHIFTED_LOGIT = 70


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: ``radius`` context tokens per side, ``hidden`` units and ``classes**2 + splits`` tokens.

    The class members are the roots of a binary forest and are numbered first. Node ``i < splits`` has children
    ``roots + 2 * i`` and ``roots + 2 * i + 1``, and token ``t`` is leaf ``splits + t``.
    """

    radius: int = 2
    hidden: int = 24
    classes: int = 64
    splits: int = 0

    @property
    def roots(self) -> int:
        return self.classes**2

    @property
    def tokens(self) -> int:
        return self.roots + self.splits

    @property
    def levels(self) -> int:
        """The maximum number of binary decisions from a root to a token."""
        return ((2 * self.tokens - 1) // self.roots).bit_length() - 1

    @property
    def padding(self) -> int:
        """The padding token id, used for positions beyond either end of a document."""
        return self.tokens

    @property
    def layers(self) -> list[tuple[int, ...]]:
        input_shape = (2 * self.radius, self.tokens + 1, self.hidden)
        output_shape = (self.classes, self.hidden + 1)
        return [
            input_shape,
            output_shape,
            (self.classes, *output_shape),
            (self.splits, self.hidden + 1),
        ]

    @property
    def size(self) -> int:
        return sum(map(math.prod, self.layers))


class _DecisionPaths(NamedTuple):
    """The tree path to each target, with one row per level and one column per example.

    ``signs`` is 1 for the second child of a split, -1 for the first, and 0 where a path is one level shorter.
    ``logits`` are the log-odds of the second child.
    """

    rows: np.ndarray
    weights: np.ndarray
    signs: np.ndarray
    logits: np.ndarray


class _ForwardPass(NamedTuple):
    """Forward pass outputs, sorted by class. Each example is a row of ``hidden`` and a column of the logits."""

    order: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    class_columns: dict[int, slice]
    input_rows: np.ndarray
    hidden: np.ndarray
    class_logits: np.ndarray
    member_logits: np.ndarray
    decisions: _DecisionPaths


class WindowNetwork:
    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None):
        self.shape = shape
        self.weights = np.zeros(shape.size, np.float32) if weights is None else weights
        input_weights, output_weights = np.split(
            self.weights, [math.prod(shape.layers[0])]
        )
        self.tables = input_weights.reshape(-1, shape.hidden), output_weights.reshape(
            -1, shape.hidden + 1
        )
        self._first_split = shape.classes + shape.roots

    @property
    def to_class(self) -> np.ndarray:
        return self.tables[1][: self.shape.classes]

    @property
    def to_member(self) -> np.ndarray:
        return self.tables[1][self.shape.classes : self._first_split].reshape(
            self.shape.layers[2]
        )

    @classmethod
    def for_training(cls, shape: NetworkShape, weights: np.ndarray) -> WindowNetwork:
        """Create a network whose ``tables`` copy rows on first access, leaving ``weights`` unmodified."""
        network = cls(shape, weights)
        input_table, output_table = network.tables
        network.tables = RowCache(input_table), RowCache(
            output_table, network._first_split
        )
        return network

    @classmethod
    def untrained(
        cls,
        shape: NetworkShape,
        token_counts: np.ndarray,
        seed: int,
        zero_buffer: np.ndarray | None = None,
    ) -> WindowNetwork:
        """Initialize a network that ignores the context and predicts the unigram distribution of ``token_counts``.

        The weights are written to ``zero_buffer``, if given.
        """
        network = cls(shape, zero_buffer)
        rng = np.random.default_rng(seed)
        node_counts = np.concatenate((np.zeros(shape.splits), token_counts + 0.5))
        stop = shape.splits
        child_counts = node_counts[shape.roots :].reshape(-1, 2)
        while stop:
            start = max(0, (stop - shape.roots + 1) // 2)
            node_counts[start:stop] = child_counts[start:stop].sum(axis=1)
            stop = start
        network.tables[1][network._first_split :, -1] = np.log(
            child_counts[:, 1] / child_counts[:, 0]
        )
        member_counts = node_counts[: shape.roots].reshape(shape.classes, -1)
        for layer, counts in (
            (network.to_class, member_counts.sum(axis=1)),
            (network.to_member, member_counts),
        ):
            layer[:] = rng.normal(0, shape.hidden**-0.5, layer.shape)
            layer[..., -1] = np.log(counts / counts.sum(axis=-1, keepdims=True))
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return ``ln P(target | context)`` for each example. ``contexts`` has one row per window position.

        Examples are processed in target order so that each batch reads only a few of the output weights.
        """
        leaves, roots = self._locate(targets)
        # Pad shorter paths by one level so that sorting by path also sorts by class.
        path_keys = leaves << (leaves >> self.shape.levels < self.shape.roots)
        _, order = _sort_with_indices(path_keys)
        leaves = leaves.take(order)
        roots = roots.take(order)
        classes = roots // self.shape.classes
        members = roots - classes * self.shape.classes
        input_rows = self._input_rows(contexts, order)
        # Hidden activations are in [-1, 1], so the L1 norms of the weight rows bound the logits.
        subtract_max = (
            np.abs(self.tables[1][: self._first_split]).sum(axis=1).max()
            > _MAX_UNSHIFTED_LOGIT
        )
        result = np.empty(len(targets))
        for start in range(0, len(targets), _SCORE_BATCH_SIZE):
            batch = slice(start, start + _SCORE_BATCH_SIZE)
            hidden = self._hidden(input_rows[:, batch])
            log_probs = _log_softmax(
                self.to_class @ hidden.T, classes[batch], subtract_max
            )
            log_probs += _log_softmax(
                self._member_logits(_slices_by_key(classes[batch]), hidden),
                members[batch],
                subtract_max,
            )
            result[order[batch]] = log_probs + self._log_decisions(
                leaves[batch], hidden
            )
        return result

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood, in the same layout as ``weights``."""
        grad_network = WindowNetwork(self.shape, np.zeros_like(self.weights))
        for table, (rows, values) in zip(
            grad_network.tables, self.sparse_gradient(contexts, targets)
        ):
            table[rows] = values
        return grad_network.weights

    def sparse_gradient(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of ``tables``, return the unique row indices used by the examples and their gradients."""
        forward = self._forward(contexts, targets)
        example_indices = np.arange(len(targets))
        hidden, (split_rows, split_weights, signs, logits) = (
            forward.hidden,
            forward.decisions,
        )
        class_errors = _softmax(forward.class_logits)
        member_errors = _softmax(forward.member_logits)
        class_errors[forward.classes, example_indices] -= 1
        member_errors[forward.members, example_indices] -= 1
        split_errors = (np.abs(signs) * np.tanh(logits / 2) - signs) / 2

        layer_grads = [class_errors @ hidden]
        hidden_errors = class_errors.T @ self.to_class
        member_weights = self.to_member
        for class_id, class_slice in forward.class_columns.items():
            layer_grads.append(member_errors[:, class_slice] @ hidden[class_slice])
            hidden_errors[class_slice] += (
                member_errors[:, class_slice].T @ member_weights[class_id]
            )
        layers = np.array([-1, *forward.class_columns]) + 1
        layer_rows = (
            layers[:, None] * self.shape.classes + np.arange(self.shape.classes)
        ).ravel()
        split_rows, split_grads = _sum_by_row(split_rows, hidden, split_errors)
        hidden_errors += np.einsum("li,lij->ij", split_errors, split_weights)

        hidden_errors *= 1 - hidden**2
        input_grads = _sum_by_row(
            forward.input_rows, np.ascontiguousarray(hidden_errors[:, :-1])
        )
        return [
            input_grads,
            (
                np.concatenate((layer_rows, split_rows)),
                np.concatenate((*layer_grads, split_grads)),
            ),
        ]

    def _forward(self, contexts: np.ndarray, targets: np.ndarray) -> _ForwardPass:
        leaves, roots = self._locate(targets)
        classes, order = _sort_with_indices(roots // self.shape.classes)
        members = roots.take(order) - classes * self.shape.classes
        class_columns = _slices_by_key(classes)
        input_rows = self._input_rows(contexts, order)
        hidden = self._hidden(input_rows)
        class_logits = self.to_class @ hidden.T
        member_logits = self._member_logits(class_columns, hidden)
        decisions = self._decide(leaves.take(order), hidden)
        return _ForwardPass(
            order,
            classes,
            members,
            class_columns,
            input_rows,
            hidden,
            class_logits,
            member_logits,
            decisions,
        )

    def _locate(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each target's leaf and root. Leaf ids are offset by the root count, so a parent is ``child // 2``."""
        shape = self.shape
        leaves = targets + self.shape.tokens
        return (
            leaves,
            (leaves >> (shape.levels - (leaves >> shape.levels < shape.roots)))
            - shape.roots,
        )

    def _input_rows(self, contexts: np.ndarray, order: np.ndarray) -> np.ndarray:
        return contexts.take(order, axis=1) + np.arange(len(contexts))[:, None] * (
            self.shape.tokens + 1
        )

    def _hidden(self, input_rows: np.ndarray) -> np.ndarray:
        """Compute the hidden activations, appending a constant 1 for the output biases."""
        embedding_sum = self.tables[0].take(input_rows[0], axis=0)
        for rows in input_rows[1:]:
            embedding_sum += self.tables[0].take(rows, axis=0)
        hidden = np.empty(
            (len(embedding_sum), self.shape.hidden + 1), embedding_sum.dtype
        )
        hidden[:, :-1], hidden[:, -1] = np.tanh(embedding_sum, out=embedding_sum), 1
        return hidden

    def _member_logits(
        self, class_columns: dict[int, slice], hidden: np.ndarray
    ) -> np.ndarray:
        logits = np.empty((self.shape.classes, len(hidden)), hidden.dtype)
        member_weights = self.to_member
        for class_id, class_slice in class_columns.items():
            np.matmul(
                member_weights[class_id],
                hidden[class_slice].T,
                out=logits[:, class_slice],
            )
        return logits

    def _ways(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight ``rows`` and ``signs`` of the decisions on the path to each leaf."""
        nodes = leaves >> np.arange(self.shape.levels + 1)[:, None]
        splits = nodes[1:] - self.shape.roots
        signs = 2 * (nodes[:-1] & 1).astype(self.weights.dtype) - 1
        has_top_level = splits[-1:] >= 0
        splits[-1:] *= has_top_level
        signs[-1:] *= has_top_level
        return self._first_split + splits, signs

    def _decide(self, leaves: np.ndarray, hidden: np.ndarray) -> _DecisionPaths:
        rows, signs = self._ways(leaves)
        weights = self.tables[1].take(rows, axis=0)
        return _DecisionPaths(
            rows, weights, signs, np.einsum("lij,ij->li", weights, hidden)
        )

    def _log_decisions(self, leaves: np.ndarray, hidden: np.ndarray) -> np.ndarray:
        """Return the log-probability of each root-to-leaf path. Equal leaves must be contiguous."""
        starts, counts = find_runs(leaves)
        if len(leaves) < _SHARED_PATH_EXAMPLES * len(starts):
            rows, signs = self._ways(leaves)
            logits = np.empty_like(signs)
            for level_rows, level_logits in zip(rows, logits):
                np.einsum(
                    "ij,ij->i",
                    self.tables[1].take(level_rows, axis=0),
                    hidden,
                    out=level_logits,
                )
        else:
            rows, signs = self._ways(leaves.take(starts))
            signs = signs.repeat(counts, axis=1)
            logits = np.empty_like(signs)
            for weights, leaf_slice in zip(
                self.tables[1].take(rows.T, axis=0), _slices_by_key(leaves).values()
            ):
                np.matmul(weights, hidden[leaf_slice].T, out=logits[:, leaf_slice])
        return (_log_sigmoid(logits * signs) * np.abs(signs)).sum(axis=0)


def _slices_by_key(keys: np.ndarray) -> dict[int, slice]:
    """Map each key to the slice it occupies. Equal keys must be contiguous."""
    starts, counts = find_runs(keys)
    return dict(
        zip(
            keys[starts].tolist(),
            map(slice, starts.tolist(), (starts + counts).tolist()),
        )
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted keys and their original indices.

    Packing each key and its index into one integer and sorting once is faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    packed = np.sort(
        keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
    )
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _sum_by_row(
    rows: np.ndarray, values: np.ndarray, factors: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``values[i]`` by ``rows[k, i]``, scaled by ``factors[k, i]`` if given. Return the unique rows and sums."""

    def gather_terms(indices: np.ndarray) -> np.ndarray:
        terms = values.take(indices, axis=0, mode="wrap")
        return (
            terms
            if factors is None
            else np.multiply(terms, factors.take(indices)[:, None], out=terms)
        )

    if not rows.size:
        return rows.ravel(), values[:0]
    rows, order = _sort_with_indices(rows.ravel())
    starts, counts = find_runs(rows)
    # Most rows occur only once and can skip the reduction.
    is_repeated = counts > 1
    singleton_starts = starts[counts == 1]
    sums = np.add.reduceat(
        gather_terms(order[is_repeated.repeat(counts)]),
        lengths_to_offsets(counts[is_repeated])[:-1],
    )
    return rows.take(
        np.concatenate((singleton_starts, starts[is_repeated]))
    ), np.concatenate((gather_terms(order.take(singleton_starts)), sums))


def _log_sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.minimum(logits, 0) - np.log1p(np.exp(-np.abs(logits)))


def _log_softmax(
    logits: np.ndarray, targets: np.ndarray, subtract_max: bool
) -> np.ndarray:
    """Return the log-probability of each column's target row, overwriting ``logits``.

    Large logits require ``subtract_max`` for numerical stability.
    """
    if subtract_max:
        logits -= logits.max(axis=0)
    target_logits = logits.take(targets * len(targets) + np.arange(len(targets)))
    return target_logits - np.log(
        np.ones(len(logits), logits.dtype) @ np.exp(logits, out=logits)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
