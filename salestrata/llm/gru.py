"""A small gated recurrent unit (GRU) language model in NumPy (Cho et al., 2014).

The output softmax is factored by class (Goodman, 2001): the model predicts one of ``classes`` and
then one of its ``class_size`` symbols. Symbol 0 ends a document and resets the hidden state.
Activations have one column per document, so every operation is vectorised across documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from salestrata.llm.batches import sizes_to_offsets, get_segment_ids

END = 0

_STEP_TOKENS = 8192
_MIN_STEPS = 24
_BITS_PER_NAT = math.log2(math.e)
_MAX_SAFE_LOGIT_BITS = 60


@dataclass(frozen=True)
class NetworkConfig:
    """GRU hyperparameters. ``window`` is the truncated backpropagation length in tokens."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 64
    window: int = 16

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    def layout(self) -> list[tuple[int, ...]]:
        hidden = self.hidden
        classes = self.classes
        class_size = self.class_size
        recurrent = [(3 * hidden, hidden + 1), (3 * hidden, hidden)]
        output = [(classes, hidden + 1), (classes, class_size, hidden + 1)]
        return [(self.symbols, hidden), *recurrent, *output]


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return the natural log probability of each column's target, overwriting ``logits``.

    With ``compute_grad``, ``logits`` is left holding the gradient of the negative log-likelihood.
    The input logits are in bits, and the maximum is subtracted only if they risk overflow or
    underflow.
    """
    target_idx = targets * len(targets) + np.arange(len(targets))
    flat_logits = logits.reshape(-1)
    if (
        logits.max() > _MAX_SAFE_LOGIT_BITS
        or flat_logits[target_idx].min() < -_MAX_SAFE_LOGIT_BITS
    ):
        logits -= logits.max(axis=0)
    target_logits = flat_logits[target_idx]
    exp_sums = np.exp2(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / exp_sums
        flat_logits[target_idx] -= 1
    return target_logits / _BITS_PER_NAT - np.log(exp_sums)


class Network:
    """A GRU whose parameters are named views into one flat vector of weights or gradients.

    The last column of ``from_input``, ``to_class`` and ``to_member`` is the bias.
    """

    def __init__(self, config: NetworkConfig, weights: np.ndarray) -> None:
        self.shape, self.weights = config, weights
        parts = np.split(
            weights, np.cumsum([math.prod(dims) for dims in config.layout()])
        )
        views = [part.reshape(dims) for part, dims in zip(parts, config.layout())]
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_member,
        ) = views

    @classmethod
    def initial(
        cls, config: NetworkConfig, frequencies: np.ndarray, seed: int = 0
    ) -> Network:
        """Initialise a network that predicts the unigram symbol frequencies.

        Update gate biases vary so that the hidden units start with different memory timescales.
        """
        rng = np.random.default_rng(seed)
        network = cls(
            config, np.zeros(sum(map(math.prod, config.layout())), np.float32)
        )
        for matrix in (
            network.embedding,
            network.from_input[:, :-1],
            network.from_state,
        ):
            matrix[:] = rng.normal(0, config.hidden**-0.5, matrix.shape)
        network.from_input[: config.hidden, -1] = np.linspace(-3, 1, config.hidden)
        by_class = np.maximum(frequencies, 1e-3).reshape(
            config.classes, config.class_size
        )
        network.to_member[..., -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        network.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        return network

    def _embedded(self, inputs: np.ndarray) -> np.ndarray:
        return np.insert(self.embedding, self.shape.hidden, 1, axis=1).take(
            inputs, axis=0
        )

    def _advance(
        self, embedded: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Run one GRU step and return the next hidden state and a cache for backpropagation."""
        size = self.shape.hidden
        x_proj = self.from_input.dot(embedded.T)
        h_proj = self.from_state.dot(state)
        gates = x_proj[: 2 * size]
        candidate = x_proj[2 * size :]
        recurrent = h_proj[2 * size :]
        gates += h_proj[: 2 * size]
        gates *= 0.5
        np.tanh(gates, gates)
        gates += 1.0
        gates *= 0.5
        update, reset = gates[:size], gates[size:]
        candidate += reset * recurrent
        delta = np.tanh(candidate, candidate) - state
        delta *= update
        return state + delta, (state, update, reset, recurrent, candidate, delta)

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: Network | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and the loss gradient with respect to ``states``.

        Each row of ``states`` is a hidden state followed by a 1 for the bias. Gradients are
        computed only if ``grads`` is given, and those of the output layers are written to it.
        """
        classes, members = np.divmod(targets, self.shape.class_size)
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        states = states.take(order, axis=0)
        bounds = pairwise(sizes_to_offsets(np.bincount(classes)).tolist())
        groups = [
            (i, slice(*span)) for i, span in enumerate(bounds) if span[0] < span[1]
        ]

        class_logits = (self.to_class * _BITS_PER_NAT) @ states.T
        member_logits = np.empty((self.shape.class_size, len(targets)), states.dtype)
        member_weights = self.to_member * _BITS_PER_NAT
        for class_id, rows in groups:
            np.matmul(
                member_weights[class_id], states[rows].T, out=member_logits[:, rows]
            )
        log_probs = _softmax(class_logits, classes[order], grads is not None)
        log_probs += _softmax(member_logits, members[order], grads is not None)
        if grads is None:
            return log_probs[inverse_order], None

        grads.to_class[:] = class_logits @ states
        d_states = class_logits.T @ self.to_class[:, :-1]
        for class_id, rows in groups:
            grads.to_member[class_id] = member_logits[:, rows] @ states[rows]
            d_states[rows] += (
                member_logits[:, rows].T @ self.to_member[class_id, :, :-1]
            )
        return log_probs[inverse_order], d_states.take(inverse_order, axis=0)

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and final hidden state for one (steps, batch size) window."""
        size = self.shape.hidden
        grads = Network(self.shape, np.zeros_like(self.weights))
        embedded = self._embedded(inputs)
        state_mask = (inputs != END).astype(state.dtype)
        states, caches = np.ones_like(embedded), []
        for step in range(len(inputs)):
            state, cache = self._advance(embedded[step], state * state_mask[step])
            states[step, :, :size] = state.T
            caches.append(cache)
        log_probs, d_states = self._predict(
            states.reshape(inputs.size, -1), targets.ravel(), grads
        )

        d_embedded = np.empty((size, *inputs.shape))
        d_state = np.zeros_like(state)
        d_gates = np.empty((3 * size, state.shape[1]), state.dtype)
        d_update, d_reset, d_candidate = np.split(d_gates, 3)
        for step in reversed(range(len(inputs))):
            prev_state, update, reset, recurrent, candidate, delta = caches[step]
            d_state += d_states.reshape(*inputs.shape, size)[step].T
            d_gated = d_state * update
            d_state -= d_gated
            np.multiply(d_state, delta, d_update)
            np.multiply(d_gated, 1 - candidate * candidate, d_candidate)
            d_recurrent = d_candidate * reset
            np.multiply(d_recurrent - d_recurrent * reset, recurrent, d_reset)
            grads.from_input += d_gates @ embedded[step]
            d_embedded[:, step] = self.from_input[:, :size].T @ d_gates
            d_gates[2 * size :] = d_recurrent
            grads.from_state += d_gates @ prev_state.T
            d_state += self.from_state.T @ d_gates
            d_state *= state_mask[step]
        for column, values in zip(grads.embedding.T, d_embedded):
            column[:] = np.bincount(inputs.ravel(), values.ravel(), self.shape.symbols)
        return -float(log_probs.sum()), grads.weights, state

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each ``END``-terminated document.

        Documents are processed as one batch, sorted longest first, without truncating their
        context. Only one window of hidden states is held in memory at a time.
        """
        lengths = np.diff(offsets)
        doc_starts = offsets[:-1][np.argsort(-lengths)]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        inputs = np.roll(symbols, 1)
        log_probs = np.empty(len(symbols), self.weights.dtype)
        state = np.zeros((self.shape.hidden, len(lengths)), self.weights.dtype)
        window_starts = np.flatnonzero(
            np.diff(sizes_to_offsets(batch_sizes)[:-1] // _STEP_TOKENS, prepend=-1)
        )
        for start, stop in pairwise([*window_starts, len(batch_sizes)]):
            bounds = sizes_to_offsets(batch_sizes[start:stop])
            steps = get_segment_ids(bounds)
            positions = (
                doc_starts[np.arange(bounds[-1]) - bounds[steps]] + start + steps
            )
            # Reuse the buffer: each hidden state overwrites the embedding that produced it.
            buffer = self._embedded(inputs[positions])
            for low, high in pairwise(bounds.tolist()):
                state, _ = self._advance(buffer[low:high], state[:, : high - low])
                buffer[low:high, :-1] = state.T
            log_probs[positions], _ = self._predict(buffer, symbols[positions])
        return np.add.reduceat(log_probs, offsets[:-1], dtype=np.float64)


def _iter_bptt_windows(
    symbols: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split concatenated documents into parallel sequences and yield (inputs, targets) windows.

    The last sequence is padded by wrapping around to the start.
    """
    batch_size = max(1, min(_STEP_TOKENS, len(symbols) // _MIN_STEPS) // window)
    shape = batch_size, math.ceil(len(symbols) / batch_size)
    inputs = np.resize(np.roll(symbols, 1), shape).T
    targets = np.resize(symbols, shape).T
    for start in range(0, len(inputs), window):
        steps = slice(start, start + window)
        yield inputs[steps].astype(np.intp, order="C"), targets[steps].astype(
            np.intp, order="C"
        )


class Trainer:
    """Trains a network with Adam and truncated backpropagation through time.

    The learning rate is scaled down for small batches, whose gradients are noisier.
    """

    def __init__(self, network: Network, learning_rate: float) -> None:
        self.network = network
        self._rate = learning_rate
        self._steps = 0
        self._mean, self._square = np.zeros(
            (2, len(network.weights)), network.weights.dtype
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated ``END``-terminated documents."""
        network, state = self.network, None
        for inputs, targets in _iter_bptt_windows(symbols, network.shape.window):
            if state is None:
                state = np.zeros(
                    (network.shape.hidden, inputs.shape[1]), network.weights.dtype
                )
            _, gradient, state = network.backpropagate(inputs, targets, state)
            self._descend(gradient / inputs.size, inputs.size)

    def _descend(self, gradient: np.ndarray, n_tokens: int) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        rms = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-6
        step_size = (
            self._rate * math.sqrt(n_tokens / _STEP_TOKENS) / (1 - 0.9**self._steps)
        )
        self.network.weights -= step_size * self._mean / rms
