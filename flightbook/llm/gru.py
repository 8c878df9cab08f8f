"""A GRU (Cho et al., 2014) with a hierarchical softmax: first a class, then a symbol within it.

Input is a symbol matrix of shape (time steps, batch size). Each column is a packed sequence of
documents, each terminated by `END`, which also resets the hidden state. Sequences are processed in
windows with truncated backpropagation through time: the state carries over, but gradients do not.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

END = 0
# Pads the shorter sequences in a batch. It is neither trained on nor scored.
PADDING = -1


@dataclass(frozen=True)
class GruNetwork:
    """The network architecture. Class c covers symbols from `class_bounds[c]` to the next bound.

    Weights are stored in one flat vector to simplify optimizer updates and averaging.
    """

    class_bounds: np.ndarray
    width: int = 16
    window: int = 16

    def _shapes(self) -> dict[str, tuple[int, int]]:
        n_symbols = self.class_bounds[-1]
        n_classes = len(self.class_bounds) - 1
        width = self.width
        return {
            "embedding": (n_symbols, width),
            "from_input": (3 * width, width),
            "from_state": (3 * width, width),
            "gate_bias": (3 * width, 1),
            # The last column of each output layer is its bias.
            "to_class": (n_classes, width + 1),
            "to_symbol": (n_symbols, width + 1),
        }

    def _layers(self, flat: np.ndarray) -> SimpleNamespace:
        views, start = {}, 0
        for name, shape in self._shapes().items():
            views[name] = flat[start : start + math.prod(shape)].reshape(shape)
            start += math.prod(shape)
        return SimpleNamespace(**views)

    def initial_weights(self, masses: np.ndarray) -> np.ndarray:
        """Initialize weights to predict each symbol in proportion to its mass, ignoring context."""
        size = sum(map(math.prod, self._shapes().values()))
        weights = np.random.default_rng(0).normal(0, 0.2, size).astype(np.float32)
        layers = self._layers(weights)
        # Spread the update gate biases so memory timescales range from short to about 100 steps.
        layers.gate_bias[: self.width, 0] = np.linspace(-1, 4, self.width)
        layers.to_class[:] = layers.to_symbol[:] = 0
        layers.to_class[:, -1] = np.log(np.add.reduceat(masses, self.class_bounds[:-1]))
        layers.to_symbol[:, -1] = np.log(masses)
        return weights

    def _recur(
        self, layers, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list]:
        """Return each step's hidden state, with a bias term of 1, and the backpropagation cache."""
        width = self.width
        input_proj = layers.from_input @ layers.embedding.take(inputs, axis=0).mT
        input_proj += layers.gate_bias
        carry_mask = (inputs != END).astype(state.dtype)
        states = np.ones((*inputs.shape, width + 1), state.dtype)
        cache = []
        for step in range(len(inputs)):
            prev_state = state * carry_mask[step]
            state_proj = layers.from_state @ prev_state
            gates = _sigmoid(input_proj[step, : 2 * width] + state_proj[: 2 * width])
            update, reset = gates[:width], gates[width:]
            candidate = _tanh(
                input_proj[step, 2 * width :] + reset * state_proj[2 * width :]
            )
            state = candidate + update * (prev_state - candidate)
            states[step, :, :width] = state.T
            cache.append(
                (
                    carry_mask[step],
                    prev_state,
                    state_proj[2 * width :],
                    update,
                    reset,
                    candidate,
                )
            )
        return states, cache

    def _backpropagate(
        self, layers, grads, inputs: np.ndarray, cache: list, d_states: np.ndarray
    ):
        width = self.width
        d_input_proj = np.empty(
            (len(inputs), 3 * width, inputs.shape[1]), d_states.dtype
        )
        d_next = 0
        for step in reversed(range(len(inputs))):
            carry_mask, prev_state, state_proj, update, reset, candidate = cache[step]
            d_state = np.ascontiguousarray(d_states[step, :, :width].T) + d_next
            d_candidate = d_state * (1 - update)
            d_preactivation = d_candidate * (1 - candidate * candidate)
            d_gates = d_input_proj[step]
            d_gates[:width] = d_candidate * update * (prev_state - candidate)
            d_gates[2 * width :] = d_preactivation * reset
            d_gates[width : 2 * width] = d_gates[2 * width :] * state_proj * (1 - reset)
            grads.from_state += d_gates @ prev_state.T
            d_next = (d_state * update + layers.from_state.T @ d_gates) * carry_mask
            d_gates[2 * width :] = d_preactivation
        grads.gate_bias += d_input_proj.sum(axis=(0, 2))[:, None]
        grads.from_input += (d_input_proj @ layers.embedding.take(inputs, axis=0)).sum(
            axis=0
        )
        indices = (inputs[..., None] * width + np.arange(width)).ravel()
        np.add.at(
            grads.embedding.ravel(),
            indices,
            (d_input_proj.mT @ layers.from_input).ravel(),
        )

    def _predict(self, layers, grads, states: np.ndarray, targets: np.ndarray) -> tuple:
        """Return target log-probabilities and, if `grads` is given, the hidden state gradients."""
        class_sizes = np.diff(self.class_bounds)
        classes = np.repeat(np.arange(len(class_sizes), dtype=np.int16), class_sizes)[
            targets
        ]
        log_probs, d_states = _softmax(
            layers.to_class, grads and grads.to_class, states, classes
        )
        order = np.argsort(classes, kind="stable")
        offsets = np.searchsorted(classes[order], np.arange(len(class_sizes) + 1))
        for class_id in np.flatnonzero((class_sizes > 1) & (np.diff(offsets) > 0)):
            rows = order[offsets[class_id] : offsets[class_id + 1]]
            class_slice = slice(*self.class_bounds[class_id : class_id + 2])
            in_class_log_probs, in_class_d_states = _softmax(
                layers.to_symbol[class_slice],
                grads and grads.to_symbol[class_slice],
                states.take(rows, axis=0),
                targets[rows] - class_slice.start,
            )
            log_probs[rows] += in_class_log_probs
            if grads:
                d_states[rows] = d_states.take(rows, axis=0) + in_class_d_states
        return log_probs, d_states

    def read(
        self, weights: np.ndarray, batch: np.ndarray, gradient: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the natural log-probabilities of the symbols, one window at a time.

        If `gradient` is given, it is overwritten before each yield with the gradient of that
        window's negative log-likelihood.
        """
        layers = self._layers(weights)
        grads = None if gradient is None else self._layers(gradient)
        state = np.zeros((self.width, batch.shape[1]), weights.dtype)
        prev_symbols = np.full((1, batch.shape[1]), END)
        for start in range(0, len(batch), self.window):
            window = batch[start : start + self.window]
            valid_mask = window != PADDING
            targets = np.maximum(window, END)
            inputs = np.concatenate([prev_symbols, targets[:-1]])
            states, cache = self._recur(layers, inputs, state)
            if grads:
                gradient[:] = 0
            flat_states = states.reshape(-1, self.width + 1)
            log_probs, d_states = self._predict(
                layers, grads, flat_states, targets.ravel()
            )
            if grads:
                self._backpropagate(
                    layers, grads, inputs, cache, d_states.reshape(states.shape)
                )
            state = states[-1, :, :-1].T
            prev_symbols = targets[-1:]
            yield log_probs.reshape(window.shape) * valid_mask

    def train(
        self,
        weights: np.ndarray,
        streams: Iterable[np.ndarray],
        lr: float,
        max_batch_size: int,
    ) -> tuple[np.ndarray, int]:
        """Run one Adam step per window and return the new weights and the number of symbols read.

        Each stream is reshaped into a batch of sequences, wrapping around to fill the last one. The
        batch size grows with the symbols read, as early steps gain little from large batches.
        """
        weights, n_symbols, steps = weights.copy(), 0, 0
        gradient, first_moment, second_moment = np.zeros(
            (3, len(weights)), weights.dtype
        )
        for stream in streams:
            n_symbols += len(stream)
            batch_size = 1 + min(
                max_batch_size - 1,
                math.isqrt(n_symbols // 4),
                len(stream) // (4 * self.window),
            )
            batch = np.resize(
                stream, (batch_size, -(-len(stream) // batch_size))
            ).T.copy()
            for _ in self.read(weights, batch, gradient):
                steps += 1
                # The offset keeps the moments of unused weights out of the slow subnormal range.
                gradient += 1e-12
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                bias_correction = math.sqrt(1 - 0.99**steps) / (1 - 0.9**steps)
                weights -= (
                    lr * bias_correction * first_moment / (np.sqrt(second_moment) + 0.1)
                )
        return weights, n_symbols


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-values, 30)))


def _tanh(values: np.ndarray) -> np.ndarray:
    """Compute tanh via the sigmoid, since `np.tanh` takes twice as long as `np.exp` in float32."""
    return 2 * _sigmoid(2 * values) - 1


def _softmax(
    layer: np.ndarray, grad: np.ndarray | None, states: np.ndarray, targets: np.ndarray
):
    target_indices = targets.astype(np.int64) * len(targets) + np.arange(len(targets))
    scores = layer @ states.T
    scores -= scores.max(axis=0)
    log_probs = scores.take(target_indices)
    exp_sums = np.exp(scores, out=scores).sum(axis=0)
    log_probs -= np.log(exp_sums)
    if grad is None:
        return log_probs, None
    scores /= exp_sums
    scores.ravel()[target_indices] -= 1
    grad += scores @ states
    return log_probs, scores.T @ layer
