"""A gated recurrent unit (GRU) language model with a class-factored softmax.

The next-symbol probability is factored as P(class) * P(symbol | class), so the cost of a step is
about the square root of the vocabulary size. State arrays have one column per token, so gates are
contiguous rows and softmax reductions are vectorized across whole rows.
"""

from typing import NamedTuple

import numpy as np

from cartload.llm.arrays import sizes_to_offsets, sizes_to_segment_ids

# The end-of-document symbol. As an input, it resets the hidden state for the next document.
END = 0

SCORING_LANES = 1024
SCORING_TOKENS = 8192
ADAM_DECAYS = (0.9, 0.99)
# Adam's epsilon. Gradients are summed over tokens, so it only damps rarely used weights.
ADAM_DAMPING = 0.05


class Weights(NamedTuple):
    """Model parameters. Every matrix except ``embeddings`` stores its bias in the last column."""

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_classes: np.ndarray
    to_symbols: np.ndarray


class ForwardCache(NamedTuple):
    """One window's activations, cached for backpropagation and shaped (step, feature, batch)."""

    inputs: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class Network:
    """A GRU with ``width`` hidden units and a vocabulary split into classes of the given sizes."""

    def __init__(
        self, class_sizes: np.ndarray, width: int, parameters: np.ndarray | None = None
    ):
        self.class_sizes, self.width = class_sizes, width
        self._class_starts = sizes_to_offsets(class_sizes)
        self._class_of = sizes_to_segment_ids(class_sizes).astype(np.uint16)
        vocab_size = len(self._class_of)
        width_with_bias = width + 1
        row_counts = (3 * width, 3 * width, len(class_sizes), vocab_size)
        self._shapes = [
            (vocab_size, width),
            *((count, width_with_bias) for count in row_counts),
        ]
        self._ends = np.cumsum(np.prod(self._shapes, axis=1))
        self.parameters = np.zeros(self._ends[-1], np.float32)
        if parameters is not None:
            self.parameters[:] = parameters

    def initialise(self, counts: np.ndarray, seed: int) -> None:
        """Initialise output biases from unigram ``counts``, lower layers to small random values."""
        rng = np.random.default_rng(seed)
        weights = self._split(self.parameters)
        weights.embeddings[:] = rng.normal(0, 0.1, weights.embeddings.shape)
        for matrix in (weights.from_input, weights.from_state):
            matrix[:, :-1] = rng.normal(0, self.width**-0.5, matrix[:, :-1].shape)
        # Spread the update gate biases over timescales of 1 to about 20 tokens.
        weights.from_input[: self.width, -1] = np.linspace(-2, 3, self.width)
        class_counts = np.add.reduceat(counts, self._class_starts[:-1])
        weights.to_classes[:, -1] = np.log(class_counts / class_counts.sum())
        weights.to_symbols[:, -1] = np.log(counts / class_counts[self._class_of])

    def learn(
        self, stream: np.ndarray, batch_size: int, bptt_steps: int, rate: float
    ) -> None:
        """Train for one epoch with Adam on a document stream split into ``batch_size`` sequences.

        Backpropagation through time is truncated to windows of ``bptt_steps``; the hidden state
        carries over between windows.
        """
        steps = -(-len(stream) // batch_size)
        # Pad the last sequence by wrapping around to the start of the stream.
        padded = np.pad(stream, (1, steps * batch_size - len(stream)), mode="wrap")
        inputs, targets = (
            seq.reshape(batch_size, steps).T for seq in (padded[:-1], padded[1:])
        )

        weights = self._split(self.parameters)
        state = np.zeros((self.width, batch_size), np.float32)
        moment1 = np.zeros_like(self.parameters)
        moment2 = np.zeros_like(self.parameters)
        for iteration, start in enumerate(range(0, steps, bptt_steps), 1):
            window = slice(start, start + bptt_steps)
            cache = self._forward(weights, inputs[window], state)
            state = cache.after[-1, :-1]
            gradient = self._gradient(weights, cache, inputs[window], targets[window])
            moment1 += (1 - ADAM_DECAYS[0]) * (gradient - moment1)
            moment2 += (1 - ADAM_DECAYS[1]) * (gradient**2 - moment2)
            step_size = (
                rate * (1 - start / steps) * (1 - ADAM_DECAYS[1] ** iteration) ** 0.5
            )
            self.parameters -= step_size * moment1 / (np.sqrt(moment2) + ADAM_DAMPING)

    def log_probabilities(self, stream: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each full document in a stream.

        Documents are batched by length. Each carries its hidden state across windows and is
        dropped from the batch when it ends.
        """
        weights = self._split(self.parameters)
        offsets = sizes_to_offsets(lengths)
        padded = np.pad(stream, 1, constant_values=END)
        totals = np.zeros(len(lengths))
        by_length = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), SCORING_LANES):
            active = by_length[batch_start : batch_start + SCORING_LANES]
            start = 0
            state = np.zeros((self.width, len(active)), np.float32)
            while len(active := active[lengths[active] > start]):
                stop = min(start + SCORING_TOKENS // len(active), lengths[active[0]])
                steps = np.arange(start, stop)[:, None]
                positions = np.minimum(offsets[active] + steps, len(stream))
                cache = self._forward(
                    weights, padded[positions], state[:, : len(active)]
                )
                log_probs = self._log_likelihoods(weights, cache, padded[positions + 1])
                totals[active] += log_probs.sum(
                    axis=0, where=steps < lengths[active], dtype=float
                )
                state, start = cache.after[-1, :-1], stop
        return totals

    def _split(self, flat: np.ndarray) -> Weights:
        parts = zip(np.split(flat, self._ends[:-1]), self._shapes, strict=True)
        return Weights(*(part.reshape(shape) for part, shape in parts))

    def _forward(
        self, weights: Weights, symbols: np.ndarray, state: np.ndarray
    ) -> ForwardCache:
        (steps, batch_size), width = symbols.shape, self.width
        inputs, h_prev, h_next = np.ones((3, steps, width + 1, batch_size), state.dtype)
        inputs[:, :-1] = weights.embeddings.take(symbols, axis=0).transpose(0, 2, 1)
        gates = weights.from_input @ inputs
        recurrent = np.empty_like(gates)
        state_mask = (symbols != END).astype(state.dtype, order="C")
        for step in range(steps):
            state = np.multiply(state, state_mask[step], out=h_prev[step, :-1])
            np.matmul(weights.from_state, h_prev[step], out=recurrent[step])
            update_reset = gates[step, : 2 * width]
            candidate = gates[step, 2 * width :]
            update_reset += recurrent[step, : 2 * width]
            _sigmoid(update_reset)
            candidate += update_reset[width:] * recurrent[step, 2 * width :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                update_reset[:width] * (state - candidate),
                out=h_next[step, :-1],
            )
        return ForwardCache(inputs, h_prev, gates, recurrent, h_next)

    def _softmaxes(self, targets: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Return the token order by class and a (layer, rows, tokens, labels) tuple per softmax."""
        classes = self._class_of[targets.ravel()]
        order = np.argsort(classes, kind="stable")
        sorted_targets = targets.ravel()[order].astype(np.intp)
        offsets = sizes_to_offsets(
            np.bincount(classes, minlength=len(self.class_sizes))
        )
        layers = [("to_classes", slice(None), slice(None), classes[order])]
        for class_id in np.flatnonzero((self.class_sizes > 1) & (np.diff(offsets) > 0)):
            rows = slice(self._class_starts[class_id], self._class_starts[class_id + 1])
            tokens = slice(offsets[class_id], offsets[class_id + 1])
            layers.append(
                ("to_symbols", rows, tokens, sorted_targets[tokens] - rows.start)
            )
        return order, layers

    def _log_likelihoods(
        self, weights: Weights, cache: ForwardCache, targets: np.ndarray
    ) -> np.ndarray:
        order, softmaxes = self._softmaxes(targets)
        states = _flatten_states(cache.after).take(order, axis=0)
        log_probs = np.zeros(targets.size)
        for layer, rows, tokens, labels in softmaxes:
            logits = _logits(getattr(weights, layer)[rows], states[tokens])
            true_logits = logits[labels, np.arange(len(labels))]
            log_probs[order[tokens]] += true_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs.reshape(targets.shape)

    def _gradient(
        self,
        weights: Weights,
        cache: ForwardCache,
        symbols: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the cross-entropy loss summed over a window."""
        flat_gradient = np.zeros_like(self.parameters)
        width = self.width
        gradient = self._split(flat_gradient)
        d_outputs = self._output_errors(weights, gradient, cache, targets)
        state_mask = (symbols != END).astype(flat_gradient.dtype, order="C")

        d_gates, d_recurrent = np.empty((2, *cache.gates.shape), flat_gradient.dtype)
        update, reset, candidate = np.split(cache.gates, 3, axis=1)
        d_update, d_reset, d_candidate = np.split(d_gates, 3, axis=1)
        d_state = 0
        for t in reversed(range(len(symbols))):
            d_state = d_state + d_outputs[t]
            d_carry = d_state * update[t]
            d_state -= d_carry
            np.multiply(d_state, 1 - candidate[t] ** 2, out=d_candidate[t])
            np.multiply(d_state, cache.after[t, :-1] - candidate[t], out=d_update[t])
            d_gated = np.multiply(
                d_candidate[t], reset[t], out=d_recurrent[t, 2 * width :]
            )
            d_reset[t] = d_gated * cache.recalled[t, 2 * width :] * (1 - reset[t])
            d_recurrent[t, : 2 * width] = d_gates[t, : 2 * width]
            d_state = (
                d_carry + weights.from_state[:, :-1].T @ d_recurrent[t]
            ) * state_mask[t]

        gradient.from_input[:] = (d_gates @ cache.inputs.transpose(0, 2, 1)).sum(axis=0)
        gradient.from_state[:] = (d_recurrent @ cache.before.transpose(0, 2, 1)).sum(
            axis=0
        )
        d_inputs = weights.from_input[:, :-1].T @ d_gates
        input_ids = symbols.ravel().astype(np.intp)
        for unit in range(width):
            d_unit = d_inputs[:, unit].ravel()
            gradient.embeddings[:, unit] = np.bincount(
                input_ids, d_unit, len(self._class_of)
            )
        return flat_gradient

    def _output_errors(
        self,
        weights: Weights,
        gradient: Weights,
        cache: ForwardCache,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Write the output layer gradients in place and return the hidden state gradients."""
        order, softmaxes = self._softmaxes(targets)
        states = _flatten_states(cache.after).take(order, axis=0)
        d_states = np.zeros((len(order), self.width), states.dtype)
        for layer, rows, tokens, labels in softmaxes:
            matrix = getattr(weights, layer)[rows]
            d_logits = _logits(matrix, states[tokens])
            np.exp(d_logits, out=d_logits)
            d_logits *= 1 / d_logits.sum(axis=0)
            d_logits[labels, np.arange(len(labels))] -= 1
            getattr(gradient, layer)[rows] = d_logits @ states[tokens]
            d_states[tokens] += d_logits.T @ matrix[:, :-1]
        d_states_unsorted = np.empty_like(d_states)
        d_states_unsorted[order] = d_states
        return (
            d_states_unsorted.reshape(*targets.shape, self.width)
            .transpose(0, 2, 1)
            .copy()
        )


def _sigmoid(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5


def _flatten_states(states: np.ndarray) -> np.ndarray:
    """Reshape hidden states from (step, feature, batch) to one row per token."""
    return states.transpose(0, 2, 1).reshape(-1, states.shape[1])


def _logits(matrix: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Compute one column of logits per state, shifted so that its maximum is zero."""
    logits = matrix @ states.T
    logits -= logits.max(axis=0)
    return logits
