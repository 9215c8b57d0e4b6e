"""A GRU language model with a class-factored softmax, implemented in NumPy.

Token probabilities factor as P(class) * P(token | class) (Goodman, 2001), so a step costs about
twice the square root of the vocabulary size. The softmax biases are fixed at the unigram log
probabilities: an untrained model equals the unigram model, and the weights learn only the effect
of context. Arrays have shape (time, feature, lane), where a lane is a batch slot of packed texts.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starsift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    iter_slices,
)

# The end-of-text token, which resets the hidden state, and the first token id for rare words.
END, OTHER = 0, 1

MAX_LANES = 512
MIN_UPDATES = 40
SCORED_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class Weights:
    """Views into a flat parameter vector. Gate rows are ordered update, reset, candidate."""

    embedding: np.ndarray
    entry: np.ndarray
    bias: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    words: np.ndarray


class Gru:
    """A GRU over tokens with the given ``unigram`` probabilities; classes are ranges of ids."""

    def __init__(
        self, unigram: np.ndarray, hidden: int, window: int, learning_rate: float
    ):
        self.hidden = hidden
        self.window = window
        self.learning_rate = learning_rate
        self.log_unigram = np.log(unigram)

        # Bin tokens by equal square-root probability mass, so frequent words get small classes.
        sqrt_probs = np.sqrt(unigram[OTHER + 1 :])
        bins = (
            (np.cumsum(sqrt_probs) - sqrt_probs)
            * np.sqrt(len(sqrt_probs))
            // max(sqrt_probs.sum(), 1e-30)
        )
        _, classes = np.unique(np.append([-2, -1], bins), return_inverse=True)
        self.class_of = classes.astype(np.int16)
        self.class_offsets = lengths_to_offsets(np.bincount(self.class_of))
        class_log_probs = np.log(np.bincount(self.class_of, unigram))
        self.class_bias = class_log_probs.astype(np.float32)
        self.word_bias = (self.log_unigram - class_log_probs[self.class_of]).astype(
            np.float32
        )

        vocab_shape = (len(unigram), hidden)
        gate_shape = (3 * hidden, hidden)
        bias_shape = (3 * hidden, 1)
        class_shape = (len(class_log_probs), hidden)
        self.shapes = [
            vocab_shape,
            gate_shape,
            bias_shape,
            gate_shape,
            class_shape,
            vocab_shape,
        ]
        self.cuts = lengths_to_offsets(np.prod(self.shapes, axis=1))

    def unpack(self, params: np.ndarray) -> Weights:
        return Weights(*map(np.reshape, np.split(params, self.cuts[1:-1]), self.shapes))

    def initial_vector(self, seed: int) -> np.ndarray:
        """Initialise parameters with random input and recurrent weights and zero output weights.

        Update gate biases are set for memory timescales of about 2 to 50 tokens.
        """
        params = (
            np.random.default_rng(seed).normal(0, 0.1, self.cuts[-1]).astype(np.float32)
        )
        weights = self.unpack(params)
        weights.classes[:] = weights.words[:] = weights.bias[:] = 0
        weights.entry[:] *= 10 / np.sqrt(self.hidden)
        weights.bias[: self.hidden, 0] = np.linspace(0, 4, self.hidden)
        return params

    def log_likelihoods(
        self, params: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each text's natural log probability, carrying the hidden state across windows."""
        weights, (steps, lanes) = self.unpack(params), _assign_lanes(offsets)
        packed = np.full((steps.max() + 2, lanes.max() + 1), END, np.int32)
        packed[steps + 1, lanes] = tokens
        log_probs = np.zeros((len(packed) - 1, packed.shape[1]), params.dtype)
        state = np.zeros((self.hidden, packed.shape[1]), params.dtype)
        for window in iter_slices(len(log_probs), SCORED_AT_ONCE // packed.shape[1]):
            states, _ = self._forward(weights, packed[window], state)
            log_probs[window], state = (
                self._output(weights, states, packed[1:][window])[0],
                states[-1],
            )
        return row_sums(log_probs[steps, lanes], offsets)

    def train(
        self, params: np.ndarray, streams: Iterator[np.ndarray]
    ) -> tuple[np.ndarray, int]:
        """Train for one epoch with Adam; return the updated parameters and the token count.

        Each stream holds END-terminated texts. Uses truncated backpropagation through time: the
        hidden state carries across windows, but gradients stop at window boundaries.
        """
        params, num_tokens, step = params.copy(), 0, 0
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for stream in streams:
            num_lanes = int(
                np.clip(len(stream) // (self.window * MIN_UPDATES), 1, MAX_LANES)
            )
            padded = np.pad(stream, (1, -len(stream) % num_lanes), constant_values=END)
            inputs, targets = (
                part.reshape(num_lanes, -1).T for part in (padded[:-1], padded[1:])
            )
            state = np.zeros((self.hidden, num_lanes), params.dtype)
            for window in iter_slices(len(inputs), self.window):
                gradient, state = self.gradient(
                    params, inputs[window], targets[window], state
                )
                step += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                step_size = (
                    self.learning_rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                )
                params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
            num_tokens += len(stream)
        return params, num_tokens

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's negative log-likelihood and the final hidden state."""
        flat_gradient = np.zeros_like(params)
        hidden = self.hidden
        weights = self.unpack(params)
        gradient = self.unpack(flat_gradient)
        states, activations = self._forward(weights, inputs, state)
        embedded, state_masks, prev_states, gates, hidden_projs = activations
        _, state_grads = self._output(weights, states, targets, gradient)

        next_grad = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            update, reset, candidate = gates[step].reshape(3, hidden, -1)
            state_grad = state_grads[step] + next_grad
            carry_grad = state_grad * update
            candidate_grad = state_grad - carry_grad
            preactivation_grad = candidate_grad * (1 - candidate * candidate)
            hidden_proj_grad = preactivation_grad * reset
            update *= candidate_grad * (prev_states[step] - candidate)
            reset[:] = hidden_proj_grad * hidden_projs[step, 2 * hidden :] * (1 - reset)
            candidate[:] = preactivation_grad
            hidden_projs[step, : 2 * hidden] = gates[step, : 2 * hidden]
            hidden_projs[step, 2 * hidden :] = hidden_proj_grad
            next_grad = (
                carry_grad + weights.recurrent.T @ hidden_projs[step]
            ) * state_masks[step]

        # The loop overwrote the activations in ``gates`` and ``hidden_projs`` with their gradients.
        gradient.bias[:, 0] = gates.sum(axis=0).sum(axis=1)
        gradient.entry[:] = (gates @ embedded).sum(axis=0)
        gradient.recurrent[:] = (hidden_projs @ prev_states.transpose(0, 2, 1)).sum(
            axis=0
        )
        tokens = inputs.ravel().astype(np.intp)
        for feature, grads in enumerate((weights.entry.T @ gates).transpose(1, 0, 2)):
            gradient.embedding[:, feature] = np.bincount(
                tokens, grads.ravel(), len(self.class_of)
            )
        return flat_gradient, states[-1]

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> tuple:
        """Return the hidden state after each input and the activations for backpropagation."""
        hidden = self.hidden
        embedded = weights.embedding.take(inputs, axis=0)
        state_masks = (inputs != END).astype(state.dtype, order="C")
        gates = weights.entry @ embedded.transpose(0, 2, 1)
        gates += weights.bias
        hidden_projs = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for gate, hidden_proj, mask, prev_state, new_state in zip(
            gates, hidden_projs, state_masks, prev_states, states
        ):
            np.matmul(
                weights.recurrent,
                np.multiply(state, mask, out=prev_state),
                out=hidden_proj,
            )
            sigmoid_gates = gate[: 2 * hidden]
            candidate = gate[2 * hidden :]
            sigmoid_gates += hidden_proj[: 2 * hidden]
            np.tanh(0.5 * sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += sigmoid_gates[hidden:] * hidden_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                sigmoid_gates[:hidden] * (prev_state - candidate),
                out=new_state,
            )
        return states, (embedded, state_masks, prev_states, gates, hidden_projs)

    def _output(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log probabilities and, if ``gradient`` is given, the state gradients.

        Output layer gradients are accumulated into ``gradient`` in place.
        """
        classes = self.class_of[targets.ravel()]
        order = np.argsort(classes, kind="stable")
        offsets = lengths_to_offsets(np.bincount(classes))
        features = (
            states.transpose(0, 2, 1).reshape(-1, self.hidden).take(order, axis=0)
        )
        tokens = targets.ravel()[order]
        state_grads = np.zeros_like(features)
        log_probs = np.zeros(len(order), states.dtype)

        def apply_softmax(
            layer: str, outputs: slice, bias: np.ndarray, rows: slice, labels
        ) -> None:
            matrix = getattr(weights, layer)[outputs]
            target_idx = (labels, np.arange(len(labels)))
            values = matrix @ features[rows].T
            values += bias[outputs, None]
            values -= values.max(axis=0)
            target_logits = values[target_idx]
            sum_exp = np.exp(values, out=values).sum(axis=0)
            log_probs[rows] += target_logits - np.log(sum_exp)
            if gradient is not None:
                values *= 1 / sum_exp
                values[target_idx] -= 1
                getattr(gradient, layer)[outputs] += values @ features[rows]
                state_grads[rows] += values.T @ matrix

        for rows in iter_slices(len(order), 2048):
            apply_softmax(
                "classes", slice(None), self.class_bias, rows, classes[order[rows]]
            )
        for class_id in np.flatnonzero(np.diff(offsets)):
            members, rows = slice(*self.class_offsets[class_id:][:2]), slice(
                *offsets[class_id:][:2]
            )
            if members.stop - members.start > 1:
                apply_softmax(
                    "words", members, self.word_bias, rows, tokens[rows] - members.start
                )

        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        inverse = inverse.reshape(targets.shape)
        if gradient is None:
            return log_probs[inverse], None
        return (
            log_probs[inverse],
            state_grads.take(inverse, axis=0).transpose(0, 2, 1).copy(),
        )


def _assign_lanes(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack texts into lanes and return each token's time step and lane.

    Texts are never split; each is assigned, longest first, to the currently shortest lane.
    """
    lengths = np.diff(offsets)
    lane_heap = [
        (0, lane) for lane in range(min(offsets[-1] // lengths.max(), MAX_LANES))
    ]
    starts = np.zeros_like(lengths)
    lanes = np.zeros_like(lengths)
    for text_idx in np.argsort(-lengths, kind="stable"):
        starts[text_idx], lanes[text_idx] = start, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (start + int(lengths[text_idx]), lane))
    return concat_ranges(starts, lengths), lanes[offsets_to_row_indices(offsets)]
