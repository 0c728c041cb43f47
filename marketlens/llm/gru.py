"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays have shape (time, feature, window), so each gate is one contiguous block. The direction
axis follows the time axis, and the second direction processes the window in reverse.
"""

import numpy as np

from marketlens.llm.learning import Weights, random_weights, sigmoid, softmax

_MASKED_LOGIT = np.float32(-1e4)


def init_weights(rng: np.random.Generator, n_inputs: int, n_hidden: int) -> Weights:
    """Initialize the weights. Gates are ordered reset, update, candidate."""
    return {
        "input": random_weights(rng, 2, n_inputs, 3 * n_hidden).mT.copy(),
        "recurrent": random_weights(rng, 2, n_hidden, 3 * n_hidden).mT.copy() / 2,
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": np.zeros(2 * n_hidden, np.float32),
        "output": np.zeros(2 * n_hidden, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over a batch of windows. ``logits`` holds the result.

    ``token_mask`` has shape (time, window) and is false for padding. Padding does not update the
    hidden state and is masked out of attention, so a window's result is independent of its batch.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        token_mask: np.ndarray,
        training: bool = False,
    ):
        self._weights, self._inputs = weights, inputs
        n_steps, _, n_windows = inputs.shape
        n = weights["recurrent"].shape[2]
        self._is_word = _stack_bidirectional(token_mask)[:, :, None].astype(
            inputs.dtype
        )
        self._states = np.zeros((n_steps + 1, 2, n, n_windows), inputs.dtype)
        self._trace = []
        for t in range(n_steps):
            state = self._states[t]
            input_proj = weights["input"] @ inputs[[t, -1 - t]]
            input_proj += weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, : 2 * n] + hidden_proj[:, : 2 * n])
            reset = gates[:, :n]
            update = gates[:, n:]
            recurrent_term = hidden_proj[:, 2 * n :]
            candidate = np.tanh(input_proj[:, 2 * n :] + reset * recurrent_term)
            self._states[t + 1] = state + update * self._is_word[t] * (
                candidate - state
            )
            if training:
                self._trace.append((reset, update, recurrent_term, candidate))

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = np.where(
            token_mask, weights["attention"] @ self._outputs, _MASKED_LOGIT
        )
        self.attention = softmax(scores, axis=0)
        self._pooled = np.einsum("tw,tfw->fw", self.attention, self._outputs)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients. Requires a forward pass with ``training=True``."""
        weights, n = self._weights, self._states.shape[2]
        d_pooled = weights["output"][:, None] * d_logits
        d_attention = np.einsum("fw,tfw->tw", d_pooled, self._outputs)
        d_scores = self.attention * (
            d_attention - (self.attention * d_attention).sum(axis=0)
        )
        d_outputs = self.attention[:, None] * d_pooled
        d_outputs += d_scores[:, None] * weights["attention"][:, None]
        d_states = np.stack([d_outputs[:, :n], d_outputs[::-1, n:]], axis=1)

        d_input_proj = np.empty(
            (len(d_states), 2, 3 * n, len(d_logits)), d_states.dtype
        )
        d_hidden_proj = np.empty_like(d_input_proj)
        d_state = np.zeros_like(d_states[0])
        for t in reversed(range(len(d_states))):
            reset, update, recurrent_term, candidate = self._trace[t]
            d_state = d_state + d_states[t]
            d_state_gated = d_state * update * self._is_word[t]
            d_candidate = d_state_gated * (1 - candidate * candidate)
            d_input_proj[t, :, :n] = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj[t, :, n : 2 * n] = (
                d_state_gated * (candidate - self._states[t]) * (1 - update)
            )
            d_input_proj[t, :, 2 * n :] = d_candidate
            d_hidden_proj[t] = d_input_proj[t]
            d_hidden_proj[t, :, 2 * n :] *= reset
            d_state += weights["recurrent"].mT @ d_hidden_proj[t] - d_state_gated

        gradients = {
            "input": (d_input_proj @ _stack_bidirectional(self._inputs).mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ self._states[:-1].mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tw,tfw->f", d_scores, self._outputs),
            "output": self._pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].mT @ d_input_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
