"""A NumPy bidirectional LSTM that predicts a probability for each item in a sequence.

Sequences are concatenated into one matrix without padding: each time step processes only the active sequences. The
two directions form the leading axis of the recurrent weights and states and are computed together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lakemart.llm.arrays import group_indices, positions_in_group
from lakemart.llm.training import sigmoid

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SequenceLabeller:
    weights: Weights

    @classmethod
    def untrained(
        cls, input_size: int, width: int, rng: np.random.Generator
    ) -> SequenceLabeller:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape)

        gate_bias = np.zeros((2, 1, 4 * width))
        gate_bias[..., width : 2 * width] = 1
        weights = {
            "embed": init_weights(input_size, 2 * width),
            "embed_bias": np.zeros(2 * width),
            "input": init_weights(2, 2 * width, 4 * width),
            "recurrent": init_weights(2, width, 4 * width),
            "gate_bias": gate_bias,
            "output": init_weights(4 * width, 1).ravel(),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def fit(
        cls,
        sequences: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        width: int = 20,
        epochs: int = 10,
        batch_size: int = 32,
        learning_rate: float = 0.02,
    ) -> SequenceLabeller:
        """Train on binary labels using Adam with learning rate decay. NaN labels are masked out of the loss."""
        rng = np.random.default_rng(0)
        model = cls.untrained(sequences[0].shape[1], width, rng)
        lengths = np.array([len(sequence) for sequence in sequences])
        batches = np.array_split(
            np.argsort(lengths, kind="stable"), -(-len(lengths) // batch_size)
        )
        batch_order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(epochs)]
        )
        first_moments = dict.fromkeys(model.weights, 0.0)
        second_moments = dict.fromkeys(model.weights, 0.0)
        for step, batch in enumerate(
            (batches[batch_idx] for batch_idx in batch_order), 1
        ):
            inputs, targets = (
                np.concatenate([arrays[index] for index in batch])
                for arrays in (sequences, labels)
            )
            step_size = (
                learning_rate
                * (1 - (step - 1) / len(batch_order))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(
                inputs, lengths[batch], targets
            ).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                model.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )
        return model

    def probabilities(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _ForwardPass(self.weights, inputs, lengths, remember=False).probabilities

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss."""
        forward = _ForwardPass(self.weights, inputs, lengths, remember=True)
        return forward.backward(
            np.nan_to_num(forward.probabilities - labels) / len(labels)
        )


class _ForwardPass:
    """Forward pass over one batch. Arrays with a direction axis are in time order; all others are in input order."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, lengths: np.ndarray, remember: bool
    ) -> None:
        self._weights, self._inputs = weights, inputs
        width = weights["recurrent"].shape[1]
        seq_idx = group_indices(lengths)
        positions = positions_in_group(lengths)
        timesteps = (positions, lengths[seq_idx] - 1 - positions)
        self._order = np.stack(
            [np.lexsort((seq_idx, -lengths[seq_idx], t)) for t in timesteps]
        )
        self._embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])

        input_proj = (
            self._embedded[self._order] @ weights["input"] + weights["gate_bias"]
        )
        outputs = np.zeros((2, len(inputs), width), input_proj.dtype)
        hidden = cell = np.zeros((2, len(lengths), width), input_proj.dtype)
        self._steps, offset = [], 0
        for n_active in np.bincount(positions).tolist():
            step_slice = slice(offset, offset + n_active)
            offset = offset + n_active
            prev_hidden = hidden[:, :n_active]
            prev_cell = cell[:, :n_active]
            preactivations = (
                input_proj[:, step_slice] + prev_hidden @ weights["recurrent"]
            )
            gates = sigmoid(preactivations[..., : 3 * width])
            candidate = np.tanh(preactivations[..., 3 * width :])
            cell = (
                gates[..., :width] * candidate
                + gates[..., width : 2 * width] * prev_cell
            )
            cell_tanh = np.tanh(cell)
            outputs[:, step_slice] = hidden = gates[..., 2 * width :] * cell_tanh
            if remember:
                self._steps.append(
                    (step_slice, prev_hidden, prev_cell, gates, candidate, cell_tanh)
                )

        self._back = np.argsort(self._order, axis=1)
        self._seen = np.hstack(
            [outputs[0, self._back[0]], outputs[1, self._back[1]], self._embedded]
        )
        self.probabilities = sigmoid(
            self._seen @ weights["output"] + weights["output_bias"]
        )

    def backward(self, d_logits: np.ndarray) -> Weights:
        """Backpropagate the logit gradients through time and return the weight gradients."""
        weights = self._weights
        width = self._weights["recurrent"].shape[1]
        d_outputs = d_logits[self._order][..., None] * weights["output"][
            : 2 * width
        ].reshape(2, 1, width)
        d_preactivations = np.zeros((2, len(d_logits), 4 * width), d_outputs.dtype)
        prev_hidden_states, d_hidden_next, d_cell_next = (
            np.zeros_like(d_outputs) for _ in range(3)
        )
        for step_slice, prev_hidden, prev_cell, gates, candidate, cell_tanh in reversed(
            self._steps
        ):
            n_active = prev_hidden.shape[1]
            d_hidden = d_outputs[:, step_slice] + d_hidden_next[:, :n_active]
            d_cell = (
                d_hidden * gates[..., 2 * width :] * (1 - cell_tanh**2)
                + d_cell_next[:, :n_active]
            )
            d_gates = np.concatenate(
                [d_cell * candidate, d_cell * prev_cell, d_hidden * cell_tanh], axis=2
            )
            d_preactivations[:, step_slice, : 3 * width] = d_gates * gates * (1 - gates)
            d_preactivations[:, step_slice, 3 * width :] = (
                d_cell * gates[..., :width] * (1 - candidate**2)
            )
            d_hidden_next[:, :n_active] = (
                d_preactivations[:, step_slice] @ weights["recurrent"].mT
            )
            d_cell_next[:, :n_active] = d_cell * gates[..., width : 2 * width]
            prev_hidden_states[:, step_slice] = prev_hidden
        d_lstm_inputs = d_preactivations @ weights["input"].mT
        d_embedded = np.outer(d_logits, weights["output"][2 * width :])
        d_embedded += d_lstm_inputs[0, self._back[0]] + d_lstm_inputs[1, self._back[1]]
        d_embedded *= 1 - self._embedded**2
        return {
            "embed": self._inputs.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": self._embedded[self._order].mT @ d_preactivations,
            "recurrent": prev_hidden_states.mT @ d_preactivations,
            "gate_bias": d_preactivations.sum(axis=1, keepdims=True),
            "output": d_logits @ self._seen,
            "output_bias": d_logits.sum(keepdims=True),
        }
