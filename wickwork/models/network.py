"""The recurrent network that a task evaluates on one mini-batch: two LSTM layers and two dense layers.

Arrays have shape (time, units, windows), so that each gate is contiguous in memory. Every layer
is a single weight matrix whose last column is its bias.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wickwork.operators.sequences import FEATURES

# RSI is the only feature still on a 0-100 scale, so rescale it to avoid saturating the gates.
_INPUT_SCALES = np.array(
    [[0.01 if name == "rsi_14" else 1] for name in FEATURES], np.float32
)


@dataclass(frozen=True)
class LstmNetwork:
    """The network architecture. Weights are passed as one flat vector that Spark can distribute and average."""

    units_1: int = 128
    units_2: int = 64
    dense_units: int = 64
    dropout: float = 0.01
    seed: int = 0

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (4 * self.units_1, len(FEATURES) + self.units_1 + 1),
            (4 * self.units_2, self.units_1 + self.units_2 + 1),
            (self.dense_units, self.units_2 + 1),
            (1, self.dense_units + 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return each layer's weight matrix as a view of ``weights``."""
        chunks = np.split(weights, np.prod(self._shapes(), axis=1).cumsum()[:-1])
        return [chunk.reshape(shape) for chunk, shape in zip(chunks, self._shapes())]

    def initial_weights(self) -> np.ndarray:
        """Return Glorot-uniform weights with forget gate biases of 1, seeded to be identical in every task."""
        rng = np.random.default_rng(self.seed)
        layers = [
            rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape))
            for shape in self._shapes()
        ]
        for layer in layers:
            layer[:, -1] = 0
        for layer, units in zip(layers, (self.units_1, self.units_2)):
            layer[units : 2 * units, -1] = 1
        return np.concatenate(layers, axis=None, dtype=np.float32)

    def predict(self, weights: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return one prediction for each feature matrix in the batch."""
        lstm_1, lstm_2, dense, head = self._layers(weights)
        last_state = _LstmLayerPass(
            _LstmLayerPass(_prepare_inputs(features), lstm_1).outputs, lstm_2
        ).outputs[-1]
        return (
            head @ _append_bias_row(np.maximum(dense @ _append_bias_row(last_state), 0))
        )[0]

    def gradient(
        self,
        weights: np.ndarray,
        features: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Compute the gradient of the batch's mean Huber loss, with dropout after each LSTM layer."""
        lstm_1, lstm_2, dense, head = self._layers(weights)

        def sample_dropout_mask(outputs: np.ndarray) -> np.ndarray:
            return (
                rng.random(outputs.shape, np.float32) >= self.dropout
            ) / outputs.dtype.type(1 - self.dropout)

        pass_1 = _LstmLayerPass(_prepare_inputs(features), lstm_1)
        mask_1 = sample_dropout_mask(pass_1.outputs)
        pass_2 = _LstmLayerPass(pass_1.outputs * mask_1, lstm_2)
        mask_2 = sample_dropout_mask(pass_2.outputs[-1])
        last_state = _append_bias_row(pass_2.outputs[-1] * mask_2)
        hidden = _append_bias_row(np.maximum(dense @ last_state, 0))

        d_output = np.clip(head @ hidden - labels, -1, 1) / len(labels)
        d_hidden = ((head.T @ d_output) * (hidden > 0))[:-1]
        d_outputs_2 = np.zeros_like(pass_2.outputs)
        d_outputs_2[-1] = (dense.T @ d_hidden)[:-1] * mask_2
        d_inputs_2 = np.empty_like(mask_1)
        d_lstm_2 = pass_2.backward(d_outputs_2, d_inputs=d_inputs_2)
        d_lstm_1 = pass_1.backward(d_inputs_2 * mask_1)
        return np.concatenate(
            [d_lstm_1, d_lstm_2, d_hidden @ last_state.T, d_output @ hidden.T],
            axis=None,
        )


def _prepare_inputs(features: np.ndarray) -> np.ndarray:
    return features.transpose(1, 2, 0) * _INPUT_SCALES


def _append_bias_row(values: np.ndarray) -> np.ndarray:
    return np.vstack([values, np.ones_like(values[:1])])


class _LstmLayerPass:
    """The forward pass of one LSTM layer over a batch. Gate order is input, forget, output, candidate."""

    def __init__(self, inputs: np.ndarray, layer: np.ndarray):
        (n_steps, self.width, batch_size), units = inputs.shape, len(layer) // 4
        self.layer = layer
        # The concatenated input at each step: the input, the previous hidden state, and 1 for the bias.
        self.seen = np.empty((n_steps + 1, layer.shape[1], batch_size), inputs.dtype)
        self.seen[:-1, : self.width], self.seen[0, self.width :], self.seen[:, -1] = (
            inputs,
            0,
            1,
        )
        self.outputs = self.seen[1:, self.width : -1]
        self.gates = np.empty((n_steps, 4, units, batch_size), inputs.dtype)
        self.cells, self.squashed = np.zeros(
            (2, n_steps + 1, units, batch_size), inputs.dtype
        )

        # sigmoid(z) = (1 + tanh(z / 2)) / 2, so a single tanh call computes all four gates.
        scaled_weights = np.vstack([layer[: 3 * units] / 2, layer[3 * units :]])
        for step, gates in enumerate(self.gates):
            np.tanh((scaled_weights @ self.seen[step]).reshape(gates.shape), out=gates)
            gates[:3] += 1
            gates[:3] *= 0.5
            np.add(
                gates[1] * self.cells[step],
                gates[0] * gates[3],
                out=self.cells[step + 1],
            )
            np.multiply(
                gates[2],
                np.tanh(self.cells[step + 1], out=self.squashed[step]),
                out=self.outputs[step],
            )

    def backward(
        self, d_outputs: np.ndarray, d_inputs: np.ndarray | None = None
    ) -> np.ndarray:
        """Backpropagate through time. Return the layer's gradient and fill ``d_inputs`` in place if given."""
        d_layer = np.zeros_like(self.layer)
        d_gates = np.empty_like(self.gates[0])
        d_gates_flat = d_gates.reshape(len(d_layer), -1)
        input_weights_t, recurrent_weights_t = np.split(
            self.layer.T[:-1].copy(), [self.width]
        )
        d_hidden = d_cell = 0
        for step in reversed(range(len(self.gates))):
            input_gate, forget_gate, output_gate, candidate = gates = self.gates[step]
            tanh_cell = self.squashed[step]
            d_hidden = d_hidden + d_outputs[step]
            d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell * tanh_cell)
            np.multiply(d_cell, candidate, out=d_gates[0])
            np.multiply(d_cell, self.cells[step], out=d_gates[1])
            np.multiply(d_hidden, tanh_cell, out=d_gates[2])
            np.multiply(d_cell * input_gate, 1 - candidate * candidate, out=d_gates[3])
            d_gates[:3] *= gates[:3] * (1 - gates[:3])
            d_layer += d_gates_flat @ self.seen[step].T
            if d_inputs is not None:
                np.matmul(input_weights_t, d_gates_flat, out=d_inputs[step])
            d_hidden = recurrent_weights_t @ d_gates_flat
            d_cell = d_cell * forget_gate
        return d_layer
