"""A bidirectional LSTM in NumPy for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from storekpi.llm.ragged import Ragged, concat_ranges

_ADAM_DECAYS = (0.9, 0.99)


class _ForwardCache(NamedTuple):
    """Forward-pass values cached for backpropagation. The first axis is the direction."""

    order: np.ndarray
    steps: list[tuple[slice, slice]]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    logits: np.ndarray


class BiLstm(NamedTuple):
    """Model weights. Sequences are `Ragged` rows of feature vectors ending in a bias term of 1.

    The gates are ordered input, forget, output, candidate. `direct` is a skip connection from an
    element's features to its logit, so the recurrent layers only need to learn the context.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    direct: np.ndarray

    @classmethod
    def initial(cls, input_size: int, hidden: int, rng: np.random.Generator) -> BiLstm:
        shapes = [
            (2, input_size, 4 * hidden),
            (2, hidden, 4 * hidden),
            (2, hidden),
            (input_size,),
        ]
        model = cls(
            *[rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes]
        )
        # Start with a high forget gate bias so that training can learn long-range dependencies.
        model.inputs[:, -1, hidden : 2 * hidden] += 3
        return model

    def logits(self, sequences: Ragged) -> np.ndarray:
        """Return the log-odds of the positive class for every element."""
        return self._forward(sequences).logits

    def trained(
        self,
        batches: Iterable[tuple[Ragged, np.ndarray]],
        lrs: Iterable[float],
        decay: float,
    ) -> BiLstm:
        """Return a copy trained with one AdamW step per batch, using the learning rates `lrs`."""
        model = BiLstm(*[weights.copy() for weights in self])
        moments1, moments2 = [
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        ]
        beta1, beta2 = _ADAM_DECAYS
        for step, (lr, batch) in enumerate(zip(lrs, batches), 1):
            for weights, m, v, grad in zip(
                model, moments1, moments2, model.gradient(*batch)
            ):
                m += (1 - beta1) * (grad - m)
                v += (1 - beta2) * (grad**2 - v)
                update = m / (1 - beta1**step) / (np.sqrt(v / (1 - beta2**step)) + 1e-6)
                weights -= lr * (update + decay * weights)
        return model

    def gradient(self, sequences: Ragged, labels: np.ndarray) -> BiLstm:
        """Compute the gradient of the mean cross-entropy by backpropagation through time."""
        order, steps, gates, cells, states, logits = self._forward(sequences)
        d_logits = (_sigmoid(logits) - labels) / len(labels)
        count = len(d_logits)
        d_states = np.zeros_like(states)
        d_cells = np.zeros_like(cells)
        d_states[:, :count] = d_logits[order][..., None] * self.outputs[:, None]
        d_gates = np.empty_like(gates)
        d_recurrent = np.zeros_like(self.recurrent)

        for curr, prev in reversed(steps):
            in_gate, forget_gate, out_gate, candidate = self._split(gates[:, curr])
            tanh_cell = np.tanh(cells[:, curr])
            d_cell = d_cells[:, curr] + d_states[:, curr] * out_gate * (
                1 - tanh_cell**2
            )
            gate_grads = [
                d_cell * candidate * in_gate * (1 - in_gate),
                d_cell * cells[:, prev] * forget_gate * (1 - forget_gate),
                d_states[:, curr] * tanh_cell * out_gate * (1 - out_gate),
                d_cell * in_gate * (1 - candidate**2),
            ]
            d_gates[:, curr] = np.concatenate(gate_grads, axis=2)
            d_cells[:, prev] = d_cell * forget_gate
            d_states[:, prev] += d_gates[:, curr] @ self.recurrent.mT
            d_recurrent += states[:, prev].mT @ d_gates[:, curr]

        d_outputs = (d_logits[order][..., None] * states[:, :count]).sum(axis=1)
        features = sequences.values
        return BiLstm(
            features[order].mT @ d_gates, d_recurrent, d_outputs, d_logits @ features
        )

    def _forward(self, sequences: Ragged) -> _ForwardCache:
        features = sequences.values
        count = len(sequences.values)
        order, steps = _to_time_major(sequences)
        gates = np.stack(
            [(features @ weights)[idx] for weights, idx in zip(self.inputs, order)]
        )
        # The extra trailing rows hold the zero initial state of each sequence.
        shape = (2, 2, count + len(sequences.lengths), self.outputs.shape[1])
        cells, states = np.zeros(shape, gates.dtype)
        sigmoid_gates = slice(0, 3 * shape[-1])

        for curr, prev in steps:
            step_gates = gates[:, curr]
            step_gates += states[:, prev] @ self.recurrent
            step_gates[..., sigmoid_gates] = _sigmoid(step_gates[..., sigmoid_gates])
            in_gate, forget_gate, out_gate, candidate = self._split(step_gates)
            cells[:, curr] = forget_gate * cells[:, prev] + in_gate * np.tanh(
                candidate, out=candidate
            )
            states[:, curr] = out_gate * np.tanh(cells[:, curr])

        logits = features @ self.direct
        for idx, state, weights in zip(order, states, self.outputs):
            logits[idx] += state[:count] @ weights
        return _ForwardCache(order, steps, gates, cells, states, logits)

    def _split(self, gates: np.ndarray) -> list[np.ndarray]:
        hidden = self.outputs.shape[1]
        return [
            gates[..., start : start + hidden] for start in range(0, 4 * hidden, hidden)
        ]


def _to_time_major(sequences: Ragged) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Pack sequences in time-major order, longest first, without padding.

    Returns the element index at each packed position for both directions, and for each time step
    a pair of slices: its own positions and those of the same sequences at the previous step.
    """
    lengths = sequences.lengths
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    seq_ids = np.argsort(-lengths, kind="stable")[
        concat_ranges(np.zeros_like(n_active), n_active)
    ]
    timesteps = np.repeat(np.arange(len(n_active)), n_active)
    order = np.stack(
        [
            sequences.offsets[seq_ids] + timesteps,
            sequences.offsets[seq_ids + 1] - 1 - timesteps,
        ]
    )
    starts = (np.cumsum(n_active) - n_active).tolist()
    return order, [
        (slice(start, start + size), slice(prev_start, prev_start + size))
        for start, prev_start, size in zip(
            starts, [len(timesteps), *starts], n_active.tolist()
        )
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
