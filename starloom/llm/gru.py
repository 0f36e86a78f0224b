"""A bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Token used to right-pad sequences. It leaves the hidden state unchanged.
PAD_TOKEN = 256
_VOCAB_SIZE = 257
_UPDATE, _RESET, _CANDIDATE = range(3)
_CLOSED_GATE_LOGIT = -30.0


class Weights(NamedTuple):
    """Model parameters or their gradients, indexed by gate and then direction. Both directions are computed together."""

    embedding: np.ndarray  # (gate, direction * token, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label,)


@dataclass(frozen=True)
class Network:
    """Maps token sequences (bytes padded with `PAD_TOKEN`) to label probabilities at each position."""

    weights: Weights

    @classmethod
    def untrained(
        cls, n_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "Network":
        """Create a randomly initialized network with `hidden_size` units in each direction."""
        shapes = [
            (3, 2 * _VOCAB_SIZE, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, n_labels, hidden_size),
            (n_labels,),
        ]
        weights = Weights(
            *(
                rng.normal(0, hidden_size**-0.5, shape).astype(np.float32)
                for shape in shapes
            )
        )
        weights.embedding[_UPDATE] -= 1
        weights.embedding[_UPDATE, [PAD_TOKEN, _VOCAB_SIZE + PAD_TOKEN]] = (
            _CLOSED_GATE_LOGIT
        )
        return cls(weights)

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (label, position, batch). Padded positions are zero."""
        return self._read_out(self._run(_bidirectional_indices(sequences)), sequences)

    def gradients(self, sequences: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute gradients by backpropagation through time.

        The loss is the mean cross-entropy of all unpadded positions against their sequence's label.
        """
        token_indices = _bidirectional_indices(sequences)
        gate_cache = []
        states = self._run(token_indices, gate_cache)
        text_mask = sequences.T != PAD_TOKEN
        grad_logits = self._read_out(states, sequences)
        grad_logits[labels, :, np.arange(len(sequences))] -= text_mask.T
        grad_logits /= text_mask.sum()
        grad_logits_by_direction = np.stack(
            (grad_logits, grad_logits[:, ::-1])
        ).reshape(2, len(grad_logits), -1)
        grad_states = (grad_logits_by_direction.mT @ self.weights.output).reshape(
            states[:, 1:].shape
        )

        grad_input_proj = np.empty((3, *grad_states.shape), states.dtype)
        grad_hidden_proj = np.empty_like(grad_input_proj)
        grad_hidden = np.zeros_like(states[:, 0])
        for step, (update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(gate_cache))
        ):
            grad_hidden = grad_hidden + grad_states[:, step]
            grad_gates = grad_input_proj[:, :, step]
            grad_gates[_CANDIDATE] = grad_hidden * update * (1 - candidate**2)
            grad_gates[_UPDATE] = (
                grad_hidden * (candidate - states[:, step]) * update * (1 - update)
            )
            grad_gates[_RESET] = (
                grad_gates[_CANDIDATE] * hidden_proj * reset * (1 - reset)
            )
            grad_hidden_proj[:, :, step] = grad_gates
            grad_hidden_proj[_CANDIDATE, :, step] *= reset
            grad_hidden = grad_hidden * (1 - update) + (
                grad_hidden_proj[:, :, step] @ self.weights.recurrent.mT
            ).sum(axis=0)

        hidden_size = states.shape[-1]
        flat_indices = (
            token_indices[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        grad_embedding = np.stack(
            [
                np.bincount(
                    flat_indices, grad_gate.ravel(), 2 * _VOCAB_SIZE * hidden_size
                )
                for grad_gate in grad_input_proj
            ]
        )
        return Weights(
            grad_embedding.reshape(self.weights.embedding.shape).astype(states.dtype),
            states[:, :-1].reshape(2, -1, hidden_size).mT
            @ grad_hidden_proj.reshape(3, 2, -1, hidden_size),
            grad_logits_by_direction @ states[:, 1:].reshape(2, -1, hidden_size),
            grad_logits.sum(axis=(1, 2)),
        )

    def _run(
        self, token_indices: np.ndarray, gate_cache: list | None = None
    ) -> np.ndarray:
        """Run the forward pass and return hidden states with shape (direction, step, batch, unit).

        Step 0 is the initial zero state. Each step's gate activations are appended to `gate_cache`, if given.
        """
        embedding, recurrent, *_ = self.weights
        _, steps, batch_size = token_indices.shape
        states = np.zeros(
            (2, steps + 1, batch_size, recurrent.shape[-1]), recurrent.dtype
        )
        for step in range(steps):
            state = states[:, step]
            gates = embedding.take(token_indices[:, step], axis=1)
            hidden_proj = state @ recurrent
            gates[:_CANDIDATE] += hidden_proj[:_CANDIDATE]
            _sigmoid_inplace(gates[:_CANDIDATE])
            update, reset, candidate = gates
            candidate += reset * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.add(state, update * (candidate - state), out=states[:, step + 1])
            if gate_cache is not None:
                gate_cache.append((update, reset, candidate, hidden_proj[_CANDIDATE]))
        return states

    def _read_out(self, states: np.ndarray, sequences: np.ndarray) -> np.ndarray:
        forward, backward = (
            (output @ state[1:].reshape(-1, state.shape[-1]).T).reshape(
                -1, *sequences.T.shape
            )
            for output, state in zip(self.weights.output, states)
        )
        scores = forward + backward[:, ::-1]
        scores += self.weights.bias[:, None, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (sequences.T != PAD_TOKEN) / scores.sum(axis=0)
        return scores


def train(
    sequences: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
) -> Network:
    """Train a network on class-balanced mini-batches, using Adam with gradient clipping."""
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    network = Network.untrained(len(label_counts), hidden_size, rng)
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in network.weights
    ]
    batches = rng.choice(
        len(sequences),
        (steps, batch_size),
        p=1 / (len(label_counts) * label_counts[labels]),
    )
    for step, batch in enumerate(batches, 1):
        gradients = network.gradients(sequences[batch], labels[batch])
        clip_scale = 1 / max(
            1.0,
            float(np.sqrt(sum(np.vdot(gradient, gradient) for gradient in gradients))),
        )
        learning_rate = 0.04 * min(1.0, 2 * (steps - step + 1) / steps)
        for weight, gradient, (first_moment, second_moment) in zip(
            network.weights, gradients, moments
        ):
            first_moment += 0.1 * (clip_scale * gradient - first_moment)
            second_moment += 0.01 * ((clip_scale * gradient) ** 2 - second_moment)
            weight -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return network


def _bidirectional_indices(sequences: np.ndarray) -> np.ndarray:
    """Return embedding indices with shape (direction, step, batch)."""
    time_major = sequences.T.astype(np.intp, order="C")
    return np.stack((time_major, time_major[::-1] + _VOCAB_SIZE))


def _sigmoid_inplace(values: np.ndarray) -> None:
    """Apply the sigmoid function in place."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
