"""A small bidirectional gated recurrent unit (GRU) network for per-byte classification."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np

from pointfold.llm.adam import Adam

PADDING = 256
UPDATE, RESET, CANDIDATE = range(3)
# Slice strides for the forward and backward directions.
DIRECTIONS = (1, -1)
# Lower bound on the update gate for non-padding bytes, so no hidden unit can hold a stale state indefinitely.
MIN_UPDATE = 1 / 16
_MIN_UPDATE_BY_SYMBOL = np.append(np.full(PADDING, MIN_UPDATE), 0).astype(np.float32)


class _StepCache(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    memory: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGRU(NamedTuple):
    """GRU weights, indexed by direction and gate. Input sequences have shape (time, batch).

    The gates use a hard sigmoid and the candidate state uses softsign. Both avoid exponentials,
    which would triple the cost of inference over a corpus.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> Self:
        inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
        inputs[:, UPDATE] += 0.25
        inputs[:, RESET] += 0.5
        # Padding saturates the update gate at 0, where it gets no gradient, so padding never changes the state.
        inputs[:, UPDATE, PADDING] = -1e4
        recurrent = rng.normal(
            0, 0.3 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
        )
        readout = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_classes, hidden_size))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, readout, np.zeros((num_classes, 1)))
            )
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (time, class, batch) for complete sequences."""
        return self.read(symbols, self.blank_states(symbols.shape[1]))[0]

    def read(
        self, symbols: np.ndarray, initial_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run sequence chunks from `initial_states`; return the probabilities and each direction's final states."""
        logits = np.tile(self.bias, (len(symbols), 1, symbols.shape[1]))
        final_states = list(initial_states)
        for direction, stride in enumerate(DIRECTIONS):
            for logit, step in zip(
                logits[::stride],
                self._steps(direction, symbols[::stride], initial_states[direction]),
            ):
                logit += self.readout[direction] @ step.state.T
                final_states[direction] = step.state
        return _softmax(logits), np.stack(final_states)

    def blank_states(self, batch_size: int) -> np.ndarray:
        """Return all-zero initial hidden states of shape (direction, batch, hidden)."""
        return np.zeros(
            (len(DIRECTIONS), batch_size, self.inputs.shape[-1]),
            dtype=self.inputs.dtype,
        )

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> Self:
        """Return the gradients of the mean cross-entropy loss, using each sequence's label for all its bytes."""
        initial_states = self.blank_states(len(labels))
        traces = [
            list(self._steps(direction, symbols[::stride], initial_states[direction]))
            for direction, stride in enumerate(DIRECTIONS)
        ]
        states = np.array(
            [
                [step.state for step in trace[::stride]]
                for trace, stride in zip(traces, DIRECTIONS)
            ]
        )
        d_logits = _softmax(
            (self.readout[:, None] @ states.swapaxes(2, 3)).sum(axis=0) + self.bias
        )
        d_logits[:, labels, np.arange(len(labels))] -= 1
        is_byte = symbols != PADDING
        d_logits *= is_byte[:, None] / is_byte.sum()

        grads_by_direction = [
            self._through_time(
                direction,
                symbols[::stride],
                trace,
                d_logits[::stride].swapaxes(1, 2) @ self.readout[direction],
            )
            for direction, (stride, trace) in enumerate(zip(DIRECTIONS, traces))
        ]
        d_inputs, d_recurrent = map(np.stack, zip(*grads_by_direction))
        return ByteGRU(
            d_inputs,
            d_recurrent,
            (d_logits @ states).sum(axis=1),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int, rate: float
    ) -> None:
        """Train in place on up to `steps` batches of (sequences, labels), using Adam with gradient clipping."""
        optimiser = Adam(self, rate, steps)
        for _, (symbols, labels) in zip(range(steps), batches):
            gradients = self.gradients(symbols, labels)
            norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            optimiser.step([gradient / max(norm, 1) for gradient in gradients])

    def _steps(
        self, direction: int, symbols: np.ndarray, state: np.ndarray
    ) -> Iterator[_StepCache]:
        min_updates = _MIN_UPDATE_BY_SYMBOL[:, None].repeat(state.shape[1], axis=1)
        for step_symbols in symbols:
            input_proj = self.inputs[direction].take(step_symbols, axis=1)
            hidden_proj = state @ self.recurrent[direction]
            gates = input_proj[:CANDIDATE]
            candidate = input_proj[CANDIDATE]
            gates += hidden_proj[:CANDIDATE]
            gates.clip(0, 1, out=gates)
            np.maximum(
                gates[UPDATE], min_updates.take(step_symbols, axis=0), out=gates[UPDATE]
            )
            candidate += gates[RESET] * hidden_proj[CANDIDATE]
            candidate /= 1 + np.abs(candidate)
            prev_state = state
            state = state + gates[UPDATE] * (candidate - state)
            yield _StepCache(
                prev_state, gates, hidden_proj[CANDIDATE], candidate, state
            )

    def _through_time(
        self,
        direction: int,
        symbols: np.ndarray,
        trace: list[_StepCache],
        d_outputs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time for one direction; return its input and recurrent weight gradients."""
        d_recurrent = np.zeros_like(self.recurrent[direction])
        d_input_projs = []
        d_from_next = 0
        for step, d_output in zip(trace[::-1], d_outputs[::-1]):
            d_state = d_output + d_from_next
            d_candidate = (
                d_state * step.gates[UPDATE] * (1 - np.abs(step.candidate)) ** 2
            )
            d_gates = np.stack(
                [d_state * (step.candidate - step.before), d_candidate * step.memory]
            )
            d_gates *= (step.gates > [[[MIN_UPDATE]], [[0]]]) & (step.gates < 1)
            d_hidden_proj = np.stack([*d_gates, d_candidate * step.gates[RESET]])
            d_input_projs.append(np.stack([*d_gates, d_candidate], axis=1))
            d_recurrent += step.before.T @ d_hidden_proj
            d_from_next = d_state * (1 - step.gates[UPDATE]) + (
                d_hidden_proj @ self.recurrent[direction].mT
            ).sum(axis=0)

        columns = np.reshape(d_input_projs[::-1], (symbols.size, -1)).T
        d_inputs = np.array(
            [np.bincount(symbols.ravel(), column, PADDING + 1) for column in columns]
        )
        return d_inputs.reshape(3, -1, PADDING + 1).mT, d_recurrent


def _softmax(logits: np.ndarray) -> np.ndarray:
    for logit in logits:
        np.exp(logit - logit.max(axis=0), out=logit)
        logit /= logit.sum(axis=0)
    return logits
