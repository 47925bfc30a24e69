"""Gated recurrent unit (GRU) network (Cho et al. 2014) run by each language model task.

A hierarchical softmax predicts one of ``SLOTS`` token IDs in two steps: first a class, then a
member of that class (Goodman 2001). This takes two small softmaxes instead of one large one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

CLASSES = 64
MEMBERS = 64
SLOTS = CLASSES * MEMBERS

# End-of-document token ID, also used as the input for predicting the next document's first token.
END_SLOT = 0

_LOGIT_LIMIT = 30
_SCORING_WINDOW_TOKENS = 4096


class Network:
    """GRU whose weights are views of a flat parameter vector. Gate order: update, reset, candidate.

    The output weights have one row per hidden unit, plus a final row for the biases.
    """

    def __init__(self, units: int, params: np.ndarray | None = None):
        shapes = [(3, SLOTS, units), (3, units, units), (units + 1, CLASSES)]
        shapes.append((CLASSES, units + 1, MEMBERS))
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        self.units = units
        self.flat = (
            np.zeros(ends[-1], np.float32)
            if params is None
            else params.astype(np.float32)
        )
        views = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.flat, ends), shapes)
        )
        self.inputs, self.recurrent, self.to_class, self.to_member = views

    @classmethod
    def untrained(cls, units: int, token_counts: np.ndarray, seed: int) -> Network:
        """Initialise a network that predicts the unigram distribution regardless of context."""
        network = cls(units)
        network.flat[:] = np.random.default_rng(seed).normal(0, 0.03, len(network.flat))
        # Bias some units to update slowly so they can retain long-range context such as the topic.
        network.inputs[0] += np.linspace(-3, 1, units)
        counts = token_counts.reshape(CLASSES, MEMBERS)
        network.to_class[-1] = np.log(counts.sum(axis=1) / counts.sum())
        network.to_member[:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_likelihoods(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each complete document in a token stream.

        Documents are batched longest first and dropped from the batch as they end. Hidden states
        carry over between windows, so each token is conditioned on its full preceding context.
        """
        longest_first = np.argsort(-lengths, kind="stable")
        starts = (lengths.cumsum() - lengths)[longest_first]
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        input_ids = np.roll(token_ids, 1)

        totals = np.zeros(len(lengths))
        state = np.zeros((len(lengths), self.units), np.float32)
        window, n_buffered = [], 0
        for t, batch_size in enumerate(batch_sizes.tolist()):
            positions = starts[:batch_size] + t
            state, *_ = self._step(input_ids[positions], state[:batch_size])
            window.append((state, token_ids[positions], longest_first[:batch_size]))
            n_buffered += batch_size
            if n_buffered >= _SCORING_WINDOW_TOKENS or t == len(batch_sizes) - 1:
                states, targets, doc_indices = map(np.concatenate, zip(*window))
                output = _HierarchicalSoftmax(self, states, targets)
                totals += np.bincount(
                    doc_indices[output.order], output.log_chances(), len(lengths)
                )
                window, n_buffered = [], 0
        return totals

    def gradient(
        self, input_ids: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Network, np.ndarray]:
        """Return the gradient of the summed loss and the final state for a (time, batch) window.

        Backpropagation is truncated at the start of the window and at document boundaries.
        """
        masks = (
            (input_ids != END_SLOT)
            .astype(np.float32)[:, :, None]
            .repeat(self.units, axis=2)
        )
        steps = []
        for token_ids, mask in zip(input_ids, masks):
            prev_state = state * mask
            state, *activations = self._step(token_ids, prev_state)
            steps.append((state, prev_state, *activations))

        grads = Network(self.units)
        output = _HierarchicalSoftmax(
            self, np.concatenate([step[0] for step in steps]), targets.ravel()
        )
        d_state = output.backward(grads).reshape(*targets.shape, self.units)
        d_input = np.empty((3, *d_state.shape), np.float32)
        recurrent_transposed = np.ascontiguousarray(self.recurrent.transpose(0, 2, 1))
        d_next = 0
        for t in reversed(range(len(steps))):
            new_state, prev_state, (update, reset), candidate_proj, candidate = steps[t]
            d_total = d_state[t] + d_next
            d_candidate = d_total * update
            d_direct = d_total - d_candidate
            d_input[2, t] = d_candidate * (1 - candidate * candidate)
            d_candidate_proj = d_input[2, t] * reset
            d_input[0, t] = d_direct * (new_state - prev_state)
            d_input[1, t] = d_candidate_proj * candidate_proj * (1 - reset)
            d_hidden_proj = np.stack([d_input[0, t], d_input[1, t], d_candidate_proj])
            grads.recurrent += prev_state.T @ d_hidden_proj
            d_next = (
                d_direct + (d_hidden_proj @ recurrent_transposed).sum(axis=0)
            ) * masks[t]

        flat_indices = input_ids.reshape(-1, 1).astype(
            np.intp
        ) * self.units + np.arange(self.units)
        for d_embedding, d_gate in zip(grads.inputs, d_input):
            np.add.at(d_embedding.reshape(-1), flat_indices.ravel(), d_gate.ravel())
        return grads, state

    def _step(self, token_ids: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the next hidden state, followed by the activations needed for backpropagation."""
        inputs = self.inputs.take(token_ids, axis=1)
        hidden_proj = state @ self.recurrent
        gates = inputs[:2]
        gates += hidden_proj[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate = np.tanh(inputs[2] + gates[1] * hidden_proj[2])
        return state + gates[0] * (candidate - state), gates, hidden_proj[2], candidate


class Trainer:
    """Trains a network in place using Adam and truncated backpropagation through time."""

    def __init__(self, network: Network, batch_size: int, window: int):
        self.network = network
        self._lanes = batch_size
        self._window = window
        self._momentum, self._energy = np.zeros((2, len(network.flat)), np.float32)
        self._steps = 0

    def learn(self, token_ids: np.ndarray, start_lr: float, end_lr: float) -> None:
        """Train for one pass over a stream of whole documents, split into a batch of sequences."""
        batch_size = min(self._lanes, len(token_ids))
        targets = np.resize(token_ids, (batch_size, -(-len(token_ids) // batch_size)))
        input_ids = np.resize(np.roll(token_ids, 1), targets.shape)
        state = np.zeros((batch_size, self.network.units), np.float32)
        starts = range(0, targets.shape[1], self._window)
        for start, lr in zip(
            starts, np.linspace(start_lr, end_lr, len(starts)).tolist()
        ):
            window = slice(start, start + self._window)
            grads, state = self.network.gradient(
                input_ids.T[window], targets.T[window], state
            )
            self._descend(grads.flat, lr)

    def _descend(self, grads: np.ndarray, lr: float) -> None:
        """Apply one Adam step, using decayed sums as moments and ``grads`` as scratch space."""
        self._steps += 1
        # The epsilon keeps the moments of unused tokens out of the slow subnormal range.
        grads += 1e-12
        self._momentum *= 0.9
        self._momentum += grads
        self._energy *= 0.99
        self._energy += np.square(grads, out=grads)

        step = np.sqrt(self._energy, out=grads)
        step += 1
        np.divide(self._momentum, step, out=step)
        step *= lr * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self.network.flat -= step


class _HierarchicalSoftmax:
    """Class and member softmaxes for a batch. ``order`` sorts the rows by target class."""

    def __init__(self, network: Network, states: np.ndarray, targets: np.ndarray):
        self._network = network
        self.order = np.argsort((targets // MEMBERS).astype(np.uint8), kind="stable")
        classes, members = np.divmod(targets[self.order], MEMBERS)
        self._bounds = np.searchsorted(classes, np.arange(CLASSES + 1)).tolist()
        self._states = np.ones((len(targets), network.units + 1), np.float32)
        self._states[:, :-1] = states.take(self.order, axis=0)

        member_logits = np.empty((len(targets), MEMBERS), np.float32)
        for class_id, rows in self._classes():
            np.dot(
                self._states[rows], network.to_member[class_id], out=member_logits[rows]
            )
        self._class = _Softmax(self._states @ network.to_class, classes)
        self._member = _Softmax(member_logits, members)

    def log_chances(self) -> np.ndarray:
        return self._class.log_chances() + self._member.log_chances()

    def backward(self, grads: Network) -> np.ndarray:
        """Write the output weight gradients to ``grads`` and return the hidden state gradients."""
        d_class = self._class.errors()
        d_member = self._member.errors()
        grads.to_class[:] = self._states.T @ d_class
        d_state = np.empty((len(self.order), self._network.units), np.float32)
        member_weights = np.ascontiguousarray(
            self._network.to_member[:, :-1].transpose(0, 2, 1)
        )
        for class_id, rows in self._classes():
            np.dot(self._states[rows].T, d_member[rows], out=grads.to_member[class_id])
            np.dot(d_member[rows], member_weights[class_id], out=d_state[rows])
        d_state += d_class @ np.ascontiguousarray(self._network.to_class[:-1].T)
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return d_state.take(inverse_order, axis=0)

    def _classes(self) -> Iterator[tuple[int, slice]]:
        ranges = enumerate(pairwise(self._bounds))
        return (
            (class_id, slice(start, end))
            for class_id, (start, end) in ranges
            if start < end
        )


class _Softmax:
    """Row-wise softmax with one target index per row. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._weights = np.exp(
            logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits
        )
        self._totals = self._weights @ np.ones(logits.shape[1], np.float32)
        self._chosen = np.arange(len(logits)) * logits.shape[1] + targets

    def log_chances(self) -> np.ndarray:
        return np.log(self._weights.take(self._chosen) / self._totals)

    def errors(self) -> np.ndarray:
        """Compute the loss gradient w.r.t. the logits in place, invalidating this instance."""
        self._weights *= (1 / self._totals)[:, None]
        self._weights.reshape(-1)[self._chosen] -= 1
        return self._weights
