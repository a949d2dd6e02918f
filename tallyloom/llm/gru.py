"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), run within a single task.

Symbol ``s`` is member ``s // classes`` of class ``s % classes``, so a prediction needs two small softmaxes instead of
one over the full vocabulary. Symbol 0 marks the end of a document and resets the hidden state when read. Symbol arrays
are time-major, with shape (time, batch).
"""

from itertools import pairwise

import numpy as np

from tallyloom.llm.batches import lengths_to_offsets

END_SYMBOL = 0

Weights = dict[str, np.ndarray]

_SCORE_BATCH_SIZE = 16384
_MAX_BATCH_SEQUENCES = 256
# Short streams use a smaller batch size so that they still yield this many updates.
_MIN_UPDATES = 128
# Logits up to this magnitude can be exponentiated and summed without overflowing float32.
_MAX_SAFE_LOGIT = 80


def init_weights(
    priors: np.ndarray, num_classes: int, hidden_size: int, seed: int
) -> Weights:
    """Initialize random weights that predict each symbol with its prior probability, regardless of context."""
    rng = np.random.default_rng(seed)
    priors_by_class = priors.reshape(-1, num_classes).T
    weights = {
        "embedding": rng.normal(0, 0.1, (len(priors), hidden_size)),
        # Gate order: update, reset, candidate.
        "input": rng.normal(0, hidden_size**-0.5, (3, hidden_size, hidden_size)),
        "recurrent": rng.normal(0, hidden_size**-0.5, (3, hidden_size, hidden_size)),
        "bias": np.zeros((3, 1, hidden_size)),
        # The last column of each output layer is its bias.
        "classes": np.zeros((1, num_classes, hidden_size + 1)),
        "members": np.zeros((*priors_by_class.shape, hidden_size + 1)),
    }
    weights["bias"][0] = 1
    weights["classes"][0, :, -1] = np.log(priors_by_class.sum(axis=1))
    weights["members"][:, :, -1] = np.log(priors_by_class)
    return {name: array.astype(np.float32) for name, array in weights.items()}


class ForwardPass:
    """A forward pass over one window, exposing the target log probabilities (``log_chances``) and final ``state``.

    Input projections do not depend on the hidden state, so they are computed once per distinct symbol.
    """

    def __init__(
        self,
        weights: Weights,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ):
        is_present = np.bincount(inputs.ravel()) > 0
        self._symbols = np.flatnonzero(is_present)
        self._inputs = (np.cumsum(is_present) - 1).take(inputs)
        self._weights, self._embedded, self._steps = (
            weights,
            weights["embedding"].take(self._symbols, axis=0),
            [],
        )
        symbol_proj = self._embedded @ weights["input"] + weights["bias"]
        features = np.ones((*inputs.shape, state.shape[1] + 1), state.dtype)
        state = state.copy()
        for step, is_end in enumerate(inputs == END_SYMBOL):
            (end_indices,) = is_end.nonzero()
            state[end_indices] = 0
            activations = symbol_proj.take(self._inputs[step], axis=1)
            hidden_proj = state @ weights["recurrent"]
            gates, (update, reset, candidate) = activations[:2], activations
            gates += hidden_proj[:2]
            _sigmoid_inplace(gates)
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            self._steps.append((state, activations, hidden_proj[2], end_indices))
            features[step, :, :-1] = state = candidate + update * (state - candidate)
        self.state = state

        features = features.reshape(inputs.size, -1)
        members, classes = np.divmod(targets.ravel(), len(weights["members"]))
        self._order = np.argsort(classes, kind="stable")
        class_offsets = lengths_to_offsets(
            np.bincount(classes, minlength=len(weights["members"]))
        )
        self._classes = _GroupedSoftmax(
            weights["classes"], features, classes, [0, inputs.size]
        )
        self._members = _GroupedSoftmax(
            weights["members"],
            features.take(self._order, axis=0),
            members[self._order],
            class_offsets,
        )
        log_probs = self._classes.log_chances.copy()
        log_probs[self._order] += self._members.log_chances
        self.log_chances = log_probs.reshape(inputs.shape)

    def gradients(self) -> Weights:
        """Return gradients of the window's negative log-likelihood, with backpropagation truncated at its start."""
        weights, num_steps, (batch_size, hidden_size) = (
            self._weights,
            len(self._steps),
            self.state.shape,
        )
        grads = {
            name: np.zeros_like(weights[name]) for name in ("embedding", "recurrent")
        }
        grads["classes"], grad_output = self._classes.gradients()
        grads["members"], grad_member_features = self._members.gradients()
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        grad_output = (
            grad_output + grad_member_features.take(inverse_order, axis=0)
        ).reshape(num_steps, batch_size, hidden_size)

        grad_state = 0
        recurrent_transposed = weights["recurrent"].mT.copy()
        grad_gates = np.empty((3, batch_size, hidden_size), self.state.dtype)
        grad_input_proj = np.empty(
            (3, num_steps, batch_size, hidden_size), self.state.dtype
        )
        for step in reversed(range(num_steps)):
            state, (update, reset, candidate), hidden_proj, end_indices = self._steps[
                step
            ]
            grad_state = grad_state + grad_output[step]
            grad_carry = grad_state * update
            grad_candidate = grad_state - grad_carry
            np.multiply(grad_candidate * update, state - candidate, out=grad_gates[0])
            np.multiply(grad_candidate, 1 - candidate * candidate, out=grad_gates[2])
            grad_hidden_proj = grad_gates[2] * reset
            np.multiply(grad_hidden_proj * hidden_proj, 1 - reset, out=grad_gates[1])
            grad_input_proj[:, step] = grad_gates
            grad_gates[2] = grad_hidden_proj
            grads["recurrent"] += state.T @ grad_gates
            grad_state = grad_carry + np.sum(grad_gates @ recurrent_transposed, axis=0)
            grad_state[end_indices] = 0

        grad_symbol_proj = np.zeros((3, *self._embedded.shape), grad_input_proj.dtype)
        flat_indices = (
            np.arange(self._embedded.size)
            .reshape(-1, hidden_size)
            .take(self._inputs, axis=0)
            .ravel()
        )
        for per_symbol, per_input in zip(grad_symbol_proj, grad_input_proj):
            np.add.at(per_symbol.ravel(), flat_indices, per_input.ravel())
        grads["bias"] = (
            np.ones((1, len(self._symbols)), grad_symbol_proj.dtype) @ grad_symbol_proj
        )
        grads["input"] = self._embedded.T @ grad_symbol_proj
        grads["embedding"][self._symbols] = np.sum(
            grad_symbol_proj @ weights["input"].mT.copy(), axis=0
        )
        return grads


def _sigmoid_inplace(values: np.ndarray) -> None:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


class _GroupedSoftmax:
    """A separate softmax layer for each contiguous group of ``features``, delimited by ``offsets``."""

    def __init__(
        self,
        layers: np.ndarray,
        features: np.ndarray,
        targets: np.ndarray,
        offsets: np.ndarray,
    ):
        self._layers, self._features = layers, features
        self._runs = [slice(start, end) for start, end in pairwise(offsets)]
        self._targets = targets.astype(np.int64) * len(targets) + np.arange(
            len(targets)
        )
        logits = np.empty((layers.shape[1], len(targets)), features.dtype)
        for layer, group in zip(layers, self._runs):
            np.matmul(layer, features[group].T, out=logits[:, group])
        # Features lie in [-1, 1], so the L1 norms of the weight rows bound the logits.
        if np.einsum("ijk->ij", np.abs(layers)).max() > _MAX_SAFE_LOGIT:
            logits -= logits.max(axis=0)
        target_logits = logits.take(self._targets)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=0)
        self.log_chances = target_logits - np.log(self._totals)

    def gradients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients with respect to the layers and the features, excluding the constant bias feature."""
        grad_logits = self._odds * (1 / self._totals)
        grad_logits.ravel()[self._targets] -= 1
        grad_layers = np.empty_like(self._layers)
        grad_features = np.empty_like(self._features[:, :-1], order="C")
        for i, group in enumerate(self._runs):
            np.matmul(grad_logits[:, group], self._features[group], out=grad_layers[i])
            np.matmul(
                grad_logits[:, group].T,
                self._layers[i, :, :-1],
                out=grad_features[group],
            )
        return grad_layers, grad_features


class Trainer:
    """Train a copy of the weights with Adam (Kingma and Ba, 2015) and truncated backpropagation through time."""

    def __init__(self, weights: Weights, bptt_steps: int, learning_rate: float):
        self.weights = {name: array.copy() for name, array in weights.items()}
        self._window = bptt_steps
        self._rate = learning_rate
        self._updates = 0
        self._moments = {
            name: np.zeros((2, *array.shape), array.dtype)
            for name, array in weights.items()
        }

    def learn(self, stream: np.ndarray) -> None:
        """Train one epoch on concatenated documents, split into equal-length sequences. The last one wraps around."""
        batch_size = min(
            max(len(stream) // (self._window * _MIN_UPDATES), 1), _MAX_BATCH_SEQUENCES
        )
        shape = batch_size, -(-len(stream) // batch_size)
        inputs, targets = (
            np.resize(symbols, shape).T.copy()
            for symbols in (np.roll(stream, 1), stream)
        )
        state = _zero_state(self.weights, batch_size)
        for start in range(0, len(inputs), self._window):
            steps = slice(start, start + self._window)
            forward = ForwardPass(self.weights, state, inputs[steps], targets[steps])
            self._update(forward.gradients())
            state = forward.state

    def _update(self, grads: Weights) -> None:
        self._updates += 1
        step_size = (
            self._rate * (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        )
        for name, (first_moment, second_moment) in self._moments.items():
            # Add an epsilon so that the moments of unused weights do not decay into subnormal floats, which are slow.
            grad = grads[name] + 1e-12
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            self.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 0.1)
            )


def _zero_state(weights: Weights, batch_size: int) -> np.ndarray:
    return np.zeros(
        (batch_size, weights["embedding"].shape[1]), weights["embedding"].dtype
    )


def compute_log_likelihoods(
    weights: Weights, stream: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood (natural log) of each document in a stream. Documents must end with ``END_SYMBOL``.

    Each document is one sequence in a batch, with its hidden state carried across windows. Documents are sorted by
    descending length, so the active sequences always form a prefix of the batch.
    """
    order = np.argsort(-np.diff(offsets), kind="stable")
    log_likelihoods = np.zeros(len(order))
    for start in range(0, len(order), 2 * _MAX_BATCH_SEQUENCES):
        doc_indices = order[start : start + 2 * _MAX_BATCH_SEQUENCES]
        positions = offsets[doc_indices]
        ends = offsets[doc_indices + 1]
        state = _zero_state(weights, len(doc_indices))
        while num_active := np.count_nonzero(positions < ends):
            num_steps = min(
                _SCORE_BATCH_SIZE // num_active,
                ends[num_active // 2] - positions[num_active // 2],
            )
            indices = positions[:num_active] + np.arange(num_steps)[:, None]
            inputs, targets = (
                stream.take(indices + shift, mode="wrap") for shift in (-1, 0)
            )
            forward = ForwardPass(weights, state[:num_active], inputs, targets)
            log_likelihoods[doc_indices[:num_active]] += (
                forward.log_chances * (indices < ends[:num_active])
            ).sum(axis=0, dtype=np.float64)
            positions = positions + num_steps
            state = forward.state
    return log_likelihoods
