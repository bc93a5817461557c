"""A hierarchical log-bilinear language model over the leaves of a word tree.

The prediction vector is the sum of the context embeddings, each multiplied by a position-specific
matrix. A node's score is the dot product of that vector with its output embedding, and a word's
probability is the product of the softmax probabilities along its path (Mnih and Hinton, 2009).
Training uses noise-contrastive estimation (NCE) to avoid normalization (Mnih and Teh, 2012).
"""

import numpy as np

from tallymark.llm.arrays import find_run_bounds
from tallymark.llm.word_tree import BRANCHING_FACTOR, WordTree

# Row indices into the weight matrix, and one row of values per index.
SparseRows = tuple[np.ndarray, np.ndarray]

# The end-of-text leaf, also used to pad the context at the start of a text.
BOUNDARY_TOKEN = 0
# The context is the previous two words plus the previous word's parent, which rare words share.
CONTEXT_SIZE = 3
EMBEDDING_DIM = 16
NOISE_SAMPLES = 2

_NOISE_TABLE_SIZE = 256
# Uniform fraction of the noise distribution, so that every sibling gets a sampling table slot.
_UNIFORM_NOISE_SHARE = 0.25
# Initial AdaGrad accumulator value, which keeps a word's first few updates small.
_ADAGRAD_DAMPING = 0.3
# Learning rate multiplier for the position matrices.
_POSITION_LEARNING_RATE = 0.2
_INIT_SCALE = 0.1
# Probability floor for unused nodes: negligible in any sum, but keeps the logarithm finite.
_SHARE_EPSILON = 1e-25
# The levels nearest the root have so few sibling groups that it is faster to score all siblings.
_NARROW_LEVELS = 2
_TOKENS_PER_BATCH = 2**20
_TOKENS_PER_MATMUL = 2048


class LogBilinear:
    """Model weights, stored as views of one flat vector so that replicas can be averaged."""

    def __init__(self, vector: np.ndarray, tree: WordTree):
        self.vector = vector.astype(np.float32)
        self.tree = tree
        rows = self.vector.reshape(-1, EMBEDDING_DIM)
        self.inputs, self.outputs, positions = np.split(
            rows, [tree.n_nodes, 2 * tree.n_nodes]
        )
        self.positions = positions.reshape(CONTEXT_SIZE, EMBEDDING_DIM, EMBEDDING_DIM)

    @classmethod
    def untrained(cls, tree: WordTree, seed: int) -> "LogBilinear":
        """Create a model that predicts each leaf's share of the tree's mass in any context."""
        model = cls(
            np.zeros((2 * tree.n_nodes + CONTEXT_SIZE * EMBEDDING_DIM) * EMBEDDING_DIM),
            tree,
        )
        model.outputs[:] = np.random.default_rng(seed).normal(
            0, _INIT_SCALE, model.outputs.shape
        )
        model.positions[:] = np.eye(EMBEDDING_DIM)
        model.positions[1] *= 0.5
        return model

    def contexts(self, leaves: np.ndarray) -> np.ndarray:
        """Return the ``CONTEXT_SIZE`` context nodes of each token in concatenated complete texts."""
        prev = np.insert(leaves[:-1], 0, BOUNDARY_TOKEN)
        second_prev = np.where(
            prev == BOUNDARY_TOKEN,
            BOUNDARY_TOKEN,
            np.insert(prev[:-1], 0, BOUNDARY_TOKEN),
        )
        return np.stack(
            [prev, second_prev, self.tree.parents(prev)], axis=1, dtype=np.int32
        ).T

    def log_probabilities(self, contexts: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the exactly normalized natural log probability of each leaf given its context.

        Tokens in the same sibling group are scored with a single matrix multiplication.
        """
        split_points = range(_TOKENS_PER_BATCH, len(leaves), _TOKENS_PER_BATCH)
        batch_results = map(
            self._log_probabilities,
            np.hsplit(contexts, split_points),
            np.split(leaves, split_points),
        )
        return np.concatenate(list(batch_results))

    def _log_probabilities(
        self, contexts: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        # Each node's bias is its log prior, appended as an extra embedding dimension.
        biases = np.log(
            self.tree.shares.reshape(-1, 1).clip(min=_SHARE_EPSILON)
        ).astype(np.float32)
        siblings = np.hstack([self.outputs, biases]).reshape(
            -1, BRANCHING_FACTOR, EMBEDDING_DIM + 1
        )
        order = np.argsort(leaves, kind="stable")
        log_probs = np.empty(len(leaves))
        token_contexts = np.ascontiguousarray(contexts.T)
        for indices in np.split(
            order, range(_TOKENS_PER_MATMUL, len(order), _TOKENS_PER_MATMUL)
        ):
            inputs = self.inputs.take(token_contexts.take(indices, axis=0).T, axis=0)
            predictions = np.ones((len(indices), EMBEDDING_DIM + 1), np.float32)
            path_log_probs = 0
            predictions[:, :-1] = (inputs @ self.positions).sum(axis=0)
            for nodes in self.tree.paths(leaves[indices]):
                group_ids = nodes // BRANCHING_FACTOR
                scores = _score_siblings(siblings, group_ids, predictions)
                scores -= scores.max(axis=0)
                target_scores = scores[
                    nodes - group_ids * BRANCHING_FACTOR, np.arange(len(indices))
                ]
                path_log_probs += target_scores - np.log(
                    np.exp(scores, out=scores).sum(axis=0)
                )
            log_probs[indices] = path_log_probs
        return log_probs


class Trainer:
    """Trains a model in place using noise-contrastive estimation and row-wise AdaGrad."""

    def __init__(
        self, model: LogBilinear, learning_rate: float, rng: np.random.Generator
    ):
        self._model, self._random = model, rng
        priors = model.tree.shares
        uniform_probs = (priors > 0) / (priors > 0).sum(axis=1, keepdims=True)
        noise_probs = (
            1 - _UNIFORM_NOISE_SHARE
        ) * priors + _UNIFORM_NOISE_SHARE * uniform_probs
        slot_counts = np.diff(
            np.rint(noise_probs.cumsum(axis=1) * _NOISE_TABLE_SIZE), prepend=0
        ).ravel()
        self._tickets = np.repeat(
            np.arange(len(slot_counts), dtype=np.int32), slot_counts.astype(int)
        )
        odds = (
            priors.ravel().clip(min=_SHARE_EPSILON)
            * _NOISE_TABLE_SIZE
            / np.maximum(slot_counts, 1)
        )
        self.prior_log_odds = np.log(odds / NOISE_SAMPLES).astype(np.float32)
        self._squares = np.full(
            len(model.vector) // EMBEDDING_DIM, _ADAGRAD_DAMPING, np.float32
        )
        self._rates = np.full_like(self._squares, learning_rate)
        self._rates[2 * model.tree.n_nodes :] *= _POSITION_LEARNING_RATE

    def step(self, contexts: np.ndarray, leaves: np.ndarray) -> None:
        """Run one optimization step on a batch of tokens."""
        order = np.argsort(leaves, kind="stable")
        contexts = contexts.T.take(order, axis=0).T
        paths = self._model.tree.paths(leaves[order])
        sampled_slots = self._random.integers(
            _NOISE_TABLE_SIZE, size=(NOISE_SAMPLES, *paths.shape)
        )
        noise_nodes = self._tickets[
            paths // BRANCHING_FACTOR * _NOISE_TABLE_SIZE + sampled_slots
        ]
        rows, gradient = self.gradient(
            contexts, np.concatenate([paths[None], noise_nodes])
        )
        sum_squares = (
            self._squares[rows]
            + np.einsum("rd,rd->r", gradient, gradient) / EMBEDDING_DIM
        )
        self._squares[rows] = sum_squares
        updates = np.einsum(
            "r,rd->rd", self._rates[rows] / np.sqrt(sum_squares), gradient
        )
        # View each row as one void item so that take/put copy whole rows, not single elements.
        weights = self._model.vector.view(f"V{updates[0].nbytes}")
        updated_weights = weights.take(rows).view(np.float32)
        updated_weights -= updates.ravel()
        weights.put(rows, updated_weights.view(weights.dtype))

    def gradient(self, contexts: np.ndarray, candidates: np.ndarray) -> SparseRows:
        """Return the sparse gradient of the summed loss as weight row indices and their values.

        ``candidates[0]`` holds the true paths; the rest replace every node with a noise sample.
        """
        model = self._model
        n_nodes = self._model.tree.n_nodes
        inputs = model.inputs.take(contexts, axis=0)
        predictions = (inputs @ model.positions).sum(axis=0)
        prediction_grad, sparse_grads = 0, []
        for level, nodes in enumerate(candidates.swapaxes(0, 1)):
            is_narrow = candidates.shape[1] - level <= _NARROW_LEVELS
            gradient_fn = self._by_family if is_narrow else self._by_candidate
            level_grad, (rows, output_grad) = gradient_fn(predictions, nodes)
            prediction_grad = prediction_grad + level_grad
            sparse_grads.append((n_nodes + rows, output_grad))
        sparse_grads.append(
            _sum_by_row(contexts, prediction_grad @ model.positions.transpose(0, 2, 1))
        )
        position_grad = (inputs.transpose(0, 2, 1) @ prediction_grad).reshape(
            -1, EMBEDDING_DIM
        )
        sparse_grads.append(
            (2 * n_nodes + np.arange(len(position_grad)), position_grad)
        )
        return tuple(np.concatenate(arrays) for arrays in zip(*sparse_grads))

    def _errors(self, scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each candidate's predicted probability of being the true node, minus its label."""
        errors = 0.5 + 0.5 * np.tanh(0.5 * (scores + self.prior_log_odds.take(nodes)))
        errors[0] -= 1
        return errors

    def _by_candidate(
        self, predictions: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, SparseRows]:
        """Compute one level's prediction and output gradients by gathering each candidate's row."""
        outputs = self._model.outputs.take(nodes, axis=0)
        errors = self._errors(np.einsum("ctd,td->ct", outputs, predictions), nodes)
        output_grad = _sum_by_row(nodes, np.einsum("ct,td->ctd", errors, predictions))
        return np.einsum("ct,ctd->td", errors, outputs), output_grad

    def _by_family(
        self, predictions: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, SparseRows]:
        """Like ``_by_candidate``, but use matrix products per run of tokens in a sibling group."""
        siblings = self._model.outputs.reshape(-1, BRANCHING_FACTOR, EMBEDDING_DIM)
        group_ids = nodes[0] // BRANCHING_FACTOR
        flat_indices = (nodes - group_ids * BRANCHING_FACTOR) * len(
            group_ids
        ) + np.arange(len(group_ids))
        buffer = _score_siblings(siblings, group_ids, predictions)
        errors = self._errors(buffer.take(flat_indices), nodes)
        buffer.fill(0)
        np.add.at(buffer.ravel(), flat_indices.ravel(), errors.ravel())

        first_group = group_ids.min()
        run_bounds = find_run_bounds(group_ids).tolist()
        prediction_grad = np.empty_like(predictions)
        output_grad = np.zeros_like(siblings[first_group : group_ids.max() + 1])
        for start, end in zip(run_bounds, run_bounds[1:]):
            run = slice(start, end)
            group_id = group_ids[start]
            np.matmul(buffer[:, run].T, siblings[group_id], out=prediction_grad[run])
            output_grad[group_id - first_group] += buffer[:, run] @ predictions[run]
        output_grad = output_grad.reshape(-1, EMBEDDING_DIM)
        return prediction_grad, (
            first_group * BRANCHING_FACTOR + np.arange(len(output_grad)),
            output_grad,
        )


def _score_siblings(
    siblings: np.ndarray, group_ids: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Return a matrix whose column ``i`` scores the nodes of ``group_ids[i]`` against ``inputs[i]``."""
    scores = np.empty((BRANCHING_FACTOR, len(inputs)), np.float32)
    run_bounds = find_run_bounds(group_ids).tolist()
    for start, end in zip(run_bounds, run_bounds[1:]):
        np.matmul(
            siblings[group_ids[start]], inputs[start:end].T, out=scores[:, start:end]
        )
    return scores


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> SparseRows:
    """Return the distinct ``rows`` and, for each, the sum of its vectors in ``values``."""
    is_used = np.zeros(rows.max() + 1, bool)
    is_used[rows] = True
    distinct_rows = np.flatnonzero(is_used)
    codes = np.empty(len(is_used), np.int32)
    codes[distinct_rows] = np.arange(len(distinct_rows))
    # View float pairs as complex numbers so that each addition covers two dimensions.
    sums = np.zeros((len(distinct_rows), EMBEDDING_DIM // 2), np.complex64)
    flat_indices = (
        np.arange(sums.size).reshape(sums.shape).take(codes.take(rows), axis=0)
    )
    np.add.at(sums.ravel(), flat_indices.ravel(), values.ravel().view(np.complex64))
    return distinct_rows, sums.view(np.float32)
