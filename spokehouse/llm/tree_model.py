"""A tree-structured graphical model with binary node labels and sum-product inference.

Each node's features produce three scores. Two define the pairwise potential with its parent: the
log-odds of a positive label given a negative parent and given a positive parent. The third is its
unary evidence. Pairwise potentials sum to one for each parent state, so children influence their
parent only through their evidence; the number of children has no effect by itself.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from spokehouse.llm.batches import Ragged, lengths_to_offsets
from spokehouse.llm.optimizer import Adam, sigmoid

_TREES_PER_STEP = 24
_LEARNING_RATES = (0.1, 0.1, 0.1, 0.05, 0.05, 0.05, 0.02, 0.01, 0.003)
_MIN_STEPS_PER_RATE = 25
_WEIGHT_DECAY = 0.004
# Fraction of features dropped per step, so that each learns to predict without the others.
_DROPOUT = 0.2


@dataclass(frozen=True)
class Tree:
    """Per-node parent index (-1 for roots), features and evidence weight; children come first."""

    parents: list[int]
    features: list[list[str]]
    importance: list[float]


class TreeBatch:
    """Trees flattened into arrays, so message passing is vectorized across each depth level."""

    def __init__(self, trees: Sequence[Tree], feature_ids: Mapping[str, int]):
        self.offsets = lengths_to_offsets([len(tree.parents) for tree in trees])
        local_parents = np.array(
            [parent for tree in trees for parent in tree.parents], np.int64
        )
        starts = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        # Attach all roots to a virtual node whose label is always positive.
        self.parents = np.where(
            local_parents < 0, len(local_parents), local_parents + starts
        )
        self.importance = np.array(
            [weight for tree in trees for weight in tree.importance]
        )

        ids_by_node = [
            [feature_ids[name] for name in names if name in feature_ids]
            for tree in trees
            for names in tree.features
        ]
        flat_ids = np.array(
            [feature_id for ids in ids_by_node for feature_id in ids], np.int64
        )
        self.features = Ragged(
            flat_ids, lengths_to_offsets([len(ids) for ids in ids_by_node])
        )

        depths = [0] * (len(local_parents) + 1)
        for node, parent in reversed(list(enumerate(self.parents.tolist()))):
            depths[node] = depths[parent] + 1
        by_depth = np.argsort(depths[:-1], kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(depths)[1:])[:-1])

    def potentials(
        self, weights: np.ndarray, feature_scales: np.ndarray | float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's log-odds for both parent states, and its unary evidence."""
        ids = self.features.values
        scores = np.array(
            [self.features.sums(row[ids] * feature_scales) for row in weights]
        )
        return scores[:2], scores[2] * self.importance

    def sum_product(
        self, log_odds: np.ndarray, evidence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's positive-label probability, both marginal and per parent state."""
        subtree_evidence = np.append(evidence, 0)
        for nodes in reversed(self.levels):
            logits = log_odds[:, nodes]
            neg_message, pos_message = np.logaddexp(
                0, logits + subtree_evidence[nodes]
            ) - np.logaddexp(0, logits)
            np.add.at(subtree_evidence, self.parents[nodes], pos_message - neg_message)

        conditionals = sigmoid(log_odds + subtree_evidence[:-1])
        marginals = np.ones(len(subtree_evidence))
        for nodes in self.levels:
            parent_probs = marginals[self.parents[nodes]]
            marginals[nodes] = (1 - parent_probs) * conditionals[
                0, nodes
            ] + parent_probs * conditionals[1, nodes]
        return marginals[:-1], conditionals

    def gradient(
        self,
        weights: np.ndarray,
        labels: np.ndarray,
        feature_scales: np.ndarray | float = 1.0,
    ) -> np.ndarray:
        """Compute the negative log-likelihood gradient: expected minus observed feature counts."""
        log_odds, evidence = self.potentials(weights, feature_scales)
        marginals, conditionals = self.sum_product(log_odds, evidence)

        def compute_statistics(
            node_probs: np.ndarray, conditional_probs: np.ndarray
        ) -> np.ndarray:
            parent_probs = np.append(node_probs, 1.0)[self.parents]
            edge_stats = np.array([1 - parent_probs, parent_probs]) * (
                conditional_probs - sigmoid(log_odds)
            )
            return np.vstack([edge_stats, node_probs * self.importance])

        errors = compute_statistics(marginals, conditionals) - compute_statistics(
            labels, labels
        )
        ids = self.features.values
        nodes = self.features.owners
        feature_gradients = [
            np.bincount(ids, row[nodes] * feature_scales, weights.shape[1])
            for row in errors
        ]
        return np.array(feature_gradients)


@dataclass(frozen=True)
class TreeModel:
    feature_ids: dict[str, int]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, trees: Sequence[Tree], labels: Sequence[Sequence[bool]]
    ) -> "TreeModel":
        """Fit the model by maximizing the conditional likelihood of each tree's labels."""
        feature_names = sorted(
            {name for tree in trees for names in tree.features for name in names}
        )
        feature_ids = {name: index for index, name in enumerate(feature_names)}
        num_batches = -(-len(trees) // _TREES_PER_STEP)
        batches = [
            (
                TreeBatch(trees[start::num_batches], feature_ids),
                np.concatenate(labels[start::num_batches]) * 1.0,
            )
            for start in range(num_batches)
        ]
        weights = np.zeros((3, len(feature_names)))
        rng = np.random.default_rng(0)
        for learning_rate in _LEARNING_RATES if batches else ():
            optimizer = Adam(weights, learning_rate)
            weights = optimizer.parameters
            for batch, batch_labels in batches * -(-_MIN_STEPS_PER_RATE // num_batches):
                dropout_mask = (rng.random(len(batch.features.values)) > _DROPOUT) / (
                    1 - _DROPOUT
                )
                optimizer.step(
                    batch.gradient(weights, batch_labels, dropout_mask)
                    + _WEIGHT_DECAY * weights
                )
        return cls(feature_ids, weights)

    def marginals(self, trees: Sequence[Tree]) -> list[np.ndarray]:
        """Return the marginal probability of a positive label for each node of each tree."""
        batch = TreeBatch(trees, self.feature_ids)
        return np.split(
            batch.sum_product(*batch.potentials(self.weights))[0], batch.offsets[1:-1]
        )
