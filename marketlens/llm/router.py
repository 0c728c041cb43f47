"""Learned partitions of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small neural
network is then trained to predict which partitions contain a given vector's neighbours.
"""

from dataclasses import dataclass

import numpy as np

from marketlens.llm.arrays import counts_to_offsets
from marketlens.llm.learning import Adam, Weights, random_weights, softmax

_GRAPH_DEGREE = 10
_MAX_IMBALANCE = 1.05
_NUM_SWEEPS = 12
_HIDDEN_SIZE = 128
_STEPS, _BATCH, _RATE = 600, 256, 0.01
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Router:
    """A two-layer classifier that maps L2-normalised vectors to partitions."""

    centre: np.ndarray
    scale: float
    weights: Weights

    @property
    def n_partitions(self) -> int:
        """The number of partitions, one per output class."""
        return len(self.weights["output_bias"])

    @classmethod
    def fit(cls, sample: np.ndarray, n_partitions: int, seed: int = 0) -> "Router":
        """Partition the sample's k-NN graph and train a router to predict neighbour partitions."""
        rng = np.random.default_rng(seed)
        unit_vectors = _l2_normalise(sample)
        graph = build_knn_graph(unit_vectors)
        assignments = balanced_partition(unit_vectors, graph, n_partitions, rng)
        neighbourhood_labels = assignments[
            np.column_stack([np.arange(len(graph)), graph])
        ]
        weights = {
            "hidden": random_weights(rng, sample.shape[1], _HIDDEN_SIZE),
            "hidden_bias": np.zeros(_HIDDEN_SIZE, np.float32),
            "output": random_weights(rng, _HIDDEN_SIZE, n_partitions) / 10,
            "output_bias": np.zeros(n_partitions, np.float32),
        }
        centre = unit_vectors.mean(axis=0)
        router = cls(centre, float((unit_vectors - centre).std()) or 1.0, weights)
        inputs = router._inputs(sample)
        optimiser = Adam(weights)
        for step in range(_STEPS):
            batch_idx = rng.integers(len(sample), size=_BATCH)
            hidden, logits = router._layers(inputs[batch_idx])
            d_logits = softmax(logits, axis=1)
            for labels in neighbourhood_labels[batch_idx].T:
                d_logits[np.arange(_BATCH), labels] -= 1 / neighbourhood_labels.shape[1]
            d_hidden = d_logits @ weights["output"].T * (hidden > 0)
            gradients = {
                "hidden": inputs[batch_idx].T @ d_hidden,
                "hidden_bias": d_hidden.sum(axis=0),
                "output": hidden.T @ d_logits,
                "output_bias": d_logits.sum(axis=0),
            }
            optimiser.step(gradients, _RATE * (1 - step / _STEPS))
        return router

    def route(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's top ``n_probes`` partitions in descending order of probability."""
        _, logits = self._layers(self._inputs(vectors))
        if n_probes == 1:
            return logits.argmax(axis=1)[:, None]
        return np.argsort(-logits, axis=1, kind="stable")[:, :n_probes]

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        return (_l2_normalise(vectors) - self.centre) / np.float32(self.scale)

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            inputs @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours, excluding the vector itself."""
    degree = min(_GRAPH_DEGREE, len(vectors) - 1)
    graph = np.empty((len(vectors), degree), np.int64)
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        distances = -vectors[start : start + _ROWS_PER_BATCH] @ vectors.T
        np.fill_diagonal(distances[:, start:], np.inf)
        graph[start : start + _ROWS_PER_BATCH] = np.argpartition(distances, degree)[
            :, :degree
        ]
    return graph


def balanced_partition(
    vectors: np.ndarray, graph: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to partitions at most 5% above the mean size, keeping the edge cut small.

    Assignments are initialised with balanced k-means. Each sweep then moves a random half of the
    nodes to the partition that holds most of their neighbours, subject to capacity.
    """
    capacity = np.full(
        n_partitions, int(np.ceil(_MAX_IMBALANCE * len(vectors) / n_partitions))
    )
    centroids = vectors[
        rng.choice(len(vectors), n_partitions, replace=n_partitions > len(vectors))
    ]
    for _ in range(_NUM_SWEEPS):
        similarity = vectors @ centroids.T
        assignments = _assign_with_capacity(similarity, capacity)
        centroids = np.zeros_like(centroids)
        np.add.at(centroids, assignments, vectors)
        centroids = _l2_normalise(centroids)

    nodes = np.repeat(np.arange(len(graph)), graph.shape[1])
    neighbours = graph.ravel()
    for _ in range(_NUM_SWEEPS):
        # Centroid similarity is weighted below a single edge, so it only breaks ties.
        votes = similarity / 2
        np.add.at(votes, (nodes, assignments[neighbours]), np.float32(1))
        np.add.at(votes, (neighbours, assignments[nodes]), np.float32(1))
        move_mask = rng.random(len(graph)) < 0.5
        remaining_capacity = capacity - np.bincount(
            assignments[~move_mask], minlength=n_partitions
        )
        assignments[move_mask] = _assign_with_capacity(
            votes[move_mask], remaining_capacity
        )
    return assignments


def _assign_with_capacity(scores: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each row to its top-scoring column with free capacity; higher scores take priority."""
    assignments = np.empty(len(scores), np.int64)
    pending = np.arange(len(scores))
    capacity = capacity.copy()
    while len(pending):
        preferred = np.where(capacity > 0, scores[pending], -np.inf).argmax(axis=1)
        order = np.lexsort((-scores[pending, preferred], preferred))
        pending = pending[order]
        preferred = preferred[order]
        demand = np.bincount(preferred, minlength=len(capacity))
        is_assigned = (
            np.arange(len(pending)) - counts_to_offsets(demand)[preferred]
            < capacity[preferred]
        )
        assignments[pending[is_assigned]] = preferred[is_assigned]
        pending = pending[~is_assigned]
        capacity = (capacity - demand).clip(min=0)
    return assignments


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    tiny = np.finfo(vectors.dtype).tiny
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(min=tiny)
    return (
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(min=tiny)
    ).astype("f4")
