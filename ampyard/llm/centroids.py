"""In-memory part of the vector index: balanced centroids and a graph for nearest-centroid search.

All vectors are L2-normalised. Distances are squared Euclidean, which ranks the same as cosine distance.
"""

from dataclasses import dataclass

import numpy as np

from ampyard.llm.arrays import lengths_to_offsets, concat_ranges

GRAPH_DEGREE = 24
BEAM_WIDTH = 32
_BISECTION_STEPS = 8
_CELLS_PER_BATCH = 1 << 22
_EPSILON = 1e-6


def pairwise_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return distances from `vectors` to `others`, clamped to at least `_EPSILON` so ratios are defined."""
    return np.maximum(2 - 2 * (vectors @ others.T), _EPSILON)


def _unit_centroid(vectors: np.ndarray) -> np.ndarray:
    total = vectors.sum(axis=0)
    norm = np.linalg.norm(total)
    return total / norm if norm > _EPSILON else vectors[0]


def fit_balanced_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of `k` equal-sized clusters, using bisecting k-means with median splits."""
    if k == 1:
        return _unit_centroid(sample)[None]
    split_idx = len(sample) * (k // 2) // k
    direction = sample[np.argmin(sample @ sample[0])] - sample[0]
    for _ in range(_BISECTION_STEPS):
        low, high = np.split(
            sample[np.argsort(sample @ direction, kind="stable")], [split_idx]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return np.vstack(
        [fit_balanced_centroids(low, k // 2), fit_balanced_centroids(high, k - k // 2)]
    )


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each vector's `k` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    batch_size = max(_CELLS_PER_BATCH // len(centroids), 1)
    indices, distances = [], []
    for start in range(0, len(vectors), batch_size):
        batch_distances = pairwise_distances(
            vectors[start : start + batch_size], centroids
        )
        top_k = np.argpartition(batch_distances, k - 1, axis=1)[:, :k]
        top_k = np.take_along_axis(
            top_k, np.lexsort((top_k, np.take_along_axis(batch_distances, top_k, 1))), 1
        )
        indices.append(top_k)
        distances.append(np.take_along_axis(batch_distances, top_k, 1))
    return np.vstack(indices), np.vstack(distances)


def assign(
    vectors: np.ndarray, centroids: np.ndarray, max_replicas: int, ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Assign vectors to posting lists, returning parallel arrays of vector and list indices.

    Each vector goes to its nearest list, and boundary vectors to at most `max_replicas` lists in total. An
    additional list must be within `ratio` times the nearest distance. It is skipped if its centroid is closer
    to an already selected centroid than to the vector, since most queries would probe both lists anyway.
    """
    nearest, distances = _nearest_centroids(vectors, centroids, 2 * max_replicas)
    selected = distances <= ratio * distances[:, :1]
    for rank in range(1, nearest.shape[1]):
        selected[:, rank] &= selected[:, :rank].sum(axis=1) < max_replicas
        for prev_rank in range(rank):
            rows = np.flatnonzero(selected[:, rank] & selected[:, prev_rank])
            centroid_distances = 2 - 2 * np.einsum(
                "ij,ij->i",
                centroids[nearest[rows, rank]],
                centroids[nearest[rows, prev_rank]],
            )
            selected[rows, rank] = centroid_distances >= distances[rows, rank]
    return np.nonzero(selected)[0], nearest[selected]


@dataclass(frozen=True)
class CentroidGraph:
    """Undirected graph in CSR format: centroid `c` has neighbours `targets[offsets[c]:offsets[c + 1]]`."""

    centroids: np.ndarray
    offsets: np.ndarray
    targets: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build a k-NN graph, adding long-range edges along the bisection order to ensure connectivity."""
        count = len(centroids)
        nodes = np.arange(count)[:, None]
        long_range = (nodes + 2 ** np.arange(count.bit_length())) % count
        neighbours = np.hstack(
            [_nearest_centroids(centroids, centroids, GRAPH_DEGREE + 1)[0], long_range]
        )
        sources, targets = np.divmod(
            np.union1d(nodes * count + neighbours, neighbours * count + nodes), count
        )
        return cls(
            centroids,
            lengths_to_offsets(np.bincount(sources)),
            targets.astype(np.int32),
        )

    def search(self, query: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search and return the visited centroids' indices and distances, nearest first.

        Expands the `BEAM_WIDTH` nearest centroids so far, plus any within `ratio` times the minimum distance.
        """
        visited = np.zeros(len(self.centroids), bool)
        new_nodes = np.array([0])
        nodes = np.zeros(0, np.int64)
        distances = np.zeros(0)
        expanded = np.zeros(0, bool)
        while new_nodes.size:
            visited[new_nodes] = True
            nodes = np.append(nodes, new_nodes)
            expanded = np.append(expanded, np.zeros(len(new_nodes), bool))
            distances = np.append(
                distances, pairwise_distances(query, self.centroids[new_nodes])
            )
            beam_cutoff = np.partition(distances, min(BEAM_WIDTH, len(nodes)) - 1)[
                min(BEAM_WIDTH, len(nodes)) - 1
            ]
            beam_frontier = ~expanded & (distances <= beam_cutoff)
            # Expand by ratio only after the beam converges, when the minimum distance is reliable.
            for frontier in (
                beam_frontier,
                ~expanded & (distances <= ratio * distances.min()),
            ):
                expanded |= frontier
                starts = self.offsets[nodes[frontier]]
                ends = self.offsets[nodes[frontier] + 1]
                neighbours = self.targets[concat_ranges(starts, ends - starts)]
                if (new_nodes := np.unique(neighbours[~visited[neighbours]])).size:
                    break
        order = np.lexsort((nodes, distances))
        return nodes[order], distances[order]
