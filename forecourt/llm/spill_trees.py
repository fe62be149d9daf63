"""A forest of random-projection trees with overlapping splits, fitted on a sample of vectors."""

import math
from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import counts_to_offsets

# Fraction of a node's vectors, around the median, that is routed to both children.
SPILL_MARGIN = 0.12
# Minimum sample vectors needed to fit a split; deeper nodes reuse an ancestor's sample.
VECTORS_PER_SPLIT = 48
# Minimum number of near-duplicate sample vectors needed to define a clique centroid.
CLIQUE_SAMPLE_VECTORS = 8
PROBES = 2048
MAX_TREES = 512


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision."""
    scaled = rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to keep its squares within float range."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class SpillTree:
    """A tree with one random projection direction per level and an overlap band per node."""

    directions: np.ndarray
    bands: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, depth: int, rng: np.random.Generator
    ) -> "SpillTree":
        directions = rng.standard_normal((sample.shape[1], depth))
        groups, bands = [sample @ directions], []
        for level in range(depth):
            quantiles = [(1 - SPILL_MARGIN) / 2, (1 + SPILL_MARGIN) / 2]
            bounds = np.array(
                [np.quantile(group[:, level], quantiles) for group in groups]
            )
            # Widen the band so that rounding cannot decide the side of a vector on a boundary.
            bands.append(bounds + [-1e-9, 1e-9])
            if (
                len(groups) == 1 << level
                and len(sample) >> level + 1 >= VECTORS_PER_SPLIT
            ):
                sorted_groups = (group[np.argsort(group[:, level])] for group in groups)
                groups = [
                    half for group in sorted_groups for half in np.array_split(group, 2)
                ]
        return cls(directions, bands)

    def route(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route each vector to one or more leaves and return the row indices and leaf ids."""
        projections = unit_vectors @ self.directions
        rows = np.arange(len(unit_vectors))
        nodes = np.zeros(len(unit_vectors), np.int64)
        for level, bands in enumerate(self.bands):
            low, high = bands[nodes * len(bands) >> level].T
            left = projections[rows, level] <= high
            right = projections[rows, level] > low
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes

    def meeting_rate(self, a: np.ndarray, b: np.ndarray) -> float:
        """Return the collision rate: the fraction of pairs ``a[i]``, ``b[i]`` that share a leaf."""
        leaf_row_keys = [
            leaves * len(a) + rows for rows, leaves in map(self.route, (a, b))
        ]
        return len(np.unique(np.intersect1d(*leaf_row_keys) % len(a))) / len(a)


@dataclass(frozen=True)
class SpillForest:
    """A set of spill trees, plus the centroids of very large near-duplicate clusters.

    By the triangle inequality, vectors within half the threshold angle of a centroid all match
    each other. They form a clique, so their pairwise comparisons can be skipped.
    """

    trees: list[SpillTree]
    centres: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_vectors: int,
        threshold: float,
        leaf_vectors: int,
        miss_rate: float,
        seed: int,
    ) -> "SpillForest":
        """Add trees until the estimated false negative rate is at most ``miss_rate``.

        The rate is estimated on synthetic pairs whose cosine similarity equals the threshold.
        """
        rng = np.random.default_rng(seed)
        sample = normalize_rows(sample)
        # Deduplicate first, or every median would fall among near duplicates and all would spill.
        distinct, centroids = _deduplicate_sample(sample, threshold)
        leaves_needed = max(n_vectors * len(distinct) / len(sample) / leaf_vectors, 1)
        depth = math.ceil(math.log(leaves_needed, 2 / (1 + SPILL_MARGIN)))
        probes = sample[rng.integers(len(sample), size=PROBES)]
        neighbours = _sample_at_cosine(probes, threshold, rng)
        trees, estimated_miss_rate = [], 1.0
        while estimated_miss_rate > miss_rate:
            if len(trees) == MAX_TREES:
                raise ValueError(
                    "this miss rate needs larger leaves or a higher threshold"
                )
            trees.append(SpillTree.fit(distinct, depth, rng))
            estimated_miss_rate *= 1 - trees[-1].meeting_rate(probes, neighbours)
        return cls(trees, centroids, threshold)

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's forest-wide leaf ids as a flat array with per-vector offsets."""
        routes = [tree.route(unit_vectors) for tree in self.trees]
        rows = np.concatenate([rows for rows, _ in routes])
        depth = len(self.trees[0].bands)
        leaf_ids = np.concatenate(
            [tree_id << depth | nodes for tree_id, (_, nodes) in enumerate(routes)]
        )
        return leaf_ids[np.argsort(rows, kind="stable")], counts_to_offsets(
            np.bincount(rows)
        )

    def meet_before(
        self, leaf_id: int, vectors: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Check whether ``vectors[a[i]]`` and ``vectors[b[i]]`` share a leaf id below ``leaf_id``."""
        paired_rows = np.flatnonzero(np.bincount(np.concatenate([a, b])))
        leaf_ids, offsets = self.leaves(normalize_rows(vectors[paired_rows]))
        row_idx = np.repeat(paired_rows, np.diff(offsets))[leaf_ids < leaf_id]
        _, bit_idx = np.unique(leaf_ids[leaf_ids < leaf_id], return_inverse=True)
        masks = np.zeros((bit_idx.max(initial=0) // 64 + 1, len(vectors)), np.int64)
        np.bitwise_or.at(masks, (bit_idx // 64, row_idx), 1 << bit_idx % 64)
        shares_leaf = np.zeros(len(a), bool)
        for mask in masks:
            shares_leaf |= mask[a] & mask[b] != 0
        return shares_leaf

    def cliques(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's clique id, or -1 if it is not in a clique."""
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-9
        similarities = np.insert(
            unit_vectors @ self.centres.T, 0, half_angle_cosine, axis=1
        )
        return similarities.argmax(axis=1) - 1


def _deduplicate_sample(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated sample and the centroids of its large near-duplicate clusters."""
    chunks = np.array_split(sample, len(sample) // 512 + 1)
    is_similar = np.vstack([chunk @ sample.T >= threshold for chunk in chunks])
    unassigned = np.ones(len(sample), bool)
    representatives = []
    centroids = []
    for row in range(len(sample)):
        if unassigned[row]:
            in_cluster = unassigned & is_similar[row]
            unassigned &= ~in_cluster
            representatives.append(row)
            if in_cluster.sum() >= CLIQUE_SAMPLE_VECTORS:
                centroids.append(sample[in_cluster].mean(axis=0))
    return sample[representatives], normalize_rows(
        np.reshape(centroids, (-1, sample.shape[1]))
    )


def _sample_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample one random unit vector per row with the given cosine similarity to that row."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
