"""Encode unit vectors as binary codes using iterative quantisation (ITQ).

Vectors are centred, projected onto their principal components and rotated to minimise their distance to the vertices
of a hypercube. This balances the bits and keeps them stable under small perturbations (Gong and Lazebnik, "Iterative
quantization: a procrustean approach to learning binary codes", CVPR 2011).
"""

import math
from dataclasses import dataclass

import numpy as np

MAX_COMPONENTS = 256
MAX_TABLES = 64
MAX_KEY_BITS = 32
SKETCH_BITS = 64
ITERATIONS = 25


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes made up of `tables` hash keys of `key_bits` bits each.

    Near-duplicates have a Hamming distance of at most `radius` between codes and `sketch_radius` between sketches.
    """

    mean: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int
    sketch_radius: int

    @property
    def key_type(self) -> np.dtype:
        """The smallest unsigned dtype that can hold a hash key."""
        return np.min_scalar_type(2**self.key_bits - 1)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of hash keys, one per table."""
        bits = ((vectors - self.mean) @ self.projection > 0).reshape(
            len(vectors), self.tables, self.key_bits
        )
        return (bits @ 2 ** np.arange(self.key_bits)).astype(self.key_type)

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Pack the last `SKETCH_BITS` bits of each unit vector's code into an unsigned integer."""
        bits = (vectors - self.mean) @ self.projection[:, -SKETCH_BITS:] > 0
        return bits @ 2 ** np.arange(bits.shape[1], dtype=np.uint64)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = ITERATIONS
) -> np.ndarray:
    """Learn an ITQ rotation from a random start, alternating sign quantisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, num_rows: int, threshold: float, recall: float, seed: int = 0
) -> Quantiser:
    """Fit a quantiser on a sample from a dataset of `num_rows` unit vectors.

    Hash keys get about log2(`num_rows`) bits, so unrelated vectors rarely collide. The number of tables is chosen so
    that a pair with cosine similarity `threshold` collides in at least one with probability `recall`. Multiple
    rotations supply the required bits. If the vectors are too tightly clustered to reach that recall, keys are
    shortened, in the worst case until all pairs are compared.
    """
    mean = sample.sum(axis=0) / max(len(sample), 1)
    centred = sample - mean
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][
        :, :MAX_COMPONENTS
    ]
    projected = centred @ components
    num_components = components.shape[1]

    # Centring shortens vectors, widening the angle between near-duplicates. Nearly all norms are at least this large.
    p01_norm = (
        np.quantile(np.linalg.norm(projected, axis=1), 0.01) if len(projected) else 0
    )
    half_chord = math.sqrt((1 - threshold) / 2)
    flip_prob = (
        max(2 * math.asin(half_chord / p01_norm) / math.pi, 1e-9)
        if p01_norm > half_chord
        else 1
    )

    key_bits, num_tables = _choose_table_shape(
        min(num_rows.bit_length(), num_components // 2, MAX_KEY_BITS), flip_prob, recall
    )
    num_bits = num_tables * key_bits
    rng = np.random.default_rng(seed)
    rotated = [
        components @ learn_rotation(projected, rng)
        for _ in range(math.ceil(num_bits / num_components))
    ]
    projection = np.hstack(rotated or [components])[:, :num_bits]
    return Quantiser(
        mean,
        projection,
        num_tables,
        key_bits,
        _compute_hamming_radius(num_bits, flip_prob),
        _compute_hamming_radius(min(num_bits, SKETCH_BITS), flip_prob),
    )


def _compute_hamming_radius(num_bits: int, flip_prob: float) -> int:
    """Return the expected number of flipped bits plus five standard deviations, rounded up."""
    return math.ceil(
        num_bits * flip_prob + 5 * math.sqrt(num_bits * flip_prob * (1 - flip_prob))
    )


def _choose_table_shape(
    max_key_bits: int, flip_prob: float, recall: float
) -> tuple[int, int]:
    for key_bits in range(max_key_bits, 0, -1):
        miss_prob = 1 - (1 - flip_prob) ** key_bits
        for num_tables in range(1, MAX_TABLES + 1):
            if miss_prob**num_tables <= 1 - recall:
                return key_bits, num_tables
    return 0, 1
