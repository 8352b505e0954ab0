"""Learn binary codes with iterative quantisation (ITQ; Gong and Lazebnik, 2011) and split them into hash table keys."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

ROTATION_BITS, ROTATION_STEPS = 64, 30
MIN_CODE_BITS = 128
MIN_KEY_BITS = 4
MAX_TABLES = 256
# Comparing codes in a bucket is cheaper than shuffling them, and larger buckets need fewer tables for the same recall.
VECTORS_PER_BUCKET = 256
TRIAL_PAIRS = 4000
# Centring amplifies angles, by an unbounded factor if all vectors are similar, so cap the centre's norm below 1.
MAX_CENTRE_NORM = 0.8


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, rescaling first to avoid overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def fit_itq_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that minimises quantisation error, alternating binarisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))
    for _ in range(ROTATION_STEPS):
        # Regularise towards the previous rotation to stabilise directions that the data leaves unconstrained.
        u, _, vt = np.linalg.svd(
            projected.T @ np.sign(projected @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def _generate_pairs_at_cosine(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled rows with neighbours at similarity ``cosine``: half rotated towards other rows, half at random."""
    queries, directions = sample[rng.integers(len(sample), size=(2, TRIAL_PAIRS))]
    directions[::2] = 0
    directions += 1e-6 * rng.normal(size=queries.shape)
    orthogonal = normalise_rows(
        directions - queries * (queries * directions).sum(axis=1, keepdims=True)
    )
    return queries, cosine * queries + math.sqrt(1 - cosine**2) * orthogonal


@dataclass(frozen=True)
class Quantiser:
    """Encode centred unit vectors as the signs of their projections onto ``planes``, with ``key_bits`` bits per table.

    Two vectors are candidates if they collide in any table and their full codes are within Hamming distance ``radius``.
    """

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    tables: int
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_vectors: int, cosine: float, recall: float, seed: int
    ) -> Quantiser:
        """Fit a quantiser to ``sample``, scaling key length with the dataset size ``n_vectors`` to keep buckets small.

        Tables, and rotations to supply their bits, are added until a fraction ``recall`` of trial pairs at ``cosine``
        collide in some table. Keys are shortened if this needs too many tables, as in very low dimensions. Trials use
        a held-out third of the sample, because a rotation pushes its training rows away from the hyperplanes.
        """
        rng, sample = np.random.default_rng(seed), normalise_rows(sample)
        centre = sample.mean(axis=0)
        centre *= MAX_CENTRE_NORM / max(np.linalg.norm(centre), MAX_CENTRE_NORM)
        centred = np.delete(sample, np.s_[::3], axis=0) - centre
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -ROTATION_BITS:
        ]
        projected = centred @ principal_axes
        queries, neighbours = (
            vectors - centre
            for vectors in _generate_pairs_at_cosine(sample[::3], cosine, rng)
        )

        planes, bit_flips = [], []
        key_bits = max(round(math.log2(n_vectors / VECTORS_PER_BUCKET)), MIN_KEY_BITS)
        n_tables = 0
        has_collision = np.zeros(TRIAL_PAIRS, bool)
        while has_collision.mean() < recall:
            if n_tables == MAX_TABLES:
                key_bits = key_bits - 1
                n_tables = 0
                has_collision = np.zeros(TRIAL_PAIRS, bool)
            while len(planes) < max((n_tables + 1) * key_bits, MIN_CODE_BITS):
                rotated = (principal_axes @ fit_itq_rotation(projected, rng)).T
                planes.extend(rotated)
                bit_flips.extend(
                    (rotated @ queries.T > 0) != (rotated @ neighbours.T > 0)
                )
            has_collision |= ~np.any(
                bit_flips[n_tables * key_bits : (n_tables + 1) * key_bits], axis=0
            )
            n_tables += 1
        n_bits = max(n_tables * key_bits, MIN_CODE_BITS)
        return cls(
            centre,
            np.array(planes[:n_bits]).T,
            key_bits,
            n_tables,
            int(np.sum(bit_flips[:n_bits], axis=0).max()),
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words, zero-padding and summing chunks to match the fitted dimension."""
        dim = len(self.centre)
        padded = np.pad(normalise_rows(vectors), ((0, 0), (0, -vectors.shape[1] % dim)))
        signs = (
            padded.reshape(len(vectors), -1, dim).sum(axis=1) - self.centre
        ) @ self.planes > 0
        return np.packbits(
            np.pad(signs, ((0, 0), (0, -signs.shape[1] % 64))), axis=1
        ).view(np.uint64)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket key in every hash table."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)[
            :, : self.tables * self.key_bits
        ]
        return bits.reshape(len(codes), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )
