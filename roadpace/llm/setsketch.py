"""SetSketch: Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each element of a set draws an exponential variate for each register. A register stores the set's minimum,
quantised to a power of `BASE`, in one byte. As in MinHash, the fraction of equal registers approximates the
similarity of two sets. As in HyperLogLog, sketches are merged by taking the element-wise maximum.
"""

import math

import numpy as np

from roadpace.llm.arrays import owners, splitmix64

REGISTERS = 255
BASE = 1.1
_RATE = 20.0
# SplitMix64 increment, used to generate a stream of random numbers seeded by each element.
_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_BISECTION_STEPS = 14


def build_sketches(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one row of registers per set. `elements` holds the 64-bit element hashes of all sets, concatenated.

    An element's variates are the arrival times of a Poisson process, each assigned to a random register. They are
    increasing, so an element is pruned once it cannot lower any register's minimum. In a large set, nearly all
    elements are pruned after the first draw.
    """
    minima = np.full((len(sizes), REGISTERS), np.inf)
    set_ids = owners(sizes)
    elapsed = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draw_indices = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64)[
            :, None
        ]
        random_bits = splitmix64(elements + draw_indices * _STREAM_STEP)
        uniform_bits, register_bits = (
            random_bits.view(np.uint32)[:, half::2] for half in (0, 1)
        )
        arrivals = elapsed - np.cumsum(np.log((uniform_bits + 0.5) / 2**32), axis=0)
        np.minimum.at(
            minima.ravel(),
            (set_ids * REGISTERS + register_bits % REGISTERS).ravel(),
            arrivals.ravel(),
        )
        active = arrivals[-1] < minima.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        elapsed = arrivals[-1][active]
        n_drawn = n_drawn + len(draw_indices)
    return np.clip(
        np.floor(1 - np.log(minima / (REGISTERS * _RATE)) / math.log(BASE)), 0, 255
    ).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of sketch pairs with known set sizes.

    It uses both the number of equal registers and which side is greater in the rest, so it is more accurate than
    the fraction of equal registers alone.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._leads = np.stack([(left > right).sum(axis=1), (left < right).sum(axis=1)])
        self._ties = REGISTERS - self._leads.sum(axis=0)
        self._shares = np.stack([left_sizes, right_sizes]) / (left_sizes + right_sizes)

    def at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of `similarity` for each pair."""
        greater_probs = self._lead_chances(similarity)
        return (self._leads * np.log(greater_probs)).sum(
            axis=0
        ) + self._ties * np.log1p(-greater_probs.sum(axis=0))

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity. The log-likelihood is concave, so bisect on its slope."""
        low = np.zeros(len(self._ties))
        high = self._shares.min(axis=0) / self._shares.max(axis=0)
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            is_increasing = self.at(mid + 1e-6) > self.at(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def _lead_chances(self, similarity: np.ndarray | float) -> np.ndarray:
        exclusive_fractions = np.maximum(
            self._shares - self._shares[::-1] * similarity, 1e-12
        )
        return -np.log1p(-exclusive_fractions * (BASE - 1) / BASE) / math.log(BASE)
