"""SetSketch (Ertl, VLDB 2021): mergeable, locality-sensitive registers for sets of hashes.

Each element has an exponentially distributed value for each register. A 16-bit register stores the
minimum over the set, quantised to a power of BASE, as `floor(1 - log(minimum) / log(BASE))`. The
probability that two sets have the same value in a register is at least their Jaccard similarity.
"""

import math

import numpy as np

from starcast.llm import batches
from starcast.llm.words import mix64

# With this base and rate, 16 bits cover sets of 1 to 10^18 elements.
BASE, RATE = 1.001, 20
REGISTER = np.dtype("<u2")

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HALF_WORD_BITS = np.uint64(32)

# Reject a pair when its log-likelihood at the threshold is at least this many nats below the maximum.
# The false negative rate for a pair exactly at the threshold is about 1 in 50 million.
EVIDENCE = 15
LIKELIHOOD_GRID = np.linspace(0, 1, 41)


def sketch(elements: np.ndarray, sizes: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute a row of registers for each set concatenated in `elements`. Empty sets get zeros.

    Each element's hash seeds a Poisson process whose arrivals are assigned to random registers; its
    value for a register is the first arrival there. Arrival times increase, so an element is dropped
    once it exceeds all minima of its set. The cost per set is about
    size + n_registers * log(n_registers).
    """
    minima = np.full((len(sizes), n_registers), np.inf)
    set_indices = batches.lengths_to_parent_indices(sizes)
    last_arrivals = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draw_indices = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
        bits = mix64(elements + GOLDEN_GAMMA * (draw_indices[:, None] + np.uint64(1)))
        interarrival_times = -np.log((bits.astype(np.uint32) + 0.5) / 2**32)
        arrivals = last_arrivals + np.cumsum(interarrival_times, axis=0)
        register_indices = set_indices * n_registers + (
            (bits >> HALF_WORD_BITS) * np.uint64(n_registers) >> HALF_WORD_BITS
        ).view(np.int64)
        np.minimum.at(minima.ravel(), register_indices.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_arrivals = arrivals[-1][active]
        n_drawn += len(draw_indices)
    levels = 1 - np.log(minima / (RATE * n_registers)) / math.log(BASE)
    return np.clip(levels, 0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Jaccard similarity estimates between one set and several others, from sketches and exact sizes."""

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        n_greater = np.count_nonzero(registers > other_registers, axis=1, keepdims=True)
        n_less = np.count_nonzero(registers < other_registers, axis=1, keepdims=True)
        self._counts = n_greater, n_less, len(registers) - n_greater - n_less
        self._share = (size / (size + other_sizes))[:, None]
        self._highest = (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[
            :, None
        ]

    def _log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        def exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
            return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE)

        p_greater = exceedance_probability(self._share - (1 - self._share) * jaccard)
        p_less = exceedance_probability(1 - self._share - self._share * jaccard)
        probabilities = (
            np.maximum(p, 1e-12) for p in (p_greater, p_less, 1 - p_greater - p_less)
        )
        return sum(count * np.log(p) for count, p in zip(self._counts, probabilities))

    def jaccard(self) -> np.ndarray:
        """Estimate each pair's maximum-likelihood Jaccard similarity by grid search."""
        best_indices = self._log_likelihood(self._highest * LIKELIHOOD_GRID).argmax(
            axis=1
        )
        return self._highest[:, 0] * LIKELIHOOD_GRID[best_indices]

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return whether each pair's similarity could be at least `threshold`, by likelihood-ratio test."""
        estimates = self.jaccard()[:, None]
        log_likelihood_ratio = self._log_likelihood(estimates) - self._log_likelihood(
            threshold
        )
        return ((estimates >= threshold) | (log_likelihood_ratio < EVIDENCE))[:, 0]
