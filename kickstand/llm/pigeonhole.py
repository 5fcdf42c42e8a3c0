"""Plan bucket probes for Hamming distance search over 64-bit fingerprints.

By the general pigeonhole principle (Qin et al., 2018), if the bits are split into parts such that
``sum(threshold + 1) == max_distance + 1``, then any two fingerprints within ``max_distance`` are
within the threshold on at least one part. A threshold of -1 skips its part. Each fingerprint can
therefore skip parts where its value is frequent and use a larger search radius where it is rare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations

import numpy as np

N_BITS = 64
# Bit width of each histogram. Wider parts are split into blocks that are assumed independent.
BLOCK_BITS = 16

Bits = tuple[int, ...]

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 32
_PROBES_PER_BATCH = 1 << 20


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    as_bytes = fingerprints.astype("<u8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, N_BITS)


def choose_part_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the cheapest part count, assuming uniform bits. Larger tables need wider parts."""

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        budget_splits = np.array_split(range(max_distance + 1), n_parts)
        n_probes = sum(
            _hamming_ball_size(width, len(split) - 1) for split in budget_splits
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[Bits]:
    """Split the bits into parts using their pairwise co-occurrence counts.

    Correlated bits are placed in the same part. This confines the skew from a cluster of similar
    fingerprints to a few parts, which those fingerprints can then skip.
    """
    joint_prob = cooccurrence / max(1, n_fingerprints)
    covariance = joint_prob - np.outer(joint_prob.diagonal(), joint_prob.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_corr, 0)

    unassigned, parts = list(range(N_BITS)), []
    for split in np.array_split(range(N_BITS), n_parts):
        part = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(part) < len(split):
            part.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(tuple(part))
    return parts


def split_into_blocks(part: Bits) -> list[Bits]:
    """Split a part into histogram blocks of at most ``BLOCK_BITS`` bits."""
    return [
        part[start : start + BLOCK_BITS] for start in range(0, len(part), BLOCK_BITS)
    ]


def extract_bits(bits: Bits, fingerprints: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    return to_bit_matrix(fingerprints)[:, bits] @ (1 << np.arange(len(bits)))


class ProbePlanner:
    """Chooses each fingerprint's thresholds from per-block value histograms."""

    def __init__(
        self,
        parts: Sequence[Bits],
        histograms: dict[Bits, np.ndarray],
        max_distance: int,
    ) -> None:
        self.parts = parts
        self._max_distance = max_distance
        self._n_fingerprints = max(1, int(next(iter(histograms.values())).sum()))
        self._shares = {
            bits: _shares_by_distance(
                counts / self._n_fingerprints, len(bits), max_distance
            )
            for bits, counts in histograms.items()
        }

    def costs(self, part: Bits, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the candidate count plus probe cost for each threshold, starting at -1."""
        probs = np.zeros((self._max_distance + 1, len(fingerprints)))
        probs[0] = 1
        for bits in split_into_blocks(part):
            block_probs = self._shares[bits][:, extract_bits(bits, fingerprints)]
            for distance in reversed(range(len(probs))):
                probs[distance] = (
                    probs[: distance + 1] * block_probs[distance::-1]
                ).sum(axis=0)
        n_probes = np.array(
            [
                [float(_hamming_ball_size(len(part), radius))]
                for radius in range(len(probs))
            ]
        )
        costs = self._n_fingerprints * probs.cumsum(axis=0) + _PROBE_COST * n_probes
        return np.vstack([np.zeros(len(fingerprints)), costs])

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Find the minimum-cost valid thresholds, one row per part, by dynamic programming."""
        budget = self._max_distance + 1
        indices = np.arange(len(fingerprints))
        min_costs = np.full((budget + 1, len(fingerprints)), np.inf)
        min_costs[0] = 0
        choices = np.zeros((len(self.parts), *min_costs.shape), np.int8)
        for part, choice in zip(self.parts, choices):
            costs = self.costs(part, fingerprints)
            for spent in reversed(range(budget + 1)):
                totals = costs[: spent + 1] + min_costs[spent::-1]
                choice[spent], min_costs[spent] = totals.argmin(axis=0), totals.min(
                    axis=0
                )

        remaining = np.full(len(fingerprints), budget)
        thresholds = []
        for choice in reversed(choices):
            allocation = choice[remaining, indices]
            thresholds.insert(0, allocation - 1)
            remaining -= allocation
        return np.array(thresholds)

    def entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield batches of index and probe entries as ``(buckets, fingerprints, is_probe)``.

        A bucket key is a fingerprint masked to the bits of one part.
        """
        for part, thresholds in zip(self.parts, self.thresholds(fingerprints)):
            buckets = fingerprints & np.uint64(sum(1 << bit for bit in part))
            yield buckets, fingerprints, False
            for distance in range(min(thresholds.max(initial=-1), len(part)) + 1):
                masks = _flip_masks(part, distance)
                indices = np.flatnonzero(thresholds >= distance)
                n_batches = math.ceil(len(indices) * len(masks) / _PROBES_PER_BATCH)
                for batch in np.array_split(indices, n_batches):
                    probe_buckets = (buckets[batch, None] ^ masks).ravel()
                    yield probe_buckets, fingerprints[batch].repeat(len(masks)), True


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(math.comb(width, distance) for distance in range(threshold + 1))


@cache
def _flip_masks(part: Bits, distance: int) -> np.ndarray:
    masks = [sum(1 << bit for bit in bits) for bits in combinations(part, distance)]
    return np.array(masks, np.uint64)


def _shares_by_distance(
    frequencies: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Return the fraction of fingerprints at each exact Hamming distance from each block value."""
    values = np.arange(1 << width)
    table = np.zeros((max_distance + 1, len(values)), np.float32)
    table[0] = frequencies[: len(values)]
    for bit in range(width):
        table[1:] += table[:-1, values ^ (1 << bit)]
    return table
