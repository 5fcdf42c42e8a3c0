"""Minimum bin slack (MBS) bin packing over a histogram of sequence lengths.

Runtime depends on the window capacity rather than the number of sequences: each packing pattern is
computed once and reused for as many windows as the remaining counts allow.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout for ``n_windows`` windows, each with ``copies[length]`` sequences per length."""

    copies: dict[int, int]
    n_windows: int

    @property
    def size(self) -> int:
        """Total length packed into each window."""
        return _total_length(self.copies)


class PackingPlan(NamedTuple):
    """The sequence splits (``parts``) and the resulting histogram and packing patterns."""

    parts: dict[int, list[int]]
    histogram: dict[int, int]
    fillings: list[PackingPattern]


def plan_windows(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> PackingPlan:
    """Build a plan whose padding fraction is at most ``max_padding``, allowing one extra window.

    Some histograms cannot meet this target, for example when every length exceeds half a window.
    Only then is the longest length in each underfilled window split in two and the packing
    recomputed. The loop terminates because sequences of length 1 can fill any window.
    """
    if not 0 <= max_padding <= 1:
        raise ValueError("max_padding must be between 0 and 1")
    min_size = max(1, capacity - int(max_padding * capacity))
    max_windows = -(-_total_length(histogram) // min_size)
    parts = {length: [length] for length in histogram}
    while True:
        counts: Counter[int] = Counter()
        for length, count in histogram.items():
            for part in parts[length]:
                counts[part] += count
        patterns = list(plan_packing_patterns(counts, capacity))
        if sum(pattern.n_windows for pattern in patterns) <= max_windows:
            splits = {
                length: sizes for length, sizes in parts.items() if len(sizes) > 1
            }
            return PackingPlan(splits, counts, patterns)
        to_split = {
            max(pattern.copies) for pattern in patterns if pattern.size < min_size
        } - {1}
        new_splits = {length: _split_length(length, capacity) for length in to_split}
        for length, sizes in parts.items():
            parts[length] = [
                size for part in sizes for size in new_splits.get(part, [part])
            ]


def _total_length(counts: Mapping[int, int]) -> int:
    return sum(length * count for length, count in counts.items())


def _split_length(length: int, capacity: int) -> list[int]:
    """Split off a power-of-two fraction of ``capacity``, since those sizes pack well together."""
    head = capacity
    while head >= length:
        head //= 2
    return [head, length - head]


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that exactly cover ``histogram``, a mapping of length to sequence count.

    Each window starts with the longest remaining sequence, so the hardest ones to place are not
    left until the end, and is filled with the multiset of lengths that minimizes slack. Each
    pattern reduces some length's count to below both half its previous value and ``capacity``,
    which bounds the number of patterns.
    """
    remaining = {
        length: histogram[length] for length in sorted(histogram, reverse=True)
    }
    if not all(0 < length <= capacity for length in remaining):
        raise ValueError(f"every length must be between 1 and {capacity}")
    while remaining := {length: count for length, count in remaining.items() if count}:
        longest = next(iter(remaining))
        copies = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        copies[longest] += 1
        n_windows = min(remaining[length] // count for length, count in copies.items())
        for length, count in copies.items():
            remaining[length] -= count * n_windows
        yield PackingPattern(dict(sorted(copies.items(), reverse=True)), n_windows)


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the count per length that maximizes the total without exceeding ``capacity``.

    Uses an integer bitset in which bit ``s`` is set if the lengths seen so far can sum to ``s``.
    Ties are broken by using later lengths in ``available`` as little as possible.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        usable = min(count, capacity // length)
        if not usable:
            continue
        history.append((length, sums))
        group_size = 1
        while usable:
            group_size = min(group_size, usable)
            sums |= (sums << group_size * length) & capacity_mask
            usable -= group_size
            group_size *= 2
        if sums >> capacity:
            break

    selected: Counter[int] = Counter()
    target = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not (previous_sums >> target) & 1:
            selected[length] += 1
            target -= length
    return selected
