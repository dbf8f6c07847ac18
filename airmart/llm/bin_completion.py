"""Bin completion (Korf, AAAI 2002): branch-and-bound bin packing for the items of a single task.

Each branch picks an undominated completion of the bin holding the largest remaining item. A branch is pruned when its
waste, plus a lower bound on the remaining waste, is too high to beat the incumbent. The initial incumbent is the
best-fit-decreasing packing, so the result is never worse than that. It is optimal if the search finishes within the
step limit.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bin = Sequence[int]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin it fits in."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            contents = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, contents = capacity, []
            bins.append(contents)
        contents.append(size)
        bins_by_residual[residual - size].append(contents)
        residual_mask |= 1 << residual - size
    return bins


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return the packing with the fewest bins found within `max_steps`. Sizes must be between 1 and `capacity`."""
    incumbent = best_fit_decreasing(sizes, capacity)
    state = _SearchState(sizes, capacity, max_steps)
    total_size = sum(sizes)
    lower_bound = -(-(total_size + state.forced_waste()) // capacity)
    branches = [state.fillings()]
    while branches and len(incumbent) > lower_bound and state.steps_left > 0:
        max_waste = (len(incumbent) - 1) * capacity - total_size
        completion = next(branches[-1], None)
        if completion is None or state.waste + capacity - sum(completion) > max_waste:
            branches.pop()
        else:
            state.fill(completion)
            if not state.present:
                incumbent = list(state.bins)
            elif (
                not state.last_is_dominated()
                and state.waste + state.forced_waste() <= max_waste
            ):
                branches.append(state.fillings())
                continue
        if state.bins:
            state.empty_last()
    return incumbent


class _SearchState:
    """The filled bins and remaining items of the current branch. Sets of sizes, such as `present`, are bitmasks."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
        self.present = sum(1 << size for size in set(sizes))
        self.bins: list[Bin] = []
        self.waste = 0

    def fill(self, completion: Bin) -> None:
        self.bins.append(completion)
        self.waste += self.capacity - sum(completion)
        for size in completion:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.present ^= 1 << size

    def empty_last(self) -> None:
        completion = self.bins.pop()
        self.waste -= self.capacity - sum(completion)
        for size in completion:
            self.counts[size] += 1
            self.present |= 1 << size

    def fillings(self) -> Iterator[Bin]:
        """Yield completions containing the largest remaining item, fullest first. Ties prefer larger items."""
        largest = self.present.bit_length() - 1
        for target_sum in range(self.capacity - largest, -1, -1):
            for subset in self._subsets(target_sum, target_sum, largest):
                yield (largest, *subset)
                if len(subset) <= 1:
                    # All later subsets are dominated, since they would fit in the space of this single item.
                    return

    def last_is_dominated(self) -> bool:
        """Check whether a remaining item fits in the last bin, or can replace smaller items without adding waste."""
        largest, *others = self.bins[-1]
        size_mask = subset_sum_mask = 0
        for size in others:
            subset_sum_mask |= (size_mask | subset_sum_mask) << size
            size_mask |= 1 << size
        slack = self.capacity - largest - sum(others)
        dominating_mask = subset_sum_mask
        for gain in range(1, slack + 1):
            dominating_mask |= (1 | size_mask | subset_sum_mask) << gain
        return bool(dominating_mask & self.present)

    def forced_waste(self) -> int:
        """Return a lower bound on waste: the space left by items over half a bin that smaller items cannot fill."""
        small_sizes = np.arange((self.capacity + 1) // 2)
        return int(
            np.cumsum(
                small_sizes
                * (self.counts[self.capacity - small_sizes] - self.counts[small_sizes])
            ).max()
        )

    def _subsets(
        self, target_sum: int, max_size: int, reserved_size: int
    ) -> Iterator[Bin]:
        """Yield subsets that sum to `target_sum` using sizes up to `max_size`, excluding one `reserved_size` item."""
        self.steps_left -= 1
        if not target_sum:
            yield ()
        size_mask = self.present & (2 << min(target_sum, max_size)) - 1
        while size_mask and self.steps_left > 0:
            size = size_mask.bit_length() - 1
            size_mask ^= 1 << size
            for count in range(
                min(
                    int(self.counts[size]) - (size == reserved_size), target_sum // size
                ),
                0,
                -1,
            ):
                for rest in self._subsets(
                    target_sum - count * size, size - 1, reserved_size
                ):
                    yield (size,) * count + rest
