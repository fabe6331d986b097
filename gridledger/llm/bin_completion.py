"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", AAAI 2002).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item, and branches only on
undominated completions. A branch is pruned when it wastes too much space to beat the best solution so far. Upper bounds
come from best-fit decreasing, run first on all items and then on the remaining items at various depths.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

Bin = tuple[int, ...]


def best_fit_decreasing(counts: Counter[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it. ``counts`` maps size to item count."""
    bins = []
    bins_by_space = defaultdict(list)
    space_mask = 0
    for size in sorted(counts.elements(), reverse=True):
        if fit_mask := space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_space[free_space].pop()
            space_mask ^= (not bins_by_space[free_space]) << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_space[free_space - size].append(target_bin)
        space_mask |= 1 << free_space - size
    return list(map(tuple, bins))


def bin_count_lower_bound(counts: Counter[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total item size plus the space smaller items cannot fill."""
    waste = available = 0
    for free_space in sorted(
        {min(size, capacity - size) for size in counts if 2 * size != capacity}
    ):
        available += free_space * (counts[free_space] - counts[capacity - free_space])
        waste = waste + max(-available, 0)
        available = max(available, 0)
    return -(-(waste + sum(size * count for size, count in counts.items())) // capacity)


def complete_bins(sizes: Iterable[int], capacity: int, max_fillings: int) -> list[Bin]:
    """Pack items with sizes from 1 to ``capacity``, never using more bins than best-fit decreasing.

    The packing is optimal unless the search stops early after evaluating ``max_fillings`` candidate completions.
    """
    return _BinCompletionSearch(Counter(sizes), capacity, max_fillings).run()


class _BinCompletionSearch:
    def __init__(self, counts: Counter[int], capacity: int, max_fillings: int):
        self.counts = counts
        self.capacity = capacity
        self.fillings_left = max_fillings
        self.sizes = sorted(counts)
        # Sets of sizes and of subset sums are stored as integer bitmasks.
        self.present = sum(1 << size for size in counts)
        self.unpacked = sum(size * count for size, count in counts.items())

    def run(self) -> list[Bin]:
        best = best_fit_decreasing(self.counts, self.capacity)
        lower_bound = bin_count_lower_bound(self.counts, self.capacity)
        bins = []
        branch_stack = []
        branch_index = 0
        best_fit_threshold = self.unpacked // 2
        while len(best) > lower_bound and self.fillings_left > 0:
            if self.unpacked <= best_fit_threshold:
                best = min(
                    best,
                    bins + best_fit_decreasing(self.counts, self.capacity),
                    key=len,
                )
                best_fit_threshold = self.unpacked // 2
            allowed_waste = (len(best) - 1 - len(bins)) * self.capacity - self.unpacked
            # Regenerate completions when backtracking to avoid holding them in memory at every search depth.
            if next_bin := next(
                islice(self._completions(allowed_waste), branch_index, None), None
            ):
                self._change(next_bin, -1)
                bins.append(next_bin)
                branch_stack.append(branch_index)
                branch_index = 0
            elif bins:
                self._change(bins.pop(), 1)
                branch_index = branch_stack.pop() + 1
            else:
                break
        return min(
            best, bins + best_fit_decreasing(self.counts, self.capacity), key=len
        )

    def _change(self, items: Bin, delta: int) -> None:
        for size in items:
            self.counts[size] += delta
            self.present = self.present & ~(1 << size) | bool(self.counts[size]) << size
        self.unpacked += delta * sum(items)

    def _completions(self, allowed_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest remaining item, fullest first."""
        if not self.present or allowed_waste < 0:
            return
        largest = self.present.bit_length() - 1
        free_space = self.capacity - largest
        if self.counts[free_space] > (free_space == largest):
            self.fillings_left -= 1
            yield largest, free_space
            return
        available = {
            size: count
            for size in self.sizes[: bisect_right(self.sizes, free_space)]
            if (count := self.counts[size])
        }
        if largest in available:
            available[largest] -= 1
        for completion in _iter_subsets(
            available, max(free_space - allowed_waste, 0), free_space
        ):
            self.fillings_left -= 1
            if self.fillings_left < 0:
                return
            if not self._is_dominated(largest, completion):
                yield largest, *completion

    def _is_dominated(self, largest: int, completion: Bin) -> bool:
        """Return whether an excluded item could be added, or could replace items whose total size is no larger."""
        excluded_mask = self.present
        for size, count in Counter((largest, *completion)).items():
            excluded_mask ^= (count == self.counts[size]) << size
        subset_sums, replacement_mask = 1, 0
        for size in completion:
            replacement_mask |= (subset_sums - 1) << size
            subset_sums |= subset_sums << size
        for gain in range(1, self.capacity - largest - sum(completion) + 1):
            replacement_mask |= subset_sums << gain
        return bool(replacement_mask & excluded_mask)


def _iter_subsets(counts: dict[int, int], min_sum: int, max_sum: int) -> Iterator[Bin]:
    """Yield subsets with a sum within the bounds, largest sum first. ``counts`` must be ordered by ascending size."""
    sizes, sum_mask = list(counts), (2 << max_sum) - 1
    # Entry ``i`` is a bitmask of the sums reachable with the ``i`` smallest sizes, used to prune infeasible branches.
    reachable = [sums := 1]
    for size, count in counts.items():
        while count and (next_sums := sums | sums << size & sum_mask) != sums:
            sums, count = next_sums, count - 1
        reachable.append(sums)

    def iter_with_sum(total: int, end_index: int) -> Iterator[Bin]:
        if not total:
            yield ()
        for index in reversed(range(bisect_right(sizes, total, hi=end_index))):
            if not reachable[index + 1] >> total & 1:
                return
            size = sizes[index]
            for copies in range(min(counts[size], total // size), 0, -1):
                if reachable[index] >> total - copies * size & 1:
                    yield from (
                        (size,) * copies + rest
                        for rest in iter_with_sum(total - copies * size, index)
                    )

    for total in range(max_sum, min_sum - 1, -1):
        if sums >> total & 1:
            yield from iter_with_sum(total, len(sizes))
