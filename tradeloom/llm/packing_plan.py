"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Pieces of the same length are interchangeable, as are sequences with the same contents. All functions operate on their
counts, so runtime and output size depend on the capacity rather than on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP solver stops once it is provably within this gap of the optimum, or after this many pricing rounds.
_OPTIMALITY_GAP = 2e-4
_MAX_ROUNDS = 100
_ROUNDING_TOLERANCE = 1e-7


class Layout(NamedTuple):
    """``count`` identical sequences, each with the same ``(length, copies)`` contents and ``free`` unused tokens."""

    free: int
    count: int
    contents: tuple[tuple[int, int], ...]


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Layout]:
    """Return sequence layouts that pack exactly the pieces in ``histogram``, a mapping of length to count.

    Pieces longer than ``small_share`` of the capacity are split into ``groups`` equal-count groups and rounded up to
    their group's maximum length. A linear program chooses how often to use each configuration of the rounded sizes,
    and actual pieces fill its slots. Small pieces and those left over from rounding the solution are added by best fit.
    """
    large = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    remaining = Counter(
        {length: count for length, count in histogram.items() if length not in large}
    )
    by_size = build_linear_groups(large, groups)
    demand = {size: lengths.total() for size, lengths in by_size.items()}
    layouts = []
    for sizes, usage in optimise_configurations(demand, capacity):
        available = min(
            by_size[size].total() // copies for size, copies in Counter(sizes).items()
        )
        layouts.extend(
            _fill_slots(
                [by_size[size] for size in sizes],
                min(int(usage + 0.01), available),
                capacity,
            )
        )
    for unassigned in by_size.values():
        remaining.update(unassigned)
    return pack_best_fit(layouts, remaining, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, Counter]:
    """Split pieces into equal-count groups, longest first, and return their length histograms by rounded size."""
    per_group = -(-sum(histogram.values()) // groups)
    by_size = defaultdict(Counter)
    size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, per_group
            n_assigned = min(count, free_slots)
            by_size[size][length] += n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return dict(by_size)


def optimise_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], float]]:
    """Return the size configurations and fractional usage counts that meet the demand in the fewest sequences.

    Uses the simplex method with knapsack-based column generation (Gilmore and Gomory, 1961).
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    # Perturb the demands, since equal values would cause a tie at nearly every pivot.
    rhs = np.array(list(demand.values())) + np.random.default_rng(0).uniform(
        0, 1e-4, len(sizes)
    )
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / basis.diagonal())
    usage = inverse @ rhs
    lower_bound = rhs @ sizes / capacity
    for _ in range(_MAX_ROUNDS):
        prices = inverse.sum(axis=0)
        candidates = _find_best_configurations(sizes, prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (candidates @ prices).max())
        if usage.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for _ in sizes:
            values = candidates @ prices
            entering = candidates[values.argmax()]
            if values.max() <= 1 + _ROUNDING_TOLERANCE:
                break
            direction = inverse @ entering
            eligible = np.flatnonzero(direction > _ROUNDING_TOLERANCE)
            leaving = eligible[(usage[eligible] / direction[eligible]).argmin()]
            pivot_row = inverse[leaving] / direction[leaving]
            entering_usage = usage[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(direction)
            inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            usage = np.maximum(usage - direction * entering_usage, 0)
            prices -= (values.max() - 1) * pivot_row
            basis[leaving], inverse[leaving], usage[leaving] = (
                entering,
                pivot_row,
                entering_usage,
            )
    return [
        (np.repeat(sizes, copies.astype(int)).tolist(), float(count))
        for copies, count in zip(basis, usage)
    ]


def pack_best_fit(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Add pieces by best-fit decreasing: each goes to the fullest sequence it fits in, or to a new one."""
    layouts = sorted(layouts)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            idx = bisect_left(layouts, (length,))
            is_new = idx == len(layouts)
            layout = Layout(capacity, count, ()) if is_new else layouts.pop(idx)
            # The chosen sequence remains the best fit until no more pieces of this length fit.
            copies = min(layout.free // length, count)
            n_filled = min(layout.count, count // copies)
            insort(
                layouts,
                Layout(
                    layout.free - copies * length,
                    n_filled,
                    (*layout.contents, (length, copies)),
                ),
            )
            if not is_new and n_filled < layout.count:
                insort(layouts, layout._replace(count=layout.count - n_filled))
            count -= n_filled * copies
    return layouts


def _find_best_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value configuration that includes it, as a row of counts per size."""
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    stride = min(sizes.min(), 1024)
    for start in range(sizes.min(), capacity + 1, stride):
        capacities = np.arange(start, min(start + stride, capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_values[np.maximum(remaining, 0)] + prices, 0
        )
        best_values[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        last_added[capacities] = np.where(
            best_values[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    copies = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(last_added[capacities] >= 0)):
        added = last_added[capacities[active]]
        copies[active, added] += 1
        capacities[active] -= sizes[added]
    return copies


def _fill_slots(
    slot_groups: list[Counter], count: int, capacity: int
) -> Iterator[Layout]:
    """Yield layouts for ``count`` sequences, filling each slot with a piece removed from that slot's group."""
    slots = [_pop_longest(group, count) for group in slot_groups]
    while count:
        lengths = [max(slot) for slot in slots]
        n_identical = min(slot[length] for slot, length in zip(slots, lengths))
        yield Layout(
            capacity - sum(lengths), n_identical, tuple(Counter(lengths).items())
        )
        for slot in slots:
            _pop_longest(slot, n_identical)
        count -= n_identical


def _pop_longest(lengths: Counter, count: int) -> Counter:
    """Remove and return the ``count`` longest pieces."""
    popped = Counter()
    for length in sorted(lengths, reverse=True):
        popped[length] = min(lengths[length], count - popped.total())
    lengths -= popped
    return +popped
