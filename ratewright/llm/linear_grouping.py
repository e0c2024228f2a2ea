"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned from a length histogram.

Lengths are integers up to the capacity, so the histogram size, running time and plan size are all
bounded by the capacity, regardless of the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops once the bin count is provably within this relative gap of the optimum.
TOLERANCE = 1e-4


class BinLayout(NamedTuple):
    """A layout shared by `copies` identical bins, each holding `pieces[length]` pieces of each length."""

    pieces: Counter[int]
    copies: int


def plan_bins(
    histogram: Mapping[int, int],
    capacity: int,
    n_groups: int = 96,
    small_fraction: float = 1 / 8,
) -> list[BinLayout]:
    """Return bin layouts that hold exactly the pieces in a length histogram.

    Lengths above `small_fraction` of the capacity are rounded up within `n_groups` groups of equal
    cardinality, and a linear program finds the best configurations of the rounded sizes. Actual
    lengths then replace the rounded ones, and small and leftover pieces are added by best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    length_counts = np.zeros(capacity + 1, dtype=np.int64)
    length_counts[list(histogram)] = list(histogram.values())
    large_counts = np.where(
        np.arange(capacity + 1) > small_fraction * capacity, length_counts, 0
    )
    small_counts = length_counts - large_counts
    layouts = (
        _solve_configuration_lp(*round_up_sizes(large_counts, n_groups), capacity)
        if large_counts.any()
        else []
    )
    layouts, unplaced_counts = _fill_slots(layouts, large_counts, capacity)
    return _best_fit_decreasing(layouts, unplaced_counts + small_counts, capacity)


def round_up_sizes(
    length_counts: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's maximum length and the number of pieces rounded up to it. Equal lengths share a group."""
    cumulative = np.cumsum(length_counts)
    sizes = np.unique(
        np.searchsorted(
            cumulative, -(-np.arange(1, n_groups + 1) * cumulative[-1] // n_groups)
        )
    )
    return sizes, np.diff(cumulative[sizes], prepend=0)


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[BinLayout]:
    """Minimize the fractional bin count that meets `demand` by column generation, then round down to whole bins."""
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to keep the simplex method from cycling.
    bin_counts = basis_inverse @ (
        demand * (1 + 1e-9 * np.random.default_rng(0).uniform(1, 2, len(sizes)))
    )
    while True:
        total_price, column = _solve_knapsack(
            sizes, basis_inverse.sum(axis=0), capacity
        )
        if total_price <= 1 + TOLERANCE:
            break
        direction = basis_inverse @ column
        ratios = np.divide(
            bin_counts,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > 1e-9,
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        bin_counts -= direction * ratios[leaving]
        basis_inverse[leaving], bin_counts[leaving], basis[leaving] = (
            pivot_row,
            ratios[leaving],
            column,
        )
    layouts = [
        BinLayout(Counter(np.repeat(sizes, row).tolist()), int(count))
        for row, count in zip(basis, bin_counts)
    ]
    return sorted(layouts, key=lambda layout: -max(layout.pieces))


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve an unbounded knapsack problem, returning the maximum total price and the count of each size used."""
    best_price = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        residuals = capacities[:, None] - sizes
        totals = np.where(residuals >= 0, best_price[residuals] + prices, 0)
        best_price[capacities] = np.maximum(totals.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_price[capacities] > 0, totals.argmax(axis=1), -1
        )
    counts = np.zeros(len(sizes), dtype=np.int64)
    free_space = capacity
    while last_item[free_space] >= 0:
        counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return best_price[capacity], counts


def _fill_slots(
    configurations: list[BinLayout], length_counts: np.ndarray, capacity: int
) -> tuple[list[BinLayout], np.ndarray]:
    """Fill each slot with the longest available piece that fits; return the layouts and unplaced counts by length.

    A bin's last slot also gets the space left unused by rounding.
    """
    layouts = []
    for slots, copies in configurations:
        slot_sizes = [*sorted(slots.elements(), reverse=True)[:-1], capacity]
        while copies > 0 and length_counts.any():
            pieces, free_space, remaining_counts = (
                Counter(),
                capacity,
                length_counts.copy(),
            )
            for slot_size in slot_sizes:
                if len(
                    feasible_lengths := np.flatnonzero(
                        remaining_counts[: min(slot_size, free_space) + 1]
                    )
                ):
                    length = int(feasible_lengths[-1])
                    pieces[length] += 1
                    remaining_counts[length] -= 1
                    free_space -= length
            n_filled = min(
                copies,
                *(
                    int(length_counts[length]) // count
                    for length, count in pieces.items()
                ),
            )
            length_counts = (
                length_counts - (length_counts - remaining_counts) * n_filled
            )
            copies -= n_filled
            layouts.append(BinLayout(pieces, n_filled))
    return layouts, length_counts


def _best_fit_decreasing(
    layouts: list[BinLayout], length_counts: np.ndarray, capacity: int
) -> list[BinLayout]:
    """Place each piece, longest first, in the fullest bin that fits it. Identical bins are filled in bulk."""
    by_free_space: dict[int, list[BinLayout]] = {}

    def add_layout(pieces: Counter[int], copies: int) -> None:
        if pieces and copies:
            free_space = capacity - sum(
                length * count for length, count in pieces.items()
            )
            by_free_space.setdefault(free_space, []).append(BinLayout(pieces, copies))

    for layout in layouts:
        add_layout(*layout)
    for length in np.flatnonzero(length_counts)[::-1].tolist():
        remaining = int(length_counts[length])
        while remaining:
            free_space = min(
                (
                    space
                    for space, bins in by_free_space.items()
                    if bins and space >= length
                ),
                default=capacity,
            )
            pieces, copies = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else (Counter(), remaining)
            )
            pieces_per_bin = min(free_space // length, remaining)
            n_filled = min(copies, remaining // pieces_per_bin)
            add_layout(pieces, copies - n_filled)
            add_layout(pieces + Counter({length: pieces_per_bin}), n_filled)
            remaining -= pieces_per_bin * n_filled
    return [
        layout
        for free_space in sorted(by_free_space)
        for layout in by_free_space[free_space]
    ]
