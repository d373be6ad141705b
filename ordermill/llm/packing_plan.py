"""Compute sequence packing patterns and their repeat counts from a length histogram.

This follows the non-negative least squares packing of Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021). Runtime depends on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

from ordermill.llm.batches import concat_ranges

# Maps each pattern (the piece lengths in one sequence) to its repeat count.
PackingPlan = Counter[tuple[int, ...]]

_PRICING_PASSES = 40
_GRADIENT_STEPS = 200


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Build a plan with exactly `histogram[n]` slots of length `n`. The last index is the capacity."""
    patterns = enumerate_full_patterns(histogram)
    plan, remaining = round_repeats(*fit_repeats(patterns, histogram), histogram)
    return plan + best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all patterns of up to three observed lengths that fill a sequence exactly.

    A length of 0 marks an unused slot. There are at most about capacity² / 12 patterns.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    min_lengths = np.flatnonzero(is_present[: capacity // 3 + 1])
    n_choices = (capacity - min_lengths) // 2 - min_lengths + 1
    short = np.repeat(min_lengths, n_choices)
    middle = concat_ranges(min_lengths, n_choices)
    patterns = np.stack([capacity - middle - short, middle, short])
    return patterns[:, is_present[patterns].all(axis=0)]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the histogram by non-negative least squares and return patterns and repeat counts.

    As in an active-set method, only a few patterns are fitted at a time. Each pass prices all
    patterns by the gradient, adds the best for each length and drops those whose count reached 0.
    This keeps the solution sparse, which limits the rounding error.
    """
    active = np.flatnonzero(patterns[2] == 0)
    repeats = np.zeros(0)
    error = np.inf
    for _ in range(_PRICING_PASSES):
        repeats = np.pad(repeats, (0, len(active) - len(repeats)))
        repeats = _run_projected_gradient(patterns[:, active], repeats, histogram)
        active = active[repeats > 0]
        repeats = repeats[repeats > 0]
        residuals = _compute_residuals(patterns[:, active], repeats, histogram)
        error, prev_error = residuals @ residuals, error
        if error < 1 or error > 0.999 * prev_error:
            break
        gains = residuals[patterns].sum(axis=0)
        gains[active] = 0
        active = np.append(
            active, _select_best_per_length(patterns, gains, len(histogram))
        )
    return patterns[:, active[: len(repeats)]], repeats


def _compute_residuals(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residuals = histogram - np.bincount(
        patterns.ravel(), np.tile(repeats, 3), len(histogram)
    )
    residuals[0] = 0
    return residuals


def _run_projected_gradient(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, with smaller steps for patterns that overlap more."""
    usage_counts = np.bincount(patterns[patterns > 0], minlength=len(histogram))
    step_sizes = 1 / usage_counts[patterns].sum(axis=0)
    lookahead = repeats
    for step in range(_GRADIENT_STEPS):
        gains = _compute_residuals(patterns, lookahead, histogram)[patterns].sum(axis=0)
        repeats, prev_repeats = np.maximum(lookahead + step_sizes * gains, 0), repeats
        lookahead = repeats + step / (step + 3) * (repeats - prev_repeats)
    return repeats


def _select_best_per_length(
    patterns: np.ndarray, gains: np.ndarray, n_lengths: int
) -> np.ndarray:
    candidates = np.flatnonzero(gains > 1e-3)
    candidates = candidates[np.argsort(gains[candidates])]
    best_ranks = np.full(n_lengths, -1)
    for lengths in patterns[:, candidates]:
        np.maximum.at(best_ranks, lengths, np.arange(len(candidates)))
    return candidates[np.unique(best_ranks[best_ranks >= 0])]


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[PackingPlan, np.ndarray]:
    """Round repeat counts to a feasible plan and return it with the histogram of unpacked pieces.

    All counts are rounded down first, then up again where pieces remain, largest fraction first.
    """
    plan = PackingPlan()
    remaining = histogram.tolist()
    order = np.argsort(-(repeats % 1), kind="stable")
    sorted_patterns = [
        tuple(filter(None, pattern)) for pattern in patterns.T[order].tolist()
    ]
    for target_counts in (np.floor(repeats[order]), np.ones(len(order))):
        for pattern, target in zip(sorted_patterns, target_counts, strict=True):
            count = min(
                int(target),
                *(remaining[length] // pattern.count(length) for length in pattern),
            )
            plan[pattern] += count
            for length in pattern:
                remaining[length] -= count
    return +plan, np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Run best-fit decreasing bin packing, processing identically filled sequences as a group."""
    capacity = len(histogram) - 1
    groups = defaultdict(list, {capacity: [((), int(histogram.sum()))]})
    free_spaces = [capacity]

    def add_group(free_space: int, pattern: tuple[int, ...], count: int) -> None:
        if count:
            if not groups[free_space]:
                insort(free_spaces, free_space)
            groups[free_space].append((pattern, count))

    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces[index := bisect_left(free_spaces, length)]
            pattern, count = groups[free_space].pop()
            if not groups[free_space]:
                del free_spaces[index]
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            add_group(free_space, pattern, count - n_filled)
            add_group(
                free_space - per_sequence * length,
                pattern + (length,) * per_sequence,
                n_filled,
            )
            remaining -= per_sequence * n_filled
    return PackingPlan(
        dict(entry for group in groups.values() for entry in group if entry[0])
    )
