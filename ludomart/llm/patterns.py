"""Histogram-based bin packing of chunks into sequences. The cost depends on sequence capacity, not corpus size."""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import chain

import numpy as np

# For larger capacities, the fit rounds lengths up into at most this many buckets.
LENGTH_BUCKETS = 1024
MAX_ITERATIONS = 200

PackingPlan = Counter[tuple[int, ...]]


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Return the number of sequences for each pattern of lengths, such that every chunk gets exactly one slot.

    ``histogram`` counts the chunks of each length from 0 to the capacity. Zero-length chunks are ignored.
    """
    capacity = len(histogram) - 1
    remaining = histogram.tolist()
    bucket_width = -(-capacity // LENGTH_BUCKETS)
    num_buckets = capacity // bucket_width
    bucket_counts = np.bincount(-(-np.arange(capacity + 1) // bucket_width), histogram)[
        : num_buckets + 1
    ]
    patterns = enumerate_full_patterns(bucket_counts > 0)
    repeat_counts = fit_repeat_counts(patterns, bucket_counts)
    plan = PackingPlan()
    # Allocate the integer part of each count first; counts that round up then draw on the remaining chunks.
    for counts in (
        np.floor(repeat_counts),
        np.rint(repeat_counts) - np.floor(repeat_counts),
    ):
        for idx in np.flatnonzero(counts):
            slots = [
                range(bucket * bucket_width, (bucket - 1) * bucket_width, -1)
                for bucket in patterns[idx].tolist()
                if bucket
            ]
            plan.update(_allocate_sequences(slots, int(counts[idx]), remaining))
    return _pack_residuals(plan, remaining)


def enumerate_full_patterns(is_present: np.ndarray) -> np.ndarray:
    """Return every combination of two or three observed lengths that fills a sequence exactly.

    Each pattern is sorted longest first, and 0 marks an unused slot.
    """
    capacity = len(is_present) - 1
    shortest, middle = np.triu_indices(capacity // 2 + 1)
    patterns = np.stack((capacity - middle - shortest, middle, shortest), axis=1)
    patterns = patterns[(patterns[:, 0] >= middle) & (middle > 0)]
    return patterns[(is_present[patterns] | (patterns == 0)).all(axis=1)]


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each pattern's repeat count to the histogram by length-weighted non-negative least squares (NNLS).

    The active-set method gives a sparse solution, so little is lost by rounding the counts. Each
    iteration adds several patterns to the free set and steps towards that set's optimum, dropping
    patterns whose counts reach zero. It stops when an iteration reduces the loss by less than 0.1%.
    """
    num_bins = len(histogram)
    # Full-length chunks appear in no pattern, so they are excluded from the loss.
    weights = np.arange(num_bins) % (num_bins - 1) / num_bins
    free_set, repeat_counts = np.empty(0, np.int64), np.empty(0)

    def compute_residual(counts: np.ndarray) -> np.ndarray:
        return histogram - np.bincount(
            patterns[free_set].ravel(), np.repeat(counts, 3), num_bins
        )

    def compute_loss(counts: np.ndarray) -> float:
        return weights @ compute_residual(counts.clip(0)) ** 2

    for _ in range(MAX_ITERATIONS):
        previous_loss = compute_loss(repeat_counts)
        added = np.setdiff1d(
            _select_candidate_patterns(
                patterns,
                (weights * compute_residual(repeat_counts))[patterns].sum(axis=1),
            ),
            free_set,
        )
        free_set, repeat_counts = np.append(free_set, added), np.pad(
            repeat_counts, (0, len(added))
        )
        while (
            is_negative := repeat_counts
            + (
                step := _solve_least_squares(
                    patterns[free_set], weights, compute_residual(repeat_counts)
                )
            )
            < 0
        ).any():
            feasible_step_size = np.min(repeat_counts[is_negative] / -step[is_negative])
            step_size = 1.0
            while step_size > max(feasible_step_size, 1e-6) and compute_loss(
                repeat_counts + step_size * step
            ) > compute_loss(repeat_counts):
                step_size /= 2
            updated_counts = repeat_counts + max(step_size, feasible_step_size) * step
            keep_mask = ~is_negative | (updated_counts > 1e-9 * repeat_counts)
            free_set, repeat_counts = free_set[keep_mask], updated_counts[keep_mask]
        repeat_counts = repeat_counts + step
        if compute_loss(repeat_counts) >= 0.999 * previous_loss - 1e-6:
            break
    return np.bincount(free_set, repeat_counts, len(patterns)).round(4)


def _select_candidate_patterns(patterns: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Greedily select patterns that would reduce the loss, highest gain first, with no two sharing a length."""
    candidates = np.flatnonzero(gains > 1e-6)
    candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
    selected, used_lengths = [], set()
    for idx, lengths in zip(candidates.tolist(), patterns[candidates].tolist()):
        if used_lengths.isdisjoint(lengths):
            selected.append(idx)
            used_lengths.update(filter(None, lengths))
    return np.array(selected, np.int64)


def _solve_least_squares(
    patterns: np.ndarray, weights: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    weighted_design = np.zeros((len(histogram), len(patterns)))
    np.add.at(
        weighted_design,
        (patterns, np.arange(len(patterns))[:, None]),
        weights[patterns],
    )
    normal_matrix = sum(
        weighted_design[lengths] for lengths in patterns.T
    ) + 1e-9 * np.eye(len(patterns))
    return np.linalg.solve(normal_matrix, histogram @ weighted_design)


def _allocate_sequences(
    slots: list[range], count: int, remaining: list[int]
) -> PackingPlan:
    """Allocate up to ``count`` sequences with one chunk per length range, decrementing ``remaining`` in place."""
    allocated = PackingPlan()
    while count:
        lengths = []
        for slot in slots:
            lengths.append(
                next(
                    (
                        length
                        for length in slot
                        if remaining[length] > lengths.count(length)
                    ),
                    None,
                )
            )
        if None in lengths:
            break
        repeat_count = min(
            count, *(remaining[length] // lengths.count(length) for length in lengths)
        )
        for length in lengths:
            remaining[length] -= repeat_count
        allocated[tuple(lengths)] += repeat_count
        count -= repeat_count
    return allocated


def _pack_residuals(plan: PackingPlan, remaining: list[int]) -> PackingPlan:
    """Pack the ``remaining`` chunks using best-fit decreasing. Identical sequences are filled in one step."""
    capacity = len(remaining) - 1
    patterns_by_space = defaultdict(list)
    sorted_spaces = []

    def add_pattern(pattern: tuple[int, ...], count: int) -> None:
        free_space = capacity - sum(pattern)
        if count and pattern:
            if not patterns_by_space[free_space]:
                insort(sorted_spaces, free_space)
            patterns_by_space[free_space].append((pattern, count))

    for pattern, count in plan.items():
        add_pattern(pattern, count)
    for length in range(capacity, 0, -1):
        num_chunks = remaining[length]
        while num_chunks:
            free_space, pattern, count = capacity, (), num_chunks
            if (best_fit_idx := bisect_left(sorted_spaces, length)) < len(
                sorted_spaces
            ):
                free_space = sorted_spaces[best_fit_idx]
                pattern, count = patterns_by_space[free_space].pop()
                if not patterns_by_space[free_space]:
                    del sorted_spaces[best_fit_idx]
            chunks_per_sequence = min(free_space // length, num_chunks)
            num_filled = min(count, num_chunks // chunks_per_sequence)
            add_pattern(pattern, count - num_filled)
            add_pattern(pattern + (length,) * chunks_per_sequence, num_filled)
            num_chunks -= chunks_per_sequence * num_filled
    final_plan = PackingPlan()
    for pattern, count in chain.from_iterable(patterns_by_space.values()):
        final_plan[pattern] += count
    return final_plan
