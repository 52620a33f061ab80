"""Naive reference implementations that several tests use to compute expected results."""

from collections import Counter


def raked_weights(counts: dict[tuple, int], passes: int) -> dict[tuple, float]:
    """Return each (group, row, column) cell's weight, raked to the margins pooled across groups."""
    weights = dict.fromkeys(counts, 1.0)
    total_count = sum(counts.values())
    for margin in (1, 2) * passes:
        pooled_counts = Counter()
        group_sizes = Counter()
        weighted_counts = Counter()
        for cell, count in counts.items():
            pooled_counts[cell[margin]] += count
            group_sizes[cell[0]] += count
            weighted_counts[cell[0], cell[margin]] += count * weights[cell]
        for cell in counts:
            target = pooled_counts[cell[margin]] / total_count * group_sizes[cell[0]]
            weights[cell] *= target / weighted_counts[cell[0], cell[margin]]
    return weights
