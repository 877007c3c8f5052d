"""Lasting changes of level in short series, such as one value a year."""

from __future__ import annotations

import numpy as np


def level_periods(values: np.ndarray, shortest: int = 4, penalty: float = 10.0) -> list[tuple[int, int]]:
    """Split a series into periods of constant level: first and last-plus-one positions.

    The periods minimise the squared distances of the values from their period's mean, plus
    ``penalty`` times the series' noise for each period after the first. The noise is half
    the mean squared step between neighbours, which a few changes of level hardly raise. A
    tie goes to fewer periods. Every period has ``shortest`` values at least, as far as the
    series is that long.
    """
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    costs = {(a, b): float(((values[a:b] - values[a:b].mean()) ** 2).sum()) for b in range(1, n + 1) for a in range(b)}
    # best[b]: least cost of the first b values in the current number of periods, and their bounds.
    best = {b: (costs[0, b], [(0, b)]) for b in range(min(shortest, n), n + 1)}
    total, periods = best[n]
    rounding = 1e-12 * (total + float((values**2).sum()) * 1e-12)
    for count in range(2, n // shortest + 1):
        best = {
            b: min((best[a][0] + costs[a, b], [*best[a][1], (a, b)]) for a in range((count - 1) * shortest, b - shortest + 1))
            for b in range(count * shortest, n + 1)
        }
        cost = best[n][0] + penalty * noise * (count - 1)
        if cost < total - rounding:
            total, periods = cost, best[n][1]
    return periods
