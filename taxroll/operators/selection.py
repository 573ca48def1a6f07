"""Feature selection from one pass of moment statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from taxroll.operators.models import MomentStatistics, least_squares

# Relative tolerance within which two scores or coefficients count as equal.
TIE_TOLERANCE = 1e-9


def _close(a: float, b: float) -> bool:
    return a == b or abs(a - b) <= TIE_TOLERANCE * max(abs(a), abs(b))


def f_scores(stats: MomentStatistics, features: Sequence[str], label: str) -> list[tuple]:
    """Per feature: ``(feature, r, f)`` with Pearson r against the label and the univariate
    regression F score ``r^2 / (1 - r^2) * (n - 2)``; both None for a constant feature."""
    y = stats.index(label)
    out = []
    for f in features:
        i = stats.index(f)
        vx, vy, cxy = stats.cov[i, i], stats.cov[y, y], stats.cov[i, y]
        if not vx > 0 or not vy > 0:
            out.append((f, None, None))
            continue
        r = float(cxy / math.sqrt(vx * vy))
        r = max(-1.0, min(1.0, r))
        fval = math.inf if r * r >= 1.0 else r * r / (1.0 - r * r) * (stats.n - 2)
        out.append((f, r, fval))
    return out


def ranked_features(stats: MomentStatistics, features: Sequence[str], label: str) -> list[str]:
    """The features by F score, highest first; among scores equal within the tolerance the later
    candidate comes first. Constant features are left out."""
    ranked: list[tuple] = []
    for feature, _r, f in f_scores(stats, features, label):
        if f is not None:
            better = (i for i, (_name, other) in enumerate(ranked) if _close(f, other) or f > other)
            ranked.insert(next(better, len(ranked)), (feature, f))
    return [feature for feature, _f in ranked]


def select_k_best(stats: MomentStatistics, features: Sequence[str], label: str,
                  k: int) -> list[tuple]:
    """``(feature, position, r, f, selected)`` for each candidate: the first k of
    ``ranked_features`` are selected."""
    chosen = ranked_features(stats, features, label)[:k]
    return [(feature, i + 1, r, f, feature in chosen)
            for i, (feature, r, f) in enumerate(f_scores(stats, features, label))]


def recursive_elimination(stats: MomentStatistics, features: Sequence[str], label: str,
                          k: int) -> list[tuple]:
    """``(feature, position, round, selected)``: each round refits minimum-norm least squares
    on the remaining features and drops the one with the smallest absolute coefficient
    (the earlier candidate among ties), until k remain."""
    remaining = list(features)
    dropped_in: dict[str, int] = {}
    rnd = 0
    while len(remaining) > k:
        rnd += 1
        model = least_squares(stats, remaining, label)
        mags = np.abs(np.array(model.coefficients))
        worst = 0
        for j in range(1, len(remaining)):
            if mags[j] < mags[worst] and not _close(mags[j], mags[worst]):
                worst = j
        dropped_in[remaining[worst]] = rnd
        remaining.pop(worst)
    return [(f, i + 1, dropped_in.get(f), f not in dropped_in) for i, f in enumerate(features)]
