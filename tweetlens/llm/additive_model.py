"""A generalised additive model with pairwise interactions for yes-or-no labels.

Every feature is cut into bins and owns a table with one number per bin. Training cycles
through the features; each turn grows a shallow tree on one feature against the current
errors and adds a small part of it to the feature's table. Afterwards, the pairs of features
that explain most of the remaining error get tables of their own in the same way. The score is
the logistic function of the sum of one entry per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

_SMOOTH = 1.0


@dataclass
class AdditiveModel:
    intercept: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse_cuts: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of a yes for each row."""
        total = np.full(len(features), self.intercept)
        for column, cuts, table in zip(features.T, self.cuts, self.tables):
            total += table[np.searchsorted(cuts, column, "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse_cuts[i], features[:, i], "right"),
                           np.searchsorted(self.coarse_cuts[j], features[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins))


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of a row of bins; place 0 if none helps."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    if len(g) < 2:
        return 0.0, 0
    gains = g[:-1] ** 2 / (h[:-1] + _SMOOTH) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + _SMOOTH) \
        - g[-1] ** 2 / (h[-1] + _SMOOTH)
    best = int(np.argmax(gains))
    return (float(gains[best]), best + 1) if gains[best] > 0 else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """The values that a tree with so many leaves gives to a row of bins."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        found = [(*_best_cut(gradient[a:b], weight[a:b]), a, b) for a, b in parts]
        gain, place, a, b = max(found)
        if not place:
            break
        parts.remove((a, b))
        parts += [(a, a + place), (a + place, b)]
    out = np.empty(len(gradient))
    for a, b in parts:
        out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + _SMOOTH)
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree on two features: one split on the first, then one on the second in each half.
    All first splits are tried, as an interaction may only show after the second."""
    best, chosen = -1.0, np.zeros(gradient.shape)
    for place in range(1, len(gradient)):
        out = np.empty(gradient.shape)
        for part in (slice(0, place), slice(place, None)):
            out[part] = _tree(gradient[part].sum(axis=0), weight[part].sum(axis=0), 2)
        if (gain := (gradient * out).sum()) > best:
            best, chosen = gain, out
    return chosen


def fit(features: np.ndarray, labels: np.ndarray, bins: int = 32, leaves: int = 3, rounds: int = 200,
        rate: float = 0.1, pairs: int = 6, coarse_bins: int = 8) -> AdditiveModel:
    """Fit on a matrix of features and 0/1 labels. Without rows, every score is 0.5."""
    if not len(labels):
        return AdditiveModel()
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    total = np.full(len(labels), model.intercept)
    model.cuts = [_cuts(c, bins) for c in features.T]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    model.coarse_cuts = [_cuts(c, coarse_bins) for c in features.T]
    fine = [np.searchsorted(c, x, "right") for c, x in zip(model.cuts, features.T)]
    coarse = [np.searchsorted(c, x, "right") for c, x in zip(model.coarse_cuts, features.T)]

    def errors(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(cell, labels - chance, cells), np.bincount(cell, chance * (1 - chance), cells))

    for _ in range(rounds):
        for cell, table in zip(fine, model.tables):
            step = rate * _tree(*errors(cell, len(table)), leaves)
            table += step
            total += step[cell]
    gains = {}
    for i in range(len(coarse)):
        for j in range(i):
            shape = len(model.coarse_cuts[i]) + 1, len(model.coarse_cuts[j]) + 1
            g, h = errors(coarse[i] * shape[1] + coarse[j], shape[0] * shape[1])
            gains[i, j] = (g ** 2 / (h + _SMOOTH)).sum(), shape
    for i, j in sorted(gains, key=lambda k: -gains[k][0])[:pairs]:
        model.pairs[i, j] = np.zeros(gains[i, j][1])
    for _ in range(rounds // 4):
        for (i, j), table in model.pairs.items():
            cell = coarse[i] * table.shape[1] + coarse[j]
            g, h = errors(cell, table.size)
            step = rate * _pair_tree(g.reshape(table.shape), h.reshape(table.shape))
            table += step
            total += step.reshape(-1)[cell]
    return model
