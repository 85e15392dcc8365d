"""Gradient-boosted trees of depth two on small feature tables."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Added to a leaf's second derivatives, so that a few rows can't give extreme values.
SHRINK = 0.1


class Trees(NamedTuple):
    """Each tree has a root split and one split below either branch."""

    feature: np.ndarray  #: (trees, 3)
    cut: np.ndarray  #: (trees, 3): rows above the cut go right
    leaf: np.ndarray  #: (trees, 4)
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        score = np.full(len(rows), self.start)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            score += leaf[_leaves(rows, feature, cut)]
        return 1 / (1 + np.exp(-score))


def _leaves(rows: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    right = (rows[:, feature[0]] > cut[0]).astype(int)
    below = np.where(right, rows[:, feature[2]] > cut[2], rows[:, feature[1]] > cut[1])
    return 2 * right + below


def _best_split(places: list[np.ndarray], slope: np.ndarray, bend: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
    """``places`` holds, for each feature, how many of its cuts lie below each row."""
    best = (0.0, 0, np.inf)
    for feature, (place, at) in enumerate(zip(places, cuts, strict=True)):
        if not len(at):
            continue
        g, h = (x.sum() - np.cumsum(np.bincount(place, x, len(at) + 1))[:-1] for x in (slope, bend))
        gain = g**2 / (h + SHRINK) + (slope.sum() - g) ** 2 / (bend.sum() - h + SHRINK) - slope.sum() ** 2 / (bend.sum() + SHRINK)
        if gain.max() > best[0] + 1e-9:
            best = (float(gain.max()), feature, float(at[gain.argmax()]))
    return best[1], best[2]


def fit(rows: np.ndarray, label: np.ndarray, weight: np.ndarray, trees: int = 30, rate: float = 0.3) -> Trees:
    """Boost trees on the logistic loss; ``label`` is 0 or 1 and has both values, ``weight`` is what each row counts for.

    Every value of a feature is a possible cut, so features should have few of them.
    """
    cuts = [np.unique(column)[:-1] for column in rows.T]
    places = [np.searchsorted(at, column) for at, column in zip(cuts, rows.T, strict=True)]
    mean = np.average(label, weights=weight)
    start = float(np.log(mean / (1 - mean)))
    score, features, splits, leaves = np.full(len(rows), start), [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = weight * (label - chance), weight * chance * (1 - chance)
        root = _best_split(places, slope, bend, cuts)
        right = rows[:, root[0]] > root[1]
        nodes = [root, *(_best_split([p[side] for p in places], slope[side], bend[side], cuts) for side in (~right, right))]
        feature, cut = (np.array(x) for x in zip(*nodes, strict=True))
        at = _leaves(rows, feature, cut)
        leaf = rate * np.bincount(at, slope, 4) / (np.bincount(at, bend, 4) + SHRINK)
        score += leaf[at]
        features.append(feature)
        splits.append(cut)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(splits), np.array(leaves), start)
