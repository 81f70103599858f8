"""Small gradient-boosted trees for a few thousand labelled rows, with scoring
cheap enough to run inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Symmetric trees: all nodes of a level ask the same question, so a row's
    leaf is the number its answers spell in binary."""

    base: float
    features: np.ndarray    # trees x depth
    thresholds: np.ndarray  # trees x depth
    leaves: np.ndarray      # trees x 2^depth

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of the positive class for each row of ``x``."""
        answers = x[:, self.features] > self.thresholds
        leaf = answers @ (1 << np.arange(self.features.shape[1]))
        margin = self.base + self.leaves[np.arange(len(self.leaves)), leaf].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3,
        penalty: float = 1.0, cuts: int = 16) -> BoostedTrees:
    """Minimise the logistic loss by Newton steps; each level takes the question
    with the largest gain over all of its nodes."""
    questions = [(j, c) for j in range(x.shape[1])
                 for c in np.unique(np.quantile(x[:, j], np.linspace(0, 1, cuts + 2)[:-1]))]
    answers = np.array([x[:, j] > c for j, c in questions])
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    margin = np.full(len(y), base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        leaf, asked = np.zeros(len(y), int), []
        for level in range(depth):
            size = 2 << level
            gains = []
            for answer in answers:
                child = leaf + (answer << level)
                g = np.bincount(child, gradient, size)
                h = np.bincount(child, weight, size)
                gains.append((g * g / (h + penalty)).sum())
            best = int(np.argmax(gains))
            asked.append(questions[best])
            leaf = leaf + (answers[best] << level)
        g = np.bincount(leaf, gradient, 1 << depth)
        h = np.bincount(leaf, weight, 1 << depth)
        value = rate * g / (h + penalty)
        margin = margin + value[leaf]
        features.append([j for j, _ in asked])
        thresholds.append([c for _, c in asked])
        leaves.append(value)
    return BoostedTrees(base, np.array(features), np.array(thresholds), np.array(leaves))


def threshold_for_precision(p: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest threshold at which held-out rows reach ``precision``; above 1,
    so that nothing is selected, if none does."""
    order = np.argsort(-p, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    last_of_score = np.append(p[order][1:] != p[order][:-1], True)
    good = np.flatnonzero((right >= precision) & last_of_score)
    return float(p[order][good[-1]]) if len(good) else 2.0
