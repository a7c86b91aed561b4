"""Context-tree weighting over bytes, from counts.

A byte is eight yes-no choices, each made in the context of the bytes before it.
Every context of 0 to ``DEPTH`` bytes keeps Krichevsky-Trofimov counts for every
choice, and weighting mixes the estimates of all depths by how well each did on
the training text.  That evidence depends on counts alone, not on their order,
so the tree is computed from n-gram counts gathered in any number of parts.

The longest context is written with the nearest byte first, so contexts that
share their nearest bytes are one range of numbers and a branch of the tree can
be computed on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 5
#: Depth of the branches that are computed apart; shallower contexts are joined above them.
BRANCH_DEPTH = 2

_HALF = 0.5 * np.log(np.pi)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive numbers, by Stirling's series."""
    x = np.asarray(x, dtype=np.float64)
    shift = np.ones_like(x)
    for _ in range(8):
        small = x < 8
        shift = np.where(small, shift * x, shift)
        x = np.where(small, x + 1, x)
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + series - np.log(shift)


def _log_evidence(counts: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to ``counts[0]`` noes and ``counts[1]`` yeses."""
    return log_gamma(counts[0] + 0.5) + log_gamma(counts[1] + 0.5) - log_gamma(counts.sum(axis=0) + 1) - 2 * _HALF


@dataclass
class Level:
    """All choices seen in contexts of one depth.

    ``keys`` (context, then the choice's place in the byte) are sorted.
    ``deeper`` is the log probability of the longer contexts' mixtures.
    """

    keys: np.ndarray
    counts: np.ndarray
    deeper: np.ndarray | None

    def mixture(self) -> np.ndarray:
        own = _log_evidence(self.counts)
        return own if self.deeper is None else np.logaddexp(own, self.deeper) - np.log(2)

    def shorter(self) -> Level:
        """The level of contexts without their farthest byte."""
        keys, inverse = np.unique((self.keys >> np.uint64(16) << np.uint64(8)) | (self.keys & np.uint64(255)), return_inverse=True)
        sums = [np.bincount(inverse, weights=x, minlength=len(keys)) for x in (*self.counts, self.mixture())]
        return Level(keys, np.array(sums[:2]), sums[2])

    def mix(self, keys: np.ndarray, choices: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Chance of each choice, given the chance in the next longer context (nan where that is new)."""
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        counts = self.counts[:, at]
        own = (np.where(choices, counts[1], counts[0]) + 0.5) / (counts.sum(axis=0) + 1)
        if self.deeper is not None:
            weight = 1 / (1 + np.exp(np.clip(self.deeper[at] - _log_evidence(counts), -700, 700)))
            own = np.where(np.isnan(chance), own, weight * own + (1 - weight) * chance)
        return np.where(self.keys[at] == keys, own, np.nan)


def _choices(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and answers of the eight choices of each gram (context and byte), one row for each choice."""
    byte = grams & np.uint64(255)
    steps = np.arange(8, dtype=np.uint64)[:, None]
    place = (np.uint64(1) << steps) | (byte >> (np.uint64(8) - steps))
    return (grams >> np.uint64(8) << np.uint64(8)) | place, (byte >> (np.uint64(7) - steps)) & np.uint64(1) == 1


def branch_levels(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels from ``DEPTH`` up to ``BRANCH_DEPTH`` for the grams of whole branches."""
    seen = counts > 0
    keys, choices = _choices(grams[seen])
    weights = np.broadcast_to(counts[seen], keys.shape).ravel()
    found, inverse = np.unique(keys.ravel(), return_inverse=True)
    yes = np.bincount(inverse, weights=weights * choices.ravel(), minlength=len(found))
    total = np.bincount(inverse, weights=weights, minlength=len(found))
    levels = [Level(found, np.array([total - yes, yes]), None)]
    for _ in range(DEPTH - BRANCH_DEPTH):
        levels.append(levels[-1].shorter())
    return levels


def top_levels(roots: list[Level]) -> list[Level]:
    """Levels above the branches, down to the empty context, from the roots of all branches."""
    keys = np.concatenate([np.zeros(0, np.uint64), *(r.keys for r in roots)])
    order = np.argsort(keys)
    deeper = np.concatenate([np.zeros(0), *(r.deeper for r in roots)])[order]
    levels = [Level(keys[order], np.concatenate([np.zeros((2, 0)), *(r.counts for r in roots)], axis=1)[:, order], deeper)]
    for _ in range(BRANCH_DEPTH):
        levels.append(levels[-1].shorter())
    return levels[1:]


def log10_chances(grams: np.ndarray, branch: list[Level], top: list[Level]) -> np.ndarray:
    """Log10 probability of each gram's byte in its context."""
    keys, choices = _choices(grams)
    keys, choices = keys.ravel(), choices.ravel()
    chance = np.full(len(keys), np.nan)
    for level in [*branch, *top]:
        chance = level.mix(keys, choices, chance)
        keys = (keys >> np.uint64(16) << np.uint64(8)) | (keys & np.uint64(255))
    # A choice that no text has made in any context is even.
    return np.log10(np.where(np.isnan(chance), 0.5, chance)).reshape(8, -1).sum(axis=0)
