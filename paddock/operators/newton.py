"""Newton's method for models whose loss, gradient and second derivatives are summed over the rows of a table."""

from __future__ import annotations

import numpy as np


class NewtonSearch:
    """Minimises a convex loss over `size` coefficients, given its sums at `at` after each step.

    A step that raises the loss is halved until it no longer does.
    """

    def __init__(self, size: int, rows: int):
        self.at, self.rows = np.zeros(size), rows
        self.loss, self.done = float("inf"), not rows
        self._step, self._curvature = np.zeros(size), np.zeros((size, size))

    def advance(self, sums: list[float]) -> None:
        """Moves on; `sums` holds the loss, the downhill gradient and the upper triangle of the second derivatives."""
        size = len(self.at)
        if not sums[0] <= self.loss + 1e-12 * abs(self.loss):
            self._step = self._step / 2
            self.at = self.at - self._step
            self.done = bool(abs(self._step).max() < 1e-12)
            return
        self.loss, gradient = sums[0], np.array(sums[1:size + 1])
        upper = np.zeros((size, size))
        upper[np.triu_indices(size)] = sums[size + 1:]
        self._curvature = upper + np.triu(upper, 1).T
        self._step = np.linalg.lstsq(self._curvature, gradient, rcond=1e-13)[0]
        self.done = bool(gradient @ self._step <= 1e-13 * self.rows)
        self.at = self.at + self._step

    def unique(self) -> bool:
        """Whether one minimum was reached: not where the loss is flat or keeps falling, as with separated classes."""
        return bool(self.rows and self.done and np.linalg.eigvalsh(self._curvature)[0] > 1e-8 * self.rows)
