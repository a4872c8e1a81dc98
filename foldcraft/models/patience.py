"""Early stopping for a training run in progress."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass
class EarlyStopping:
    """Tracks validation loss and stops after ``stale_limit`` consecutive steps without improvement."""

    stale_limit: int
    n_seen: int = 0
    best_step: int = 0
    best_loss: float = math.inf

    @property
    def stopped(self) -> bool:
        """Whether ``stale_limit`` steps have passed without improvement."""
        return self.n_seen - self.best_step >= self.stale_limit

    def see(self, loss: float) -> bool:
        """Record the next loss, unless already stopped, and return whether it is a new best. Steps are 1-based."""
        if self.stopped:
            return False
        self.n_seen += 1
        if loss < self.best_loss:
            self.best_step, self.best_loss = self.n_seen, loss
        return self.best_step == self.n_seen
