"""Counting and training settings, with their defaults."""

from __future__ import annotations

import math
from dataclasses import dataclass

WINDOW_SIZE = 15
VECTOR_SIZE = 50
TOP_K = 10


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError`` for an invalid argument before any work is sent to the cluster."""
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class VocabularyRule:
    """Criteria for including a token in the vocabulary. ``pattern`` must match the whole token."""

    min_count: int = 5
    min_length: int = 2
    pattern: str = "[a-z]+"

    def __post_init__(self) -> None:
        require(self.min_count >= 1, "min_count must be at least 1")
        require(self.min_length >= 0, "min_length must not be negative")


@dataclass(frozen=True)
class Weighting:
    """Cost weighting: a cell with count ``x`` has weight ``min(1, (x / x_max) ** alpha)``."""

    x_max: float = 100.0
    alpha: float = 0.75

    def __post_init__(self) -> None:
        require(self.x_max > 0, "x_max must be positive")
        require(self.alpha >= 0, "alpha must not be negative")


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for one run of mini-batch gradient descent.

    The default step size is conservative because randomly initialized vectors have large norms
    and can diverge with a step size of 1. A pretrained model usually tolerates ``step_size=1``.
    """

    vector_size: int = VECTOR_SIZE
    iterations: int = 15
    step_size: float = 0.1
    batch_fraction: float = 0.3
    seed: int = 34
    weighting: Weighting = Weighting()

    def __post_init__(self) -> None:
        require(self.vector_size >= 1, "vector_size must be at least 1")
        require(self.iterations >= 0, "iterations must not be negative")
        require(self.step_size > 0, "step_size must be positive")
        require(
            0 <= self.batch_fraction <= 1, "batch_fraction must lie between 0 and 1"
        )

    def step(self, iteration: int) -> float:
        """Return the decayed step size for a 1-based iteration number."""
        return self.step_size / math.sqrt(iteration)


@dataclass(frozen=True)
class Pacing:
    """Schedule for reporting, checkpointing and pausing a run. Does not affect the final model.

    Every iteration gets a history record, by default written on completion with its own duration.
    A larger ``report_every`` runs that many iterations as one Spark job and records their mean
    duration.
    """

    report_every: int = 1
    save_every: int = 8
    stop_after: int | None = None

    def __post_init__(self) -> None:
        require(
            min(self.report_every, self.save_every) >= 1, "intervals must be at least 1"
        )
        require(
            self.stop_after is None or self.stop_after >= 1,
            "stop_after must be at least 1",
        )

    def saves_after(self, iteration: int) -> bool:
        """Return whether the model is checkpointed after the given non-final iteration."""
        return iteration % self.save_every == 0 or iteration == self.stop_after

    def stops(self, completed: int, iterations: int) -> list[int]:
        """Return the remaining iterations that trigger a report or a checkpoint."""
        will_pause = (
            self.stop_after is not None and completed < self.stop_after < iterations
        )
        last = self.stop_after if will_pause else iterations
        candidates = range(completed + 1, last)
        return [
            *(
                n
                for n in candidates
                if n % self.report_every == 0 or self.saves_after(n)
            ),
            last,
        ]


# For unmonitored runs: avoids the overhead of one Spark job per iteration.
UNATTENDED_PACING = Pacing(report_every=8)
