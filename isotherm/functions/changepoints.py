"""Finding steps in one site's daily series. These helpers run inside tasks, on NumPy arrays.

The test is the standard normal homogeneity test (Alexandersson, 1986) in regression form, so
that a difference in the annual cycle is not mistaken for a step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

# The standard deviation of normal noise per unit of median absolute deviation.
_MAD_TO_SIGMA = 1.4826

# A typical value lies within this many deviations, plus degrees, of the median of this many days.
_INLIER_SIGMAS = 4
_INLIER_DEGREES = 1
_ROLLING_WINDOW_DAYS = 45


@dataclass(frozen=True)
class ChangepointConfig:
    """What it takes for a step to count. Scores are squared t statistics."""

    min_size: float = 1.0
    min_segment_days: int = 45
    min_score: float = 25.0
    min_documented_score: float = 10.0

    @property
    def min_days(self) -> int:
        """The length of the shortest series in which a step can be found."""
        return 2 * self.min_segment_days


def build_design_matrix(days: np.ndarray, step_days: Sequence[int] = ()) -> np.ndarray:
    """Return the columns of a level, an annual cycle, and a step on each given day number."""
    angle = 2 * np.pi * days / 365.25
    steps = [days >= day for day in step_days]
    return np.column_stack([np.ones(len(days)), np.cos(angle), np.sin(angle), *steps])


def is_inlier(values: np.ndarray) -> np.ndarray:
    """Mark the values near their running median, as opposed to spikes and short faults."""
    running = (
        pd.Series(values)
        .rolling(_ROLLING_WINDOW_DAYS, center=True, min_periods=1)
        .median()
    )
    gaps = np.abs(values - running.to_numpy())
    return gaps <= _INLIER_SIGMAS * _MAD_TO_SIGMA * np.median(gaps) + _INLIER_DEGREES


def median_neighbour_anomaly(
    days: np.ndarray, neighbours: Sequence[dict], min_reporting: int
) -> np.ndarray:
    """Return the neighbours' median anomaly on each day; NaN where too few of them report."""
    aligned = np.full((len(neighbours), len(days)), np.nan)
    for row, other in zip(aligned, neighbours):
        _, here, there = np.intersect1d(
            days, other["days"], assume_unique=True, return_indices=True
        )
        row[here] = other["anomalies"][there]
    covered = np.isfinite(aligned).sum(axis=0) >= min_reporting
    weather = np.full(len(days), np.nan)
    if covered.any():
        weather[covered] = np.nanmedian(aligned[:, covered], axis=0)
    return weather


def anomalies(days: np.ndarray, temps: np.ndarray, weather: np.ndarray) -> np.ndarray:
    """Remove a record's own level and annual cycle. Untypical days become NaN.

    Both are fitted net of the ``weather``, where known, so that a record which covers only
    warm years does not take them for normal.
    """
    climate = temps - np.nan_to_num(weather)
    design = build_design_matrix(days)
    typical = is_inlier(temps)
    cycle = design @ np.linalg.lstsq(design[typical], climate[typical])[0]
    return np.where(typical, temps - cycle, np.nan)


def detect_changepoints(
    days: np.ndarray,
    values: np.ndarray,
    documented_days: np.ndarray,
    rules: ChangepointConfig,
) -> tuple[list[int], np.ndarray]:
    """Return the days on which a series steps to a new level, and by how much.

    Steps are added one at a time, each where it explains most of what is still unexplained,
    until none is significant. One on a documented day needs less evidence.
    """
    step_days = []
    if len(days) < rules.min_days:
        return step_days, np.zeros(0)
    typical = is_inlier(values)
    days, values = days[typical], values[typical]
    documented = np.isin(np.arange(len(days)), np.searchsorted(days, documented_days))
    needed = np.where(documented, rules.min_documented_score, rules.min_score)
    needed[: rules.min_segment_days] = needed[
        len(days) - rules.min_segment_days + 1 :
    ] = np.inf
    drift = (days - days.mean()) / days.std()

    while True:
        design = build_design_matrix(days, step_days)
        sizes, explained = _score_candidate_steps(design, values)
        # A large step must not count as noise, or it would hide itself in a short record.
        likeliest = days[np.where(np.isfinite(needed), explained, 0).argmax()]
        scores = explained / _estimate_noise_variance(
            build_design_matrix(days, [*step_days, likeliest]), values
        )
        scores[scores < needed] = 0
        best = int(scores.argmax())
        size = abs(sizes[best])
        if scores[best] and not documented[best]:
            # A slow drift also looks like a step in the middle, until it is fitted as well.
            sizes_beside_drift, _ = _score_candidate_steps(
                np.column_stack([design, drift]), values
            )
            size = min(size, abs(sizes_beside_drift[best]))
        if not scores[best] or size < rules.min_size:
            fit = np.linalg.lstsq(design, values)[0]
            return step_days, fit[len(fit) - len(step_days) :]
        step_days.append(int(days[best]))
        needed[best - rules.min_segment_days + 1 : best + rules.min_segment_days] = (
            np.inf
        )


def _score_candidate_steps(
    design: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of one more step at every index, and the squares that it would explain."""

    def from_here_on(rows: np.ndarray) -> np.ndarray:
        return np.cumsum(rows[::-1], axis=0)[::-1]

    basis = np.linalg.qr(design)[0]
    residuals = values - basis @ (basis.T @ values)
    # The squared length of the part of each step that the present columns cannot imitate.
    novelty = np.arange(len(values), 0, -1) - (from_here_on(basis) ** 2).sum(axis=1)
    novelty = np.maximum(novelty, 1e-6)
    sizes = from_here_on(residuals) / novelty
    return sizes, sizes**2 * novelty


def _estimate_noise_variance(design: np.ndarray, values: np.ndarray) -> float:
    """Return the variance left by a fit, raised because weather persists from day to day."""
    residuals = values - design @ np.linalg.lstsq(design, values)[0]
    variance = max(np.mean(residuals**2), 1e-9)
    persistence = np.clip(np.mean(residuals[1:] * residuals[:-1]) / variance, 0, 0.7)
    return variance * (1 + persistence) / (1 - persistence)
