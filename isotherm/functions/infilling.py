"""Estimating one site's days from its neighbours. These helpers run inside tasks."""

from collections.abc import Sequence

import numpy as np

# An offset is learnt mostly from the months within about this many of the one it serves.
_MEMORY_MONTHS = 12

# The days of evidence at which an offset's annual cycle gets half its weight.
_SEASONAL_RIDGE_DAYS = 10

# A neighbour's weight halves if its estimate is this many degrees from the median of all.
_OUTLIER_DEGREES = 5


def estimate_daily_temps(
    days: np.ndarray, temps: np.ndarray, neighbours: Sequence[dict]
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate every day from a record's first to its last, without its own month's values.

    Each neighbour offers its temperature plus the offset that the two sites show in the other
    months, and weighs by how steady that offset is. Where none reports, the site's own level and
    annual cycle stand in, and the second result is true. A record of a single month gives NaN.
    """
    span = np.arange(days[0], days[-1] + 1).astype("datetime64[D]")
    months = span.astype("datetime64[M]")
    month = (months - months[0]).astype(int)
    slot = (span - months).astype(int)

    def by_month(record_days: np.ndarray, values: np.ndarray) -> np.ndarray:
        grid = np.full((month[-1] + 1, 31), np.nan)
        inside = (record_days >= days[0]) & (record_days <= days[-1])
        at = record_days[inside] - days[0]
        grid[month[at], slot[at]] = values[inside]
        return grid

    own = by_month(days, temps)
    # The offset from a neighbour that always reports zero is the site's own climate.
    others = np.stack(
        [np.zeros_like(own), *(by_month(n["days"], n["temps"]) for n in neighbours)]
    )
    offsets, scatter = _fit_leave_month_out_offsets(own - others)
    climate, *offers = (others + offsets[..., None])[:, month, slot]
    if not offers:
        return climate, np.isfinite(climate)
    offers = np.array(offers)
    agreement = 1 / (1 + ((offers - _finite_median(offers.T)) / _OUTLIER_DEGREES) ** 4)
    weights = np.nan_to_num(agreement / scatter[1:, month] ** 4)
    total = weights.sum(axis=0)
    temps = np.divide(
        np.nansum(weights * offers, axis=0), total, out=climate, where=total > 0
    )
    return temps, np.isfinite(temps) & (total == 0)


def _fit_leave_month_out_offsets(
    differences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit, per neighbour and month, a level and an annual cycle to the other months' medians."""
    shared = np.isfinite(differences).sum(axis=2)
    known = np.flatnonzero(shared[0])
    medians = _finite_median(differences[:, known])
    spreads = np.nan_to_num(
        _finite_median(np.abs(differences[:, known] - medians[..., None]))
    )
    shared = shared[:, known]
    medians = np.nan_to_num(medians)

    months = np.arange(differences.shape[1])
    apart = np.abs(months[:, None] - known)
    memory = (apart > 0) / (1 + (apart / _MEMORY_MONTHS) ** 2)
    design = np.column_stack(
        [months**0, np.cos(months * np.pi / 6), np.sin(months * np.pi / 6)]
    )
    weighted = shared[..., None] * design[known]
    products = weighted[..., None] * design[known, None]
    gram = np.einsum("mj,njab->nmab", memory, products, optimize=True)
    moments = memory @ (weighted * medians[..., None])
    evidence = np.where(gram[..., 0, 0] > 0, gram[..., 0, 0], np.nan)
    ridge = np.diag([1e-12, _SEASONAL_RIDGE_DAYS, _SEASONAL_RIDGE_DAYS])
    offsets = (np.linalg.solve(gram + ridge, moments[..., None])[..., 0] * design).sum(
        axis=2
    )
    # A few shared days may agree by chance, so every neighbour starts out as an unsteady one.
    prior = _SEASONAL_RIDGE_DAYS
    scatter = ((shared * spreads) @ memory.T + prior * _OUTLIER_DEGREES) / (
        evidence + prior
    )
    return np.where(np.isnan(evidence), np.nan, offsets), scatter


def _finite_median(values: np.ndarray) -> np.ndarray:
    """Return the median of the finite values along the last axis, or NaN."""
    count = np.isfinite(values).sum(axis=-1, keepdims=True)
    middle = np.concatenate([(count - 1) // 2, count // 2], axis=-1)
    return np.take_along_axis(np.sort(values), middle, axis=-1).mean(axis=-1)
