"""The last-week rule: a day sells what the latest known day of the same weekday sold."""

from __future__ import annotations

import numpy as np


def last_week(days: np.ndarray, y: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Prediction for each day of ``ahead``, NaN where no day of its weekday is known.

    ``days`` are days since epoch and lie before all of ``ahead``; days with NaN in ``y`` aren't known.
    """
    known = ~np.isnan(y)
    days, y = days[known], y[known]
    latest = np.full(7, np.nan)
    order = np.argsort(days, kind="stable")
    latest[days[order] % 7] = y[order]  # of several days, the last one stays
    return latest[ahead % 7]
