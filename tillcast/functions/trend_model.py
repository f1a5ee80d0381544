"""The additive forecasting model: piecewise-linear trend plus Fourier seasonality.

For one series, ``fit_series`` finds the maximum a posteriori parameters of

    y / y_scale ~ Normal(g(t) + yearly(d) + weekly(d), sigma)
    g(t) = m + k t + sum_j delta_j max(t - s_j, 0)

with t the time scaled to [0, 1] over the fitted days, d the days since
1970-01-01, priors k, m ~ N(0, 5), delta_j ~ Laplace(0, 0.05), Fourier
coefficients ~ N(0, 10) and sigma ~ half-N(0, 0.5). For a fixed sigma the
problem is a ridge regression with an L1 penalty on the trend changes; it is
solved exactly by an active-set method on the small Gram matrix, alternating
with the closed-form sigma update ``sigma^2 = (sqrt(n^2 + 16 RSS) - n) / 8``.

This module is the per-series numeric kernel only. Grouping series,
shuffling them to workers and applying the parameters are Spark jobs in
``tillcast.operators.forecast``.
"""

from __future__ import annotations

import math

import numpy as np

# Model settings: 25 potential changepoints over the first 80% of the rows;
# yearly seasonality of order 10 over 365.25 days; weekly of order 3 over 7.
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY_PERIOD = 365.25
YEARLY_ORDER = 10
WEEKLY_PERIOD = 7.0
WEEKLY_ORDER = 3
# Prior scales: trend slope and offset, changepoint sizes, seasonal terms, noise.
TREND_PRIOR = 5.0
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
SIGMA_PRIOR = 0.5
SIGMA_FLOOR = 1e-6


def fourier_terms(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """Columns sin(2 pi i d / P), cos(2 pi i d / P) for i = 1..order, interleaved."""
    x = 2.0 * math.pi * np.asarray(days, dtype=float)[:, None] * np.arange(1, order + 1)[None, :] / period
    out = np.empty((x.shape[0], 2 * order))
    out[:, 0::2] = np.sin(x)
    out[:, 1::2] = np.cos(x)
    return out


def changepoint_positions(t: np.ndarray) -> np.ndarray:
    """Scaled times of the potential changepoints: evenly spaced rows of the first 80%."""
    n = len(t)
    hist = int(math.floor(n * CHANGEPOINT_RANGE))
    count = N_CHANGEPOINTS if N_CHANGEPOINTS + 1 <= hist else hist - 1
    if count <= 0:
        return np.empty(0)
    idx = np.round(np.linspace(0, hist - 1, count + 1)).astype(int)[1:]
    return t[idx]


def design(t: np.ndarray, days: np.ndarray, cps: np.ndarray) -> np.ndarray:
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.empty((len(t), 0))
    return np.hstack([np.ones((len(t), 1)), t[:, None], hinge,
                      fourier_terms(days, YEARLY_PERIOD, YEARLY_ORDER),
                      fourier_terms(days, WEEKLY_PERIOD, WEEKLY_ORDER)])


def _solve_fixed_sigma(G, c, ridge, l1_idx, lam, b0, max_steps=None):
    """Exact minimiser of 0.5 b'(G + diag(ridge)) b - c'b + lam * |b[l1_idx]|_1.

    An active-set method on the small Gram matrix. The current point is kept
    sign-consistent: the non-zero L1 coordinates have fixed signs and each
    step solves the problem restricted to them exactly. A step that would flip
    a sign stops where the first coordinate reaches zero and drops it; at a
    restricted optimum, the zero coordinate whose gradient most exceeds
    ``lam`` joins with the sign of its gradient, and its part of the next step
    has that sign, so the objective falls at every step. It ends when every
    zero coordinate satisfies |gradient| <= lam. ``b0`` (the previous
    solution, whose signs rarely change between noise updates) is the start.
    Returns the point and whether it is the minimiser, which it isn't when the steps ran out.
    """
    A = G + np.diag(ridge)
    p = len(c)
    if len(l1_idx) == 0:
        return np.linalg.solve(A + 1e-12 * np.eye(p), c), True
    is_l1 = np.zeros(p, dtype=bool)
    is_l1[l1_idx] = True
    b = np.asarray(b0, dtype=float).copy()
    scale = max(1.0, float(np.max(np.abs(b))))
    b[l1_idx] = np.where(np.abs(b[l1_idx]) > 1e-12 * scale, b[l1_idx], 0.0)
    sign = np.zeros(p)
    sign[l1_idx] = np.sign(b[l1_idx])
    active = ~is_l1 | (sign != 0)
    for _ in range(max_steps or 50 * p):
        idx = np.flatnonzero(active)
        target = np.zeros(p)
        try:
            target[idx] = np.linalg.solve(A[np.ix_(idx, idx)], c[idx] - lam * sign[idx])
        except np.linalg.LinAlgError:
            return b, False
        bad = idx[is_l1[idx] & (sign[idx] * target[idx] <= 0.0)]
        if bad.size:
            frac = b[bad] / (b[bad] - target[bad])
            t = float(np.clip(frac.min(), 0.0, 1.0))
            b = b + t * (target - b)
            drop = bad[frac <= t * (1 + 1e-12) + 1e-15]
            b[drop] = 0.0
            sign[drop] = 0.0
            active[drop] = False
            continue
        b = target
        zero = np.flatnonzero(is_l1 & ~active)
        if zero.size == 0:
            return b, True
        g = c[zero] - A[zero] @ b
        excess = np.abs(g) - lam
        j = int(np.argmax(excess))
        if excess[j] <= lam * 1e-9 + 1e-12:
            return b, True
        sign[zero[j]] = np.sign(g[j])
        active[zero[j]] = True
    return b, False


def fit_series(days: np.ndarray, y: np.ndarray) -> dict | None:
    """MAP parameters of one series given its days since epoch and values.

    NULL (NaN) values are ignored. Returns None when fewer than two values
    remain, which callers report as a series too short to fit.
    """
    days = np.asarray(days, dtype=np.int64)
    y = np.asarray(y, dtype=float)
    keep = ~np.isnan(y)
    days, y = days[keep], y[keep]
    order = np.argsort(days, kind="stable")
    days, y = days[order], y[order]
    n = len(y)
    if n < 2 or days[-1] == days[0]:
        return None
    first, span = int(days[0]), float(days[-1] - days[0])
    t = (days - first) / span
    y_scale = float(np.max(np.abs(y)))
    if y_scale == 0.0:
        y_scale = 1.0
    ys = y / y_scale
    cps = changepoint_positions(t)
    S = len(cps)
    X = design(t, days, cps)
    p = X.shape[1]
    G = X.T @ X
    c = X.T @ ys
    yy = float(ys @ ys)
    ridge_base = np.concatenate([[1.0 / TREND_PRIOR ** 2] * 2, np.zeros(S),
                                 np.full(p - 2 - S, 1.0 / SEASONALITY_PRIOR ** 2)])
    l1_idx = np.arange(2, 2 + S)
    sigma2 = 0.1 ** 2
    b = np.linalg.solve(G + np.diag(sigma2 * ridge_base) + np.diag(np.r_[0.0, 0.0, np.full(S, 1e-3),
                                                                       np.zeros(p - 2 - S)]), c)
    for _ in range(200):
        lam = sigma2 / CHANGEPOINT_PRIOR
        b, solved = _solve_fixed_sigma(G, c, sigma2 * ridge_base, l1_idx, lam, b)
        rss = max(yy - 2.0 * float(c @ b) + float(b @ G @ b), 0.0)
        # d/dsigma of n log sigma + RSS / (2 sigma^2) + sigma^2 / (2 s0^2) is zero at:
        new_sigma2 = max((math.sqrt(n * n + 4.0 * rss / SIGMA_PRIOR ** 2) - n) * SIGMA_PRIOR ** 2 / 2.0,
                         SIGMA_FLOOR ** 2)
        done = abs(new_sigma2 - sigma2) <= 1e-9 * sigma2
        sigma2 = new_sigma2
        if done:
            break
    deltas = b[2:2 + S]
    return {
        "n_obs": n,
        "first_day": first,
        "last_day": int(days[-1]),
        "span_days": span,
        "y_scale": y_scale,
        "m": float(b[0]),
        "k": float(b[1]),
        "changepoints": cps.tolist(),
        "deltas": deltas.tolist(),
        "yearly": b[2 + S:2 + S + 2 * YEARLY_ORDER].tolist(),
        "weekly": b[2 + S + 2 * YEARLY_ORDER:].tolist(),
        "sigma": math.sqrt(sigma2),
        "delta_scale": float(np.mean(np.abs(deltas))) + 1e-8 if S else 1e-8,
        "converged": solved and done,
    }


def predict_numpy(params: dict, days: np.ndarray, z: float = 1.2815515655446004):
    """Point prediction and band for given days (used to check the Spark expressions)."""
    days = np.asarray(days, dtype=float)
    t = (days - params["first_day"]) / params["span_days"]
    cps = np.asarray(params["changepoints"])
    deltas = np.asarray(params["deltas"])
    trend = params["m"] + params["k"] * t
    if len(cps):
        trend = trend + np.maximum(t[:, None] - cps[None, :], 0.0) @ deltas
    yearly = fourier_terms(days, YEARLY_PERIOD, YEARLY_ORDER) @ np.asarray(params["yearly"])
    weekly = fourier_terms(days, WEEKLY_PERIOD, WEEKLY_ORDER) @ np.asarray(params["weekly"])
    s = params["y_scale"]
    yhat = s * (trend + yearly + weekly)
    var = params["sigma"] ** 2 + 2.0 * len(cps) * params["delta_scale"] ** 2 * np.maximum(t - 1.0, 0.0) ** 3 / 3.0
    sd = s * np.sqrt(var)
    return {"trend": s * trend, "yearly": s * yearly, "weekly": s * weekly, "yhat": yhat,
            "lower": yhat - z * sd, "upper": yhat + z * sd}
