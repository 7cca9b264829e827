"""Local regression by plain loops, to compare with."""

import numpy as np


def loess_series(x: np.ndarray, y: np.ndarray, bandwidth: float = 0.25,
                 robust_iters: int = 2) -> np.ndarray:
    """Robust locally weighted linear smoothing of one series, by plain loops.

    Each point is fitted by a line through its k = max(2, floor(bandwidth x n))
    nearest points (itself included) with tricube distance weights; then
    ``robust_iters`` passes down-weight large residuals with bisquare weights.
    """
    n = len(x)
    if n <= 1:
        return y.astype(float).copy()
    k = min(n, max(2, int(np.floor(bandwidth * n))))
    dist = np.abs(x[:, None] - x[None, :])
    order = np.argsort(dist, axis=1, kind="stable")[:, :k]
    robust = np.ones(n)
    fitted = np.empty(n)
    for it in range(robust_iters + 1):
        for i in range(n):
            idx = order[i]
            d = dist[i, idx]
            dmax = d.max()
            w = np.ones(k) if dmax <= 0 else (1 - (d / dmax) ** 3) ** 3
            w = w * robust[idx]
            sw = w.sum()
            if sw <= 0:
                fitted[i] = y[i]
                continue
            dx = x[idx] - x[i]
            xm = (w * dx).sum() / sw
            ym = (w * y[idx]).sum() / sw
            if not (w[dx != 0] > 0).any():
                fitted[i] = ym
            else:
                slope = (w * (dx - xm) * (y[idx] - ym)).sum() / (w * (dx - xm) ** 2).sum()
                fitted[i] = ym - slope * xm
        if it == robust_iters:
            break
        resid = np.abs(y - fitted)
        scale = np.median(resid)
        if scale < 1e-12:
            break
        u = resid / (6 * scale)
        robust = np.where(u < 1, (1 - u ** 2) ** 2, 1e-12)
    return fitted
