"""The beta distribution: fitting it to counts, and its quantiles."""

from __future__ import annotations

import math

import numpy as np


def _above(seen: dict[int, int]) -> np.ndarray:
    """For j = 0, 1, ...: how many observed values are greater than j."""
    counts = np.zeros(max(seen, default=0) + 1)
    for value, n in seen.items():
        counts[value] += n
    return np.cumsum(counts[::-1])[::-1][1:]


def fit_beta_binomial(successes: dict[int, int], failures: dict[int, int], trials: dict[int, int]) -> tuple[float, float] | None:
    """Parameters a and b that make the observed counts most likely, or None if no pair does.

    Each argument says how often a value was observed.  The likelihood of all
    observations splits into sums over these three, so it takes no single observation.
    There is no best pair if the counts vary no more than binomial ones with one
    common rate, or if nothing ever fails or succeeds.
    """
    s, f, t = _above(successes), _above(failures), _above(trials)
    if not s.sum() or not f.sum():
        return None
    js, jf, jt = np.arange(len(s)), np.arange(len(f)), np.arange(len(t))

    def gain(a: float, b: float) -> float:
        """Log-likelihood, less that of the common rate a / (a + b) for all."""
        return float(s @ np.log1p(js / a) + f @ np.log1p(jf / b) - t @ np.log1p(jt / (a + b)))

    def likelihood(a: float, b: float) -> float:
        return gain(a, b) + s.sum() * math.log(a / (a + b)) + f.sum() * math.log(b / (a + b))

    rate = s.sum() / (s.sum() + f.sum())
    sizes = np.exp(np.linspace(-12, 28, 161))
    best = max(range(len(sizes)), key=lambda i: likelihood(rate * sizes[i], (1 - rate) * sizes[i]))
    if best in (0, len(sizes) - 1):
        return None
    a, b = rate * sizes[best], (1 - rate) * sizes[best]
    for _ in range(200):  # Newton's method on the logarithms, shortened where it would overshoot
        both = (t / (a + b + jt)).sum()
        slope = np.array([a * ((s / (a + js)).sum() - both), b * ((f / (b + jf)).sum() - both)])
        cross = a * b * (t / (a + b + jt) ** 2).sum()
        bend = np.array([[slope[0] - a * a * (s / (a + js) ** 2).sum() + a / b * cross, cross],
                         [cross, slope[1] - b * b * (f / (b + jf) ** 2).sum() + b / a * cross]])
        values, vectors = np.linalg.eigh(bend)
        step = vectors @ ((vectors.T @ slope) / np.maximum(np.abs(values), 1e-12))
        step *= min(1.0, 1.0 / np.abs(step).max()) if np.abs(step).max() else 1.0
        while likelihood(a * math.exp(step[0]), b * math.exp(step[1])) < likelihood(a, b) - 1e-9 and np.abs(step).max() > 1e-14:
            step /= 2
        a, b = a * math.exp(step[0]), b * math.exp(step[1])
        if np.abs(step).max() < 1e-12:
            break
    common = s.sum() * math.log(rate) + f.sum() * math.log(1 - rate)
    return (a, b) if a + b < sizes[-1] and likelihood(a, b) > common else None


def beta_cdf(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Probability of a value up to ``x``, by a continued fraction."""
    swap = x > (a + 1) / (a + b + 2)
    a, b, x = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, 1 - x, x)
    lgamma = np.vectorize(math.lgamma, otypes=[float])
    with np.errstate(divide="ignore"):
        front = np.exp(lgamma(a + b) - lgamma(a) - lgamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    tiny = 1e-300
    c, d = np.ones_like(x), 1 / (1 - (a + b) * x / (a + 1))
    total = d.copy()
    for m in range(1, 100_000):
        for factor in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 + factor * d
            d = 1 / np.where(np.abs(d) < tiny, tiny, d)
            c = 1 + factor / c
            c = np.where(np.abs(c) < tiny, tiny, c)
            total *= c * d
        if np.all(np.abs(c * d - 1) < 1e-15):
            break
    return np.where(swap, 1 - front * total, front * total)


def beta_quantile(a: np.ndarray, b: np.ndarray, q: float) -> np.ndarray:
    """The value that the distribution stays below with probability ``q``, by halving."""
    low, high = np.zeros(len(a)), np.ones(len(a))
    for _ in range(60 if len(a) else 0):
        middle = (low + high) / 2
        below = beta_cdf(middle, a, b) < q
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (low + high) / 2
