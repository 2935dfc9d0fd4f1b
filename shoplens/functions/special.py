"""Log-gamma, digamma and trigamma on NumPy arrays, for the lifetime-value fits.

The fits evaluate these only on the distinct repeat counts of a customer base (at most a few
hundred thousand values), on the driver. Small arguments are shifted up with the recurrence
relations, then the asymptotic (Stirling) series is used.
"""

from __future__ import annotations

import math

import numpy as np

_SHIFT_TO = 10.0
_lgamma = np.frompyfunc(math.lgamma, 1, 1)


def lgamma(z: np.ndarray) -> np.ndarray:
    """ln Γ(z) for positive z."""
    return np.asarray(_lgamma(np.asarray(z, dtype=float)), dtype=float)


def _shifted(z: np.ndarray):
    z = np.array(z, dtype=float, copy=True)
    steps = np.maximum(np.ceil(_SHIFT_TO - z), 0).astype(int)
    return z, steps


def digamma(z: np.ndarray) -> np.ndarray:
    """ψ(z) = d/dz ln Γ(z) for positive z."""
    z, steps = _shifted(z)
    acc = np.zeros_like(z)
    for k in range(int(steps.max(initial=0))):
        mask = steps > k
        acc[mask] -= 1.0 / (z[mask] + k)
    w = z + steps
    inv2 = 1.0 / (w * w)
    series = inv2 * (
        1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132)))
    )
    return acc + np.log(w) - 0.5 / w - series


def trigamma(z: np.ndarray) -> np.ndarray:
    """ψ₁(z) = d²/dz² ln Γ(z) for positive z."""
    z, steps = _shifted(z)
    acc = np.zeros_like(z)
    for k in range(int(steps.max(initial=0))):
        mask = steps > k
        acc[mask] += 1.0 / (z[mask] + k) ** 2
    w = z + steps
    inv = 1.0 / w
    inv2 = inv * inv
    series = inv + inv2 / 2 + inv * inv2 * (
        1.0 / 6 - inv2 * (1.0 / 30 - inv2 * (1.0 / 42 - inv2 * (1.0 / 30 - inv2 * 5.0 / 66)))
    )
    return acc + series
