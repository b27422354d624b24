"""Singular values and right singular vectors of a small matrix by qd methods.

Householder reflections make the matrix upper bidiagonal.  The differential qd
algorithm with shifts (dqds) finds the squares of its singular values without
subtracting, so small ones are as accurate as large ones.  Twisted
factorisations then give the vector of each value.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, above, v`` of a square matrix: ``a`` is an orthogonal matrix times
    the upper bidiagonal one with these entries times ``v`` transposed."""
    a, n = a.astype(float), len(a)
    v = np.eye(n)
    for k in range(n):
        _reflect(a[k:, k:], a[k:, k])
        if k + 2 < n:
            row = a[k, k + 1 :].copy()
            _reflect(a[k:, k + 1 :].T, row)
            _reflect(v[:, k + 1 :].T, row)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _reflect(rows: np.ndarray, x: np.ndarray) -> None:
    """Apply to ``rows``, in place, the reflection that turns ``x`` into a multiple of its first axis."""
    length = np.linalg.norm(x)
    if not length:
        return
    u = x / length
    u[0] += np.copysign(1.0, u[0])
    rows -= np.outer(u, (u @ rows) / abs(u[0]))


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All squared singular values of an upper bidiagonal matrix, falling."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    found: list[float] = []
    blocks = [([*((diagonal / scale) ** 2)], [*((above / scale) ** 2)], 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        guess = 0.0
        while q:
            if len(q) == 1:
                found.append(q.pop() + shifted)
                break
            cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS * EPS * (shifted + q[i])), None)
            if cut is not None:  # an entry too small to matter parts the matrix
                blocks.append((q[: cut + 1], e[:cut], shifted))
                q, e, guess = q[cut + 1 :], e[cut + 1 :], 0.0
                continue
            if q[0] < q[-1]:  # small values are found fastest at the end
                q, e = q[::-1], e[::-1]
                q, e = _transposed(q, e)
            step = _qd_step(q, e, guess)
            if step is None:
                guess = _safe_shift(q, e)
                step = _qd_step(q, e, guess)
            if step is None:
                guess = 0.0
                step = _qd_step(q, e, guess)
            shifted += guess
            q, e, least = step
            guess = 0.98 * least
    return np.sort(np.maximum(found, 0))[::-1] * scale * scale


def _transposed(q: list[float], e: list[float]) -> tuple[list[float], list[float]]:
    """The squared entries of the upper bidiagonal matrix with the singular values
    of the lower bidiagonal one that has ``q`` and ``e``."""
    out_q, out_e, d = [], [], q[0]
    for i, own in enumerate(e):
        top = d + own
        out_q.append(top)
        out_e.append(own * (q[i + 1] / top) if top else 0.0)
        d = q[i + 1] * (d / top) if top else q[i + 1]
    return [*out_q, d], out_e


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds transform and the least ``d`` on its way, or None if the shift was too large."""
    d = least = q[0] - shift
    out_q, out_e = [], []
    for i, own in enumerate(e):
        if d < 0:
            return None
        top = d + own
        ratio = q[i + 1] / top if top else 0.0
        out_q.append(top)
        out_e.append(own * ratio)
        d = d * ratio - shift if top else q[i + 1] - shift
        least = min(least, d)
    return None if d < 0 else ([*out_q, d], out_e, least)


def _safe_shift(q: list[float], e: list[float]) -> float:
    """A lower bound of the least squared singular value: one over the squared norm of the inverse."""
    if min(q) <= 0:
        return 0.0
    row = total = 1 / q[-1]
    for i in reversed(range(len(e))):
        row = (1 + e[i] * row) / q[i]
        total += row
    return (1 - 1e-12 * len(q)) / total


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors (columns) for some falling squared singular ``values``.

    A twisted factorisation meets, from both ends, at the entry where the vector
    is large.  Vectors of values that lie close together are kept orthogonal.
    """
    n = len(diagonal)
    main = diagonal**2 + np.append(0, above**2)
    side = diagonal[:-1] * above
    tiny = EPS * EPS * (main.max(initial=0) or 1.0)
    vectors = np.zeros((n, len(values)))
    for j, value in enumerate(values):
        down, up = main - value, main - value
        for i in range(n - 1):
            down[i] = down[i] if abs(down[i]) > tiny else tiny
            down[i + 1] -= side[i] * (side[i] / down[i])
        for i in range(n - 1, 0, -1):
            up[i] = up[i] if abs(up[i]) > tiny else tiny
            up[i - 1] -= side[i - 1] * (side[i - 1] / up[i])
        twist = down + up - (main - value)
        near = [i for i in range(j) if values[i] - value <= 1e-3 * values[i] + n * EPS * values[0]]
        fellows = vectors[:, near]
        places = np.argsort(np.abs(twist), kind="stable")
        for start in places:
            x = np.zeros(n)
            x[start] = 1.0
            for _ in range(3):
                x = _solve_twisted(down, up, side, twist, places[0], x, tiny)
                x /= np.abs(x).max()
                for _ in range(2):
                    x -= fellows @ (fellows.T @ x)
                length = np.linalg.norm(x)
                if length < 1e-6:
                    break
                x /= length
            else:
                vectors[:, j] = x
                break
    return vectors


def _solve_twisted(down, up, side, twist, at: int, b: np.ndarray, tiny: float) -> np.ndarray:
    """Solve with the factorisation that is twisted ``at`` one row."""
    x, n = b.copy(), len(b)
    for i in range(1, at + 1):
        x[i] -= side[i - 1] / down[i - 1] * x[i - 1]
    for i in range(n - 2, at - 1, -1):
        x[i] -= side[i] / up[i + 1] * x[i + 1]
    middle = twist[at] if abs(twist[at]) > tiny else tiny
    x[:at] /= down[:at]
    x[at + 1 :] /= up[at + 1 :]
    x[at] /= middle
    for i in range(at - 1, -1, -1):
        x[i] -= side[i] / down[i] * x[i + 1]
    for i in range(at + 1, n):
        x[i] -= side[i - 1] / up[i] * x[i - 1]
    return x
