"""Largest eigenpairs of a symmetric matrix by contour integration (FEAST).

The inertia of a shifted matrix, the signs of its pivots, says how many
eigenvalues lie above the shift.  Bisection with these counts cuts the upper
end of the spectrum into intervals of a few eigenvalues each.  In each one a
quadrature over complex shifted solves projects random vectors onto the
eigenvectors inside, and Rayleigh-Ritz extracts them.  An interval is done
when it gives as many pairs as the inertia counts, with residuals at rounding
level, so no eigenvalue is missed, also among equal ones.
"""

from __future__ import annotations

import numpy as np

SOLVES = 8  # quadrature points of the upper half circle
PER_INTERVAL = 12
ROUNDS = 30
NODES, WEIGHTS = np.polynomial.legendre.leggauss(SOLVES)


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed `shift`: the positive pivots of matrix - shift (Bunch-Parlett pivoting)."""
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        off = np.abs(a - np.diag(np.diag(a)))
        i = int(np.abs(np.diag(a)).argmax())
        r, s = divmod(int(off.argmax()), len(a))
        if abs(a[i, i]) >= 0.64 * off[r, s]:
            if a[i, i] == 0:
                break  # nothing but zeros is left
            pivots = [i]
            positive += int(a[i, i] > 0)
        else:
            pivots = [r, s]
            positive += 1  # such a pair of pivots has one eigenvalue of each sign
        rest = np.setdiff1d(np.arange(len(a)), pivots)
        side = a[np.ix_(rest, pivots)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivots, pivots)], side.T)
    return positive


def _intervals(matrix: np.ndarray, wanted: int, top: float) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) from the top down that hold `wanted` eigenvalues or more."""
    least = top * 1e-9  # closer eigenvalues stay in one interval
    done: list[tuple[float, float, int]] = []
    open_parts = [(-least, top * (1 + 1e-6), 0, count_above(matrix, -least))]
    while open_parts and sum(n for *_, n in done) < wanted:
        low, high, above, upto = open_parts.pop()
        if upto == above:
            continue
        if upto - above <= PER_INTERVAL or high - low < least:
            done.append((low, high, upto - above))
            continue
        middle = (low + high) / 2
        inside = count_above(matrix, middle)
        open_parts += [(low, middle, inside, upto), (middle, high, above, inside)]
    return done


def _pairs_inside(matrix: np.ndarray, low: float, high: float, count: int, top: float) -> np.ndarray:
    """An orthonormal basis of the eigenvectors whose eigenvalues lie between `low` and `high`."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    width = min(size, count + max(8, count))
    vectors = np.random.default_rng(size).standard_normal((size, width))
    angle = np.pi / 2 * (1 + NODES)
    points = centre + radius * np.exp(1j * angle)
    inverses = [np.linalg.inv(z * np.eye(size) - matrix) for z in points]
    found = np.zeros(0)
    for _ in range(ROUNDS):
        projected = np.zeros((size, width))
        for weight, turn, inverse in zip(WEIGHTS, np.exp(1j * angle), inverses, strict=True):
            projected += weight / 2 * radius * (turn * (inverse @ vectors)).real
        basis = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        gap = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        found = (values > low) & (values <= high) & (gap < 1e-12 * size * top)
        if found.sum() == count:
            return vectors[:, found]
    raise ArithmeticError(f"found {int(np.sum(found))} of {count} eigenvalues between {low} and {high}")


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    `matrix` is symmetric without negative eigenvalues, as covariances are.
    Eigenvalues that rounding can't tell from zero are left out, so there may
    be fewer.  The same matrix always gives the same signs.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if top == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    scaled = matrix / top
    parts = [_pairs_inside(scaled, low, high, n, 1.0) for low, high, n in _intervals(scaled, min(wanted, len(matrix)), 1.0)]
    basis = np.linalg.qr(np.hstack(parts))[0]
    values, turned = np.linalg.eigh(basis.T @ scaled @ basis)
    order = np.argsort(-values)[:wanted]
    order = order[values[order] > 1e-13 * len(matrix)]
    vectors = basis @ turned[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[order] * top, vectors * signs
