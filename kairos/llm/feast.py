"""The greatest eigenvalues of a symmetric matrix, found interval by interval with a contour integral.

An integral of (z - V)^-1 around an interval projects onto the eigenvectors whose
eigenvalues lie inside.  It is replaced by a sum over a few points of a circle, each
of which costs one complex solve.  Applied to random vectors again and again, with a Rayleigh-Ritz
step in between, it leaves just these eigenvectors.  The signs of the pivots of V - s count
the eigenvalues above s, which first sets the intervals and then proves that none was missed.
"""

from __future__ import annotations

import numpy as np

#: Points of the circle; by symmetry only the upper half is solved.
POINTS = 24
ROUNDS = 200


def count_above(v: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``: the positive pivots of v - shift (Sylvester's law of inertia)."""
    rest = v - shift * np.eye(len(v))
    floor, count = 1e-14 * (np.abs(v).max() + abs(shift)), 0
    while len(rest):
        at = int(np.argmax(np.abs(np.diag(rest))))
        pivot = rest[at, at]
        if abs(pivot) <= floor:
            if len(rest) == 1 or np.abs(rest).max() <= floor:
                return count  # what is left equals the shift
            # a zero diagonal with other entries: two rows at once, whose eigenvalues have opposite signs
            i, j = np.unravel_index(int(np.argmax(np.abs(rest))), rest.shape)
            pair, others = [i, j], np.delete(np.arange(len(rest)), [i, j])
            side = rest[np.ix_(others, pair)]
            rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pair, pair)], side.T)
            count += 1
            continue
        count += pivot > 0
        others = np.delete(np.arange(len(rest)), at)
        column = rest[others, at]
        rest = rest[np.ix_(others, others)] - np.outer(column, column / pivot)
    return count


def _clear(v: np.ndarray, shift: float) -> tuple[float, int]:
    """A number at or just below ``shift`` that is not right beside an eigenvalue, and how many eigenvalues are above it."""
    while True:
        above = count_above(v, shift * (1 - 1e-5))
        if above == count_above(v, shift * (1 + 1e-5)):
            return shift, above
        shift *= 1 - 1e-4


def _inside(v: np.ndarray, low: float, high: float, count: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs between ``low`` and ``high``."""
    size, scale = len(v), np.abs(v).sum(1).max()
    middle, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (2 * np.arange(POINTS // 2) + 1) / POINTS)
    inverses = [np.linalg.inv((middle + radius * turn) * np.eye(size) - v) for turn in turns]
    project = sum((turn * inverse).real for turn, inverse in zip(turns, inverses, strict=True)) * 2 * radius / POINTS
    block, best = rng.standard_normal((size, min(size, 2 * count + 8))), np.inf
    for _ in range(ROUNDS):
        basis = np.linalg.qr(project @ block)[0]
        values, turned = np.linalg.eigh(basis.T @ v @ basis)
        block = basis @ turned
        found = (values > low) & (values < high)
        if found.sum() != count:
            continue
        worst = np.linalg.norm(v @ block[:, found] - block[:, found] * values[found], axis=0).max()
        if worst <= 1e-15 * scale or (worst <= 1e-12 * scale and worst > best / 2):  # no longer falls: rounding is reached
            return values[found], block[:, found]
        best = min(best, worst)
    raise ArithmeticError(f"found {int(found.sum())} of {count} eigenvalues between {low} and {high}")


def greatest_eigenpairs(v: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding (below 1e-12 of the trace) are left out.
    """
    least = 1e-12 * np.trace(v)
    count = min(count, count_above(v, least)) if least > 0 else 0
    if count == 0:
        return np.zeros(0), np.zeros((len(v), 0))
    low, high = least, 1.01 * np.abs(v).sum(1).max()
    while high > low * (1 + 1e-6):  # close in on the last one that is wanted
        middle = (low * high) ** 0.5
        above = count_above(v, middle)
        low, high = (middle, high) if above >= count else (low, middle)
        if above == count:
            break
    low, wanted = _clear(v, low)
    rng, pairs, done = np.random.default_rng(11), [], 0
    high = 1.01 * np.abs(v).sum(1).max()
    while done < wanted:
        # an interval that is not much wider than its distance from zero parks its circle close to its own eigenvalues
        border, above = _clear(v, high / 3) if high / 3 > low * 1.001 else (low, wanted)
        if above > done:
            pairs.append(_inside(v, border, high, above - done, rng))
        high, done = border, above
    basis = np.linalg.qr(np.hstack([vectors for _, vectors in pairs]))[0]
    values, turned = np.linalg.eigh(basis.T @ v @ basis)
    return values[::-1][:count], (basis @ turned)[:, ::-1][:, :count]
