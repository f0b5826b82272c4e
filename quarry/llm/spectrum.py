"""Leading eigenpairs of a symmetric matrix by slicing its spectrum."""

from __future__ import annotations

import numpy as np

PIVOT = 0.64  # balances the growth of single and paired pivots


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` lie below ``shift``.

    By Sylvester's law of inertia these are as many as the negative pivots of the
    factorisation LDLᵀ of ``matrix - shift * I``. Pivots are single entries or pairs of rows,
    whichever keeps the remaining entries small; a pair always has one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(rest):
        pair = False
        if len(rest) > 1:
            column = np.abs(rest[1:, 0])
            other = int(column.argmax()) + 1
            largest = column[other - 1]
            if abs(rest[0, 0]) < PIVOT * largest:
                row = np.abs(rest[other])
                row[other] = 0
                if abs(rest[0, 0]) * row.max() < PIVOT * largest**2:
                    pair = abs(rest[other, other]) < PIVOT * row.max()
                    target = 1 if pair else 0
                    rest[[target, other]] = rest[[other, target]]
                    rest[:, [target, other]] = rest[:, [other, target]]
        size = 2 if pair else 1
        pivot, side, rest = rest[:size, :size], rest[size:, :size], rest[size:, size:]
        if pair:
            below += 1
            rest -= side @ np.linalg.solve(pivot, side.T)
        elif pivot[0, 0] != 0:
            below += int(pivot[0, 0] < 0)
            rest -= side * (side.T / pivot[0, 0])
    return below


def _solve(matrix: np.ndarray, shift: float, vector: np.ndarray, scale: float) -> np.ndarray:
    """One step of inverse iteration; a shift that hits an eigenvalue exactly is moved a little."""
    try:
        found = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        found = np.linalg.solve(matrix - (shift + np.finfo(float).eps * scale) * np.eye(len(matrix)), vector)
    return found / np.linalg.norm(found)


def leading_eigenpairs(matrix: np.ndarray, most: int, least_share: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    For each place k an interval is halved until counts on both sides show that it holds the
    k-th largest eigenvalue alone. Rayleigh quotient iteration then converges on its vector,
    and is believed only if it ends inside the interval; otherwise the interval is halved
    further. Equal eigenvalues can't be told apart by counts: they get vectors at right
    angles to each other. Eigenvalues of no more than ``least_share`` of the trace are left
    out, for their directions are rounding noise.
    """
    size, scale = len(matrix), float(np.trace(matrix))
    if not size or not scale > 0:
        return np.zeros(0), np.zeros((size, 0))
    counts = {-scale * 1e-6: size, scale * (1 + 1e-6): 0}  # eigenvalues above each shift tried so far

    def halve(low: float, high: float) -> float:
        middle = (low + high) / 2
        counts[middle] = size - count_below(matrix, middle)
        return middle

    values, vectors = [], np.zeros((size, 0))
    random = np.random.default_rng(0)
    for place in range(1, min(most, size) + 1):
        while True:
            low = max(s for s, above in counts.items() if above >= place)
            high = min(s for s, above in counts.items() if above < place and s > low)
            narrow = high - low <= 8 * np.finfo(float).eps * scale
            if not narrow and not counts[low] == place == counts[high] + 1:
                halve(low, high)
                continue
            vector, quotient = random.standard_normal(size), (low + high) / 2
            for step in range(30):
                vector = vector - vectors @ (vectors.T @ vector)
                vector = _solve(matrix, quotient, vector, scale)
                vector = vector - vectors @ (vectors.T @ vector)
                vector /= np.linalg.norm(vector)
                image = matrix @ vector
                if step >= 2 and not narrow:  # the first steps turn the vector towards the interval
                    quotient = float(vector @ image)
                if np.linalg.norm(image - (vector @ image) * vector) <= 4 * np.finfo(float).eps * scale:
                    break
            value = float(vector @ image)
            if narrow or low < value < high:
                break
            halve(low, high)
        if value <= least_share * scale:
            break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors
