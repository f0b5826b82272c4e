"""Small single-machine reference implementations used only to check the Spark jobs."""

from __future__ import annotations

import numpy as np


def dbscan_labels(ids: np.ndarray, x: np.ndarray, eps: float, min_samples: int) -> dict[int, int]:
    """Brute-force DBSCAN on standardised ``x`` (population sd; constant columns give 0).

    Clusters are numbered from 0 by their smallest core id; border points take the lowest
    cluster among their core neighbours; noise is -1.
    """
    mean = x.mean(axis=0)
    sd = x.std(axis=0)
    z = np.where(sd == 0, 0.0, (x - mean) / np.where(sd == 0, 1.0, sd))
    d2 = ((z[:, None, :] - z[None, :, :]) ** 2).sum(axis=2)
    nb = d2 <= eps * eps
    core = nb.sum(axis=1) >= min_samples
    comp = -np.ones(len(ids), dtype=int)
    for i in np.argsort(ids):
        if not core[i] or comp[i] >= 0:
            continue
        stack = [i]
        comp[i] = i
        while stack:
            j = stack.pop()
            for k in np.nonzero(nb[j] & core)[0]:
                if comp[k] < 0:
                    comp[k] = i
                    stack.append(k)
    roots = sorted({comp[i] for i in range(len(ids)) if core[i]}, key=lambda r: ids[r])
    number = {r: n for n, r in enumerate(roots)}
    labels = {}
    for i in range(len(ids)):
        if core[i]:
            labels[int(ids[i])] = number[comp[i]]
        else:
            near = [number[comp[k]] for k in np.nonzero(nb[i] & core)[0]]
            labels[int(ids[i])] = min(near) if near else -1
    return labels


def dense_matrix(cells, rows=None, n_items: int = 1000):
    """Dense 0/1 matrix of ``(user_id, business_id, rating)`` cells; rows in ``rows`` order."""
    users = sorted({u for u, _, _ in cells}) if rows is None else list(rows)
    pos = {u: n for n, u in enumerate(users)}
    mat = np.zeros((len(users), n_items))
    for u, b, r in cells:
        if r != 0 and u in pos:
            mat[pos[u], b] = r
    return users, mat


def cosine_rows(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine between every row of ``a`` and every row of ``b``; 0 for zero rows."""
    na = np.linalg.norm(a, axis=1)
    nb = np.linalg.norm(b, axis=1)
    dots = a @ b.T
    denom = np.outer(na, nb)
    return np.divide(dots, denom, out=np.zeros_like(dots), where=denom > 0)
