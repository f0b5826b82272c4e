"""Compressed sparse rows and their row-wise product."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Csr:
    """A sparse matrix of counts: row r has its columns in ``columns[edges[r]:edges[r + 1]]``."""

    edges: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    width: int

    @classmethod
    def incidence(cls, edges: np.ndarray, columns: np.ndarray, width: int) -> Csr:
        """A matrix that has 1 wherever a row touches a column."""
        return cls(edges, columns, np.ones(len(columns), np.int64), width)

    def row_numbers(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))

    def transpose(self) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        edges = np.append(0, np.cumsum(np.bincount(self.columns, minlength=self.width)))
        return Csr(edges, self.row_numbers()[order], self.counts[order], len(self.edges) - 1)

    def product_sizes(self, other: Csr) -> np.ndarray:
        """How many single products each row of ``self @ other`` adds up, without making them."""
        reached = np.append(0, np.cumsum(np.diff(other.edges)[self.columns]))
        return np.diff(reached[self.edges])

    def __matmul__(self, other: Csr) -> Csr:
        """Gustavson's product: each row is the sum of the rows of ``other`` that it points to."""
        sizes = np.diff(other.edges)[self.columns]
        stops = np.cumsum(sizes)
        source = np.repeat(other.edges[self.columns] - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)
        cells = np.repeat(self.row_numbers(), sizes) * other.width + other.columns[source]
        counts = np.repeat(self.counts, sizes) * other.counts[source]
        if (cells[1:] < cells[:-1]).any():
            order = np.argsort(cells, kind="stable")
            cells, counts = cells[order], counts[order]
        heads = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])) if len(cells) else np.zeros(0, np.int64)
        rows, columns = np.divmod(cells[heads], max(other.width, 1))
        edges = np.searchsorted(rows, np.arange(len(self.edges)))
        return Csr(edges, columns, np.add.reduceat(counts, heads) if len(heads) else counts, other.width)
