"""Helpers for tables of vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors with only finite numbers, not all zero."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def stacked(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors]) if len(vectors) else np.zeros((0, 0))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows at length one; scaled first, so that no square overflows or vanishes."""
    rows = rows / np.maximum(np.abs(rows).max(axis=-1, keepdims=True), np.finfo(float).tiny)
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), np.finfo(float).tiny)


def k_means(rows: np.ndarray, cells: int, spherical: bool, passes: int = 12, seed: int = 11) -> np.ndarray:
    """Centres of up to ``cells`` cells; ``spherical`` compares by angle and keeps centres at length one."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(rows, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:cells]]
    for _ in range(passes):
        own = nearest(rows, centres, spherical)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        counts = np.bincount(own, minlength=len(centres))
        moved = sums / np.maximum(1, counts)[:, None]
        if spherical:
            length = np.linalg.norm(moved, axis=1, keepdims=True)
            moved = moved / np.maximum(length, 1e-12)
            counts = counts * (length[:, 0] > 1e-12)
        centres = np.where(counts[:, None] > 0, moved, centres)
    return centres


def nearest(rows: np.ndarray, centres: np.ndarray, spherical: bool) -> np.ndarray:
    near = rows @ centres.T
    return (near if spherical else near - np.square(centres).sum(axis=1) / 2).argmax(axis=1)
