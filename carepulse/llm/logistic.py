"""Logistic regression, for training sets that fit on one machine and for pairs in a table of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float, rounds: int = 15) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression without intercept, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ w)
        slope = x.T @ (p - y) + ridge * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w = w - step
        if np.abs(step).max(initial=0.0) < 1e-5:
            break
    return w


def fit_preferences(pairs: DataFrame, scale: np.ndarray, ridge: float, rounds: int = 15) -> np.ndarray:
    """Weights under which the first of each pair wins, from feature differences (x) that are divided by ``scale``.

    Newton's method, where every task sums up its own pairs and returns one row.
    """
    size = len(scale)
    w = np.zeros(size)
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], w: np.ndarray = w) -> Iterator[pa.RecordBatch]:
            slope, curve = np.zeros(size), np.zeros((size, size))
            for batch in batches:
                x = batch.column("x").flatten().to_numpy().reshape(-1, size) / scale
                p = sigmoid(x @ w)
                slope += x.T @ (p - 1)
                curve += (x * (p * (1 - p) + 1e-6)[:, None]).T @ x
            yield pa.record_batch({"sums": pa.array([np.append(slope, curve)])})

        total = np.sum([row["sums"] for row in pairs.mapInArrow(sums, "sums array<double>").collect()], axis=0)
        step = np.linalg.solve(total[size:].reshape(size, size) + ridge * np.eye(size), total[:size] + ridge * w)
        w = w - step
        if np.abs(step).max(initial=0.0) < 1e-5:
            break
    return w
