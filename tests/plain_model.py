"""The survival model written again with pandas and NumPy, to compare results with."""

from __future__ import annotations

import numpy as np
import pandas as pd

MEAN_FILLED = ("age", "fare", "fare_per_person")
CATEGORIES = ("sex", "embarked", "pclass", "title", "deck")
TERMS = ("age", "fare", "sibsp", "parch", "sex", "embarked", "pclass")


def newton(x, y, reg, iters=50):
    """Minimises mean log-loss + reg/2 * sum (s_j b_j)^2 with a free intercept."""
    n, d = x.shape
    s = x.std(axis=0, ddof=1)
    xa = np.hstack([np.ones((n, 1)), x])
    pen = np.concatenate([[0.0], reg * s**2])
    b = np.zeros(d + 1)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ b))
        grad = xa.T @ (p - y) / n + pen * b
        hess = (xa.T * (p * (1 - p))) @ xa / n + np.diag(pen)
        b -= np.linalg.solve(hess, grad)
    return b


def _texts(col):
    return [None if pd.isna(v) else str(int(v)) if isinstance(v, (int, float, np.number)) else v for v in col]


class PlainModel:
    """Fits means and codes on ``train``, and coefficients on its rows with a label."""

    def __init__(self, train: pd.DataFrame, terms=TERMS, reg=0.1):
        self.terms = terms
        usable = train[train.sibsp.notna() & train.parch.notna()]
        self.means = {t: usable[t].astype(float).mean() for t in terms if t in MEAN_FILLED}
        self.codes = {}
        for t in terms:
            if t in CATEGORIES:
                counts = pd.Series([v for v in _texts(usable[t]) if v is not None]).value_counts()
                self.codes[t] = {v: i for i, v in enumerate(sorted(counts.index, key=lambda v: (-counts[v], v.encode())))}
        labelled = usable[usable.survived.notna()]
        self.coefficients = newton(self.features(labelled), labelled.survived.to_numpy(dtype=float), reg)

    def features(self, df: pd.DataFrame) -> np.ndarray:
        columns = []
        for t in self.terms:
            if t in self.codes:
                columns.append([float(self.codes[t].get(v, len(self.codes[t]))) for v in _texts(df[t])])
            elif t in self.means:
                columns.append(df[t].astype(float).fillna(self.means[t]))
            else:
                columns.append(df[t].astype(float))
        return np.column_stack(columns)

    def log_odds(self, df: pd.DataFrame) -> np.ndarray:
        return self.coefficients[0] + self.features(df) @ self.coefficients[1:]

    def probabilities(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(df)))


def auc(labels, scores):
    """Share of (positive, negative) pairs in the right order, ties counting one half; None with one class."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    pos, neg = scores[labels == 1], np.sort(scores[labels == 0])
    if not len(pos) or not len(neg):
        return None
    wins = np.searchsorted(neg, pos, "left") + 0.5 * (np.searchsorted(neg, pos, "right") - np.searchsorted(neg, pos, "left"))
    return wins.sum() / (len(pos) * len(neg))


def usable(df: pd.DataFrame, labelled: bool = False) -> pd.DataFrame:
    ok = df.sibsp.notna() & df.parch.notna()
    return df[ok & df.survived.isin([0, 1])] if labelled else df[ok]
