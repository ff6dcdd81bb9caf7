"""A text-quality classifier: regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed statistics.  Both classes get a mean and a
covariance shrunk towards a round one, from sums that Spark gathers over every labelled row.
The score is the difference of the two log densities, whose Mahalanobis distances use Cholesky
factors that are computed once, turned into a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of byte: 0 letter or beyond ASCII, 1 capital, 2 digit, 3 common mark, 4 other sign, 5 blank.
_KINDS = np.array([
    0 if b >= 128 or chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit()
    else 3 if chr(b) in ".,;:?'\"()-" else 5 if chr(b).isspace() else 4 for b in range(256)])
WIDTH = 14


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of one text; all zero where it has no words."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), data.split(b"\n")
    if not words:
        return np.zeros(WIDTH)
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=6)
    lengths = np.fromiter(map(len, words), float, len(words))
    n = len(words)
    shares = [
        kinds[1] / max(kinds[0] + kinds[1], 1),         # capitals among letters
        kinds[2] / len(data),                            # digits
        kinds[3] / n,                                    # common marks a word
        kinds[4] / n,                                    # other signs a word
        len(set(words)) / n ** 0.9,                      # distinct words, less dependent on length
        len(set(lines)) / len(lines),                    # distinct lines
        sum(a == b for a, b in zip(words, words[1:])) / n,  # words said twice in a row
        data.count(b". ") / n,                           # ends of sentences
        data.count(b"|") / n,                            # cells of tables
    ]
    logs = [np.log1p(n), np.log1p(n / len(lines)), np.log1p(lengths.max())]
    return np.array([*np.sqrt(shares), *logs, lengths.mean(), lengths.std()])


def with_statistics(text: Column) -> Column:
    """The statistics of a text column as an array of doubles."""
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)
    return of(text)


@dataclass(frozen=True)
class Discriminant:
    """A fitted classifier: one mean, inverse Cholesky factor and constant per class."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray
    reach: float = 8.0

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        z = np.clip((rows - self.centre) / self.scale, -self.reach, self.reach)
        dense = [c - 0.5 * (((z - m) @ f.T) ** 2).sum(axis=1)
                 for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(dense[0] - dense[1], -500, 500)))

    def score(self, text: Column) -> Column:
        """Scores of a text column."""
        return _applied(lambda texts: self.scores(np.array([statistics(t) for t in texts])), text)

    def score_statistics(self, stats: Column) -> Column:
        """Scores of a column made by ``with_statistics``."""
        return _applied(lambda rows: self.scores(np.stack(rows)), stats)


@dataclass(frozen=True)
class Constant:
    """What ``fit`` returns without labels of both classes: the one class seen, or else 1."""

    value: float = 1.0

    def score(self, text: Column) -> Column:
        return F.lit(self.value)

    score_statistics = score


def _applied(scores: Callable[[pd.Series], np.ndarray], column: Column) -> Column:
    @F.pandas_udf("double")
    def of(values: pd.Series) -> pd.Series:
        return pd.Series(scores(values) if len(values) else [], dtype=float)
    return of(column)


def fit(labelled: DataFrame, stats: str = "stats", label: str = "label",
        shrinkage: float = 0.2) -> Discriminant | Constant:
    """Fit on all rows whose label is 0 or 1.

    Spark sums the statistics and their products per class, so the result is two rows however
    many labels there are.  ``shrinkage`` is the weight of a round covariance of the same total
    variance in either class.
    """
    pairs = [(i, j) for i in range(WIDTH) for j in range(i + 1)]
    x = [F.col(stats)[i] for i in range(WIDTH)]
    sums = {row[0]: row[1:] for row in labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(
        F.count("*"), F.array(*map(F.sum, x)),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs))).collect()}
    if len(sums) < 2:
        return Constant(float(next(iter(sums), 1)))
    n = np.array([sums[k][0] for k in (0, 1)], float)
    totals = np.array([sums[k][1] for k in (0, 1)])
    squares = np.zeros((2, WIDTH, WIDTH))
    for k in (0, 1):
        for (i, j), value in zip(pairs, sums[k][2]):
            squares[k, i, j] = squares[k, j, i] = value
    centre = totals.sum(axis=0) / n.sum()
    spread = squares.sum(axis=0).diagonal() / n.sum() - centre ** 2
    scale = np.sqrt(np.maximum(spread, 1e-12))
    means = (totals / n[:, None] - centre) / scale
    factors, constants = [], []
    for k in (0, 1):
        mean = totals[k] / n[k]
        covariance = (squares[k] / n[k] - np.outer(mean, mean)) / np.outer(scale, scale)
        level = max(np.trace(covariance) / WIDTH, 1e-3)
        lower = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * level * np.eye(WIDTH))
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(n[k] / n.sum()) - np.log(lower.diagonal()).sum())
    return Discriminant(centre, scale, means, np.array(factors), np.array(constants))
