"""Ordinary least squares from exact sums of products.

One aggregation reduces any number of rows to a small matrix of decimals, which is then solved with
rational arithmetic. The fit does not depend on partitioning, and rank deficiency is detected
exactly rather than with a tolerance.
"""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import combinations_with_replacement
from math import isqrt, sqrt
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pandas_udf


class LeastSquaresFit(NamedTuple):
    """A fitted linear model.

    ``weights`` holds the intercept, then one weight per feature. Redundant features get weight 0.
    """

    weights: list[float]
    rmse: float
    is_unique: bool

    def predict(self, feature_cols: Sequence[str]) -> Column:
        terms = (
            weight * col(name) for weight, name in zip(self.weights[1:], feature_cols)
        )
        return sum(terms, lit(self.weights[0]))


def fit(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LeastSquaresFit | None:
    """Fit one model to all rows, or return None if empty. Inputs are rounded to two decimals."""
    moments = df.agg(_aggregate_moments(feature_cols, target_col)).first()[0]
    return _solve_normal_equations(moments) if moments[0] else None


def fit_groups(
    df: DataFrame, group_col: str, feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Fit one model per group, returning its ``observations`` count and a ``fit`` struct.

    The struct has the fields of :class:`LeastSquaresFit`.
    """

    @pandas_udf("weights array<double>, rmse double, is_unique boolean")
    def solve(moments: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_solve_normal_equations(sums) for sums in moments],
            columns=LeastSquaresFit._fields,
        )

    return df.groupBy(group_col).agg(
        count("*").alias("observations"),
        solve(_aggregate_moments(feature_cols, target_col)).alias("fit"),
    )


def _aggregate_moments(feature_cols: Sequence[str], target_col: str) -> Column:
    values = [lit(1), *map(col, feature_cols), col(target_col)]
    decimals = [value.cast("decimal(18,2)") for value in values]
    return array(*[F.sum(x * y) for x, y in combinations_with_replacement(decimals, 2)])


def _solve_normal_equations(moments: Sequence[Decimal]) -> LeastSquaresFit:
    """Solve the normal equations by Gauss-Jordan elimination.

    The target's diagonal entry ends up as the residual sum of squares.
    """
    size = isqrt(2 * len(moments))
    matrix = [[Fraction(0)] * size for _ in range(size)]
    for (i, j), total in zip(combinations_with_replacement(range(size), 2), moments):
        matrix[i][j] = matrix[j][i] = Fraction(total)
    num_observations = matrix[0][0]

    for i in range(size - 1):
        if matrix[i][i]:
            pivot_row = [value / matrix[i][i] for value in matrix[i]]
            matrix = [
                [value - row[i] * p for value, p in zip(row, pivot_row)]
                for row in matrix
            ]
            matrix[i] = pivot_row
    return LeastSquaresFit(
        weights=[float(row[-1]) for row in matrix[:-1]],
        rmse=sqrt(matrix[-1][-1] / num_observations),
        is_unique=all(matrix[i][i] for i in range(size - 1)),
    )
