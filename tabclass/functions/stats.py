"""Statistical helpers: guarded Pearson correlation and Student's t p-values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def pearson(y: Column, x: Column) -> Column:
    """Pearson r over rows where both are non-null; null for a constant side or no rows.

    Built from Spark's numerically stable co-moment aggregates; a zero variance gives
    null instead of a division error.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 1e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_test_p(r: float | None, n: int | None) -> float | None:
    """Two-sided p-value of a correlation r over n rows (Student's t, n - 2 df)."""
    if r is None or n is None or (isinstance(r, float) and math.isnan(r)) or n < 3:
        return None
    if abs(r) >= 1.0:
        return 0.0
    df = n - 2.0
    return betainc(df / 2.0, 0.5, df / (df + (df * r * r / (1.0 - r * r))))


@pandas_udf(DoubleType())
def correlation_p_value(r: pd.Series, n: pd.Series) -> pd.Series:
    """Vectorised :func:`t_test_p` over aggregated (r, n) rows, one per feature or group."""
    out = [t_test_p(None if pd.isna(a) else float(a), None if pd.isna(b) else int(b))
           for a, b in zip(r, n)]
    return pd.Series(np.array([np.nan if v is None else v for v in out], dtype="float64"))


def significance(p: Column) -> Column:
    """Stars for a p-value: *** below 0.001, ** below 0.01, * below 0.05, else ns."""
    return (F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*")
            .otherwise("ns"))


def fair_split_p(a: int, b: int) -> float:
    """Probability that a + b tosses of a fair coin split at least as unevenly as a to b."""
    n, k = a + b, min(a, b)
    if a == b:
        return 1.0
    log_likeliest = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) - n * math.log(2)
    # Each rarer split by its share of the next likelier one; beyond these, nothing is left to add in a double.
    fewer = np.arange(k, max(0, k - 10 * math.isqrt(n) - 10), -1)
    return min(1.0, 2 * math.exp(log_likeliest) * (1 + np.cumprod(fewer / (n - fewer + 1)).sum()))
