"""Scalar formulas of the market model as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(x: Column, lo: Column | float, hi: Column | float) -> Column:
    """``least(greatest(x, lo), hi)``."""
    return F.least(F.greatest(x, F.lit(lo) if not isinstance(lo, Column) else lo),
                   F.lit(hi) if not isinstance(hi, Column) else hi)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den where 0/0 is 0 and a nonzero value over 0 is null (never an error)."""
    return F.when((num == 0) & (den == 0), F.lit(0.0)).otherwise(F.try_divide(num, den))


def positive_price(price: Column) -> Column:
    """Price used to calibrate demand curves: a price at or below 0 becomes 1."""
    return F.when(price <= 0, F.lit(1.0)).otherwise(price)


def demand_intercept(price: Column, elasticity: float) -> Column:
    """Intercept a of the line P = a + bQ through (load, p) with elasticity ε."""
    return positive_price(price) * F.lit(1.0 - 1.0 / elasticity)


def demand_slope(price: Column, load: Column, elasticity: float) -> Column:
    """Slope b = p / (ε × load); null at zero load."""
    return F.try_divide(positive_price(price), F.lit(elasticity) * load)


def annuity(rate: float, lifetime_years: Column) -> Column:
    """Capital recovery factor r / (1 - (1 + r)^-n); 1/n at r = 0."""
    n = lifetime_years.cast("double")
    if rate == 0:
        return F.try_divide(F.lit(1.0), n)
    return F.try_divide(F.lit(rate), F.lit(1.0) - F.pow(F.lit(1.0 + rate), -n))
