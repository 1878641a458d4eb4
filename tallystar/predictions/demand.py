"""Demand forecasting and price elasticity per product."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.functions.dates import months_between
from tallystar.functions.money import total
from tallystar.functions.text import normalized
from tallystar.operators.frames import exprs, materialize


def forecast_demand(sales: DataFrame, first_month: date, horizon: int = 3) -> DataFrame:
    """Return `forecast` and `actual` units per known product for `horizon` months (1 to 11).

    The forecast is a weighted sum of the product's mean demand over the last year and its demand
    around the same month a year earlier. The two weights are shared by all products and fitted by
    backtesting from two earlier forecast origins.
    """
    if not 1 <= horizon <= 11:
        raise ValueError("A forecast covers 1 to 11 months")
    start = f"DATE '{first_month.replace(day=1)}'"
    histories = materialize(
        sales.filter("quantity > 0 AND doc_date IS NOT NULL")
        .groupBy(
            *exprs(
                f"{normalized('item_code')} AS product",
                f"{months_between('doc_date', start)} AS t",
            )
        )
        .agg(expr(f"{total('quantity')} AS units"))
        .groupBy("product")
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(t, units))) AS units",
                "min(t) AS launch",
            )
        )
        .filter("product IS NOT NULL")
    )
    level_coef, season_coef = _fit_blend(
        _build_features(histories, [-horizon, -2 * horizon], horizon)
    )
    return _build_features(histories, [0], horizon).selectExpr(
        "product",
        f"add_months({start}, t) AS month",
        "actual",
        f"greatest({level_coef:.6f}D * level + {season_coef:.6f}D * season, 0) AS forecast",
    )


def _build_features(
    histories: DataFrame, origins: Sequence[int], horizon: int
) -> DataFrame:
    """Build features as of each origin, with actual demand, per product and target month `t`."""

    def mean_units(first: str, last: str) -> str:
        units = f"aggregate(sequence({first}, {last}), 0D, (s, m) -> s + coalesce(units[m], 0))"
        return f"{units} / (({last}) - ({first}) + 1)"

    return (
        histories.selectExpr(
            "*", f"explode(array({', '.join(map(str, origins))})) AS origin"
        )
        .filter("launch < origin")
        .selectExpr(
            "*", f"{mean_units('greatest(launch, origin - 12)', 'origin - 1')} AS level"
        )
        .selectExpr("*", f"explode(sequence(origin, origin + {horizon - 1})) AS t")
        .selectExpr(
            "product",
            "t",
            "level",
            f"IF(launch <= t - 13, {mean_units('t - 13', 't - 11')}, level) AS season",
            "coalesce(units[t], 0) AS actual",
        )
    )


def _fit_blend(backtests: DataFrame) -> np.ndarray:
    """Fit least squares with Poisson-like weighting, lightly regularised towards an even blend."""
    cross_products = [
        f"{a} * double({b})"
        for a in ("level", "season")
        for b in ("level", "season", "actual")
    ]
    sums = backtests.selectExpr(
        *(f"coalesce(sum({p} / (1 + level + season)), 0)" for p in cross_products)
    )
    moments = np.reshape(sums.first(), (2, 3))
    return np.linalg.solve(moments[:, :2] + np.eye(2), moments[:, 2] + 0.5)


def price_elasticity(
    priced_lines: DataFrame, min_lines: int = 20, min_price_ratio: float = 1.015
) -> DataFrame:
    """Regress log quantity on log price by least squares, per product and currency.

    Groups with too few lines, a constant quantity or a near-constant price are uninformative and
    are excluded.
    """
    regression_args = "ln(double(quantity)), ln(unit_price)"
    return (
        priced_lines.groupBy("product", "currency")
        .agg(
            *exprs(
                "count(*) AS lines",
                f"regr_slope({regression_args}) AS elasticity",
                f"regr_intercept({regression_args}) AS intercept",
                "max(quantity) > min(quantity)"
                f" AND max(unit_price) > {min_price_ratio}D * min(unit_price) AS varies",
            )
        )
        .filter(f"varies AND lines >= {min_lines}")
        .drop("varies")
    )
