"""Predict the probability that an invoice line is later credited."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallystar.functions.text import normalized
from tallystar.operators.broadcasts import fits_broadcast
from tallystar.operators.documents import LINE_KEY
from tallystar.operators.frames import (
    exprs,
    materialize,
    observe_metrics,
    prepare_skew_join,
)

# Categorical features, target-encoded by their historical return rates.
_PARTIES = {
    "product": normalized("item_code"),
    "customer": normalized("card_code"),
    "salesperson": "string(slp_code)",
}
_NUM_FOLDS = 5


def predict_return_probabilities(
    sales: DataFrame, credits: DataFrame, cutoff: date, prior_weight: int = 40
) -> DataFrame:
    """Return the `probability` and actual `returned` flag per invoice line on or after `cutoff`.

    Fits a logistic regression on product, customer and salesperson return rates before the cutoff,
    each smoothed towards the overall rate with a pseudo-count of `prior_weight` lines. Training
    rates are computed out of fold, with folds assigned by invoice, to prevent target leakage.
    """
    before_cutoff = f"doc_date < DATE '{cutoff}'"
    outcomes = credits.groupBy(
        *exprs("base_entry AS doc_entry", "base_line AS line_num")
    ).agg(expr(f"int(count_if({before_cutoff}) > 0) AS known_return"))
    lines, metrics = observe_metrics(
        sales.filter("doc_date IS NOT NULL")
        .join(prepare_skew_join(outcomes), LINE_KEY, "left")
        .selectExpr(
            *LINE_KEY,
            *(f"{code} AS {party}" for party, code in _PARTIES.items()),
            f"IF({before_cutoff}, pmod(hash(doc_entry), {_NUM_FOLDS}), {_NUM_FOLDS}) AS fold",
            "coalesce(known_return, 0) AS label",
            "known_return IS NOT NULL AS returned",
        ),
        lines=f"count_if(fold < {_NUM_FOLDS})",
        returns=f"count_if(fold < {_NUM_FOLDS} AND label = 1)",
    )
    lines = materialize(lines)
    train_df = lines.filter(f"fold < {_NUM_FOLDS}")
    holdout_df = lines.filter(f"fold = {_NUM_FOLDS}")
    base_rate = (metrics.get["returns"] + 1) / (metrics.get["lines"] + 2)
    if not 0 < metrics.get["returns"] < metrics.get["lines"]:
        return holdout_df.selectExpr(
            *LINE_KEY, "returned", f"{base_rate!r}D AS probability"
        )

    lookups = _build_lift_lookups(
        materialize(_compute_out_of_fold_lifts(train_df, base_rate, prior_weight))
    )
    log_odds = _fit_logistic_regression(_with_lifts(train_df, lookups))
    return _with_lifts(holdout_df, lookups).selectExpr(
        *LINE_KEY, "returned", f"1 / (1 + exp(-({log_odds}))) AS probability"
    )


def _compute_out_of_fold_lifts(
    train_df: DataFrame, base_rate: float, prior_weight: int
) -> DataFrame:
    """Compute log(smoothed return rate / base rate) per party and code, excluding each fold."""

    def out_of_fold_lift(fold: int) -> str:
        returns = (
            f"count_if(fold != {fold} AND label = 1) + {prior_weight * base_rate!r}D"
        )
        return f"ln(({returns}) / (count_if(fold != {fold}) + {prior_weight}) / {base_rate!r}D)"

    return (
        train_df.unpivot(["fold", "label"], list(_PARTIES), "party", "code")
        .groupBy("party", "code")
        .agg(
            expr(
                f"array({', '.join(map(out_of_fold_lift, range(_NUM_FOLDS + 1)))}) AS by_fold"
            )
        )
    )


def _build_lift_lookups(lifts: DataFrame) -> dict[str, DataFrame]:
    """Build a lift lookup table per party, with a broadcast hint if it fits in memory."""
    lookups = {}
    for party in _PARTIES:
        lookup = lifts.filter(f"party = '{party}'").selectExpr(
            f"code AS {party}", "by_fold"
        )
        can_broadcast = fits_broadcast(
            lookup, f"2 * octet_length({party}) + 8 * size(by_fold)"
        )
        lookups[party] = broadcast(lookup) if can_broadcast else lookup
    return lookups


def _with_lifts(lines: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    for party, lookup in lookups.items():
        lines = lines.join(lookup, party, "left").selectExpr(
            "* EXCEPT (by_fold)", f"coalesce(by_fold[fold], 0) AS {party}_lift"
        )
    return lines


def _fit_logistic_regression(train_df: DataFrame) -> str:
    """Return SQL for the fitted log-odds. Lines are binned first so they are scanned only once."""
    features = [f"{party}_lift" for party in _PARTIES]
    binned_df = materialize(
        train_df.groupBy(
            *exprs(*(f"rint(10 * {name}) / 10 AS {name}" for name in features))
        ).agg(*exprs("avg(label) AS label", "count(*) AS lines"))
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="lines", regParam=1e-4
    )
    model = regression.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(binned_df)
    )
    terms = [
        f"{weight:.6f}D * {name}" for weight, name in zip(model.coefficients, features)
    ]
    return " + ".join([f"{model.intercept:.6f}D", *terms])
