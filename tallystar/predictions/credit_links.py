"""Predict which invoice line a credit line refers to, using existing links as training data.

The model is probabilistic record linkage (Fellegi and Sunter, 1969). Candidates are the invoice
lines in the credit's pool, blocked on customer, product and currency. A candidate's score adds a
learned weight for each matching field and subtracts a penalty for the gap in days.

All candidates are scored. For small pools, lines are shuffled once and compared pairwise with each
credit. That would be quadratic for large pools, so their lines are pre-aggregated by field set,
field values and day, and each credit joins to at most 16 matching histories. Both strategies give
the same result.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallystar.functions.money import currency_code, unit_price
from tallystar.functions.text import normalized
from tallystar.operators.documents import LINE_KEY
from tallystar.operators.frames import exprs, materialize, prepare_skew_join, union_all
from tallystar.operators.prefilter import bloom_prefilter
from tallystar.schemas import CREDIT_LINKS_SCHEMA

_POOL_KEY = ["customer", "product", "currency"]

# Maximum number of lines in a pool that is compared pairwise.
LISTED_LINES = 4096

# Comparison fields. Prices match if they fall in the same 0.2% bucket.
_FIELDS = {
    "price": f"bigint(round(500 * ln(abs({unit_price('line_total', 'quantity')}))))",
    "units": "double(abs(quantity))",
    "salesperson": "slp_code",
    "warehouse": normalized("whs_code"),
}
_IN_SET = {field: f"bit_get(field_set, {bit}) = 1" for bit, field in enumerate(_FIELDS)}

_NULL_DAY_SENTINEL = 10**9
_FIELD_MATCHES = {
    field: f"coalesce(line.{field} = credit.{field}, false)" for field in _FIELDS
}
_IS_LATER = "line.day > credit.day"
_GAP_DAYS = "least(abs(credit.day - line.day), 365)"


@dataclass(frozen=True)
class LinkModel:
    """Log-odds for each field match and for an invoice after its credit, and the mean day gap."""

    weights: Mapping[str, float]
    later: float
    mean_gap: float


def predict_links(sales: DataFrame, credits: DataFrame, cutoff: date) -> DataFrame:
    """Train on links before `cutoff` and predict the best candidate for credit lines from then on.

    `has_label` is true if the stored link points to a candidate. That link is not used in scoring.
    """
    lines, dated_credits, links = describe(
        sales, credits.filter("doc_date IS NOT NULL")
    )
    is_holdout = f"doc_date >= DATE '{cutoff}'"
    model = fit_link_model(lines, links.filter(f"NOT {is_holdout}"))
    labels = links.selectExpr(
        "credit.doc_entry", "credit.line_num", "true AS is_labelled"
    )
    return (
        credits.filter(is_holdout)
        .join(labels, LINE_KEY, "left")
        .join(
            select_best_links(lines, dated_credits.filter(is_holdout), model),
            LINE_KEY,
            "left",
        )
        .selectExpr(
            *LINE_KEY,
            "is_labelled IS NOT NULL AS has_label",
            "predicted_entry",
            "predicted_line",
            "confidence",
        )
    )


def describe(
    sales: DataFrame, credits: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return features for candidate invoice lines, credit lines and validly linked pairs."""
    credits = materialize(
        _extract_link_features(credits, "credit", "doc_date", *CREDIT_LINKS_SCHEMA)
    )
    lines = materialize(
        bloom_prefilter(_extract_link_features(sales, "line"), credits, _POOL_KEY)
    )
    targets = lines.selectExpr(
        "*", "line.doc_entry AS base_entry", "line.line_num AS base_line"
    )
    targets = bloom_prefilter(targets, credits, list(CREDIT_LINKS_SCHEMA))
    return (
        lines,
        credits,
        materialize(credits.join(targets, [*_POOL_KEY, *CREDIT_LINKS_SCHEMA])),
    )


def fit_link_model(lines: DataFrame, links: DataFrame) -> LinkModel:
    """Fit the model from smoothed counts of true links and of those credits' other candidates."""

    def count_links(condition: str) -> str:
        return f"count_if(is_link AND {condition})"

    def count_non_links(field_set: int, link_condition: str) -> str:
        candidate_count = (
            f"coalesce(sum(candidates) FILTER (WHERE field_set = {field_set}), 0)"
        )
        return f"({candidate_count} - {count_links(link_condition)})"

    def log_odds(count: str, total: str) -> str:
        return f"ln(({count} + 1) / ({total} - {count} + 1))"

    *weights, later_weight, mean_gap = (
        union_all(
            [links.selectExpr("*", "true AS is_link"), _count_candidates(lines, links)]
        )
        .selectExpr(
            *(
                f"greatest({log_odds(count_links(matches), count_links('true'))}"
                f" - {log_odds(count_non_links(1 << bit, matches), count_non_links(0, 'true'))}, 0)"
                for bit, matches in enumerate(_FIELD_MATCHES.values())
            ),
            log_odds(count_links(_IS_LATER), count_links("true")),
            f"coalesce(avg({_GAP_DAYS}) FILTER (WHERE is_link), 0) + 1",
        )
        .first()
    )
    return LinkModel(dict(zip(_FIELD_MATCHES, weights)), later_weight, mean_gap)


def select_best_links(
    lines: DataFrame, credits: DataFrame, model: LinkModel
) -> DataFrame:
    """Return each credit's top-scoring line, with its share of the total odds as `confidence`.

    In a large pool, a line appears once per subset of its matching fields. Weights are
    non-negative, so the full set gives its highest score. Since e^w = 1 + (e^w - 1), summing the
    products of e^w - 1 over all those subsets gives its exact odds.
    """
    weights = [(field, f"{weight!r}D") for field, weight in model.weights.items()]
    factor = " * ".join(
        f"IF({_IN_SET[field]}, expm1({weight}), 1)" for field, weight in weights
    )
    time_score = (
        f"(IF({_IS_LATER}, {model.later!r}D, 0) - {_GAP_DAYS} / {model.mean_gap!r}D)"
    )

    def score(matches: Mapping[str, str]) -> str:
        terms = (f"IF({matches[field]}, {weight}, 0)" for field, weight in weights)
        return f"({' + '.join(terms)} + {time_score})"

    def sort_key(matches: Mapping[str, str]) -> str:
        return f"struct(-{score(matches)} AS cost, line.doc_entry, line.line_num)"

    small_pools, histories = _candidates(lines, credits, most_fields=len(_FIELDS))
    scored = [
        small_pools.selectExpr(
            "credit",
            f"array_min(transform(lines, line -> {sort_key(_FIELD_MATCHES)})) AS best",
            f"aggregate(lines, 0D, (sum, line) -> sum + exp({score(_FIELD_MATCHES)})) AS odds",
        ),
        histories.selectExpr(
            "credit",
            f"array_min(transform(history, line -> {sort_key(_IN_SET)})) AS best",
            f"{factor} * aggregate(history, 0D, (sum, line) ->"
            f" sum + line.copies * exp({time_score})) AS odds",
        ),
    ]
    return (
        union_all(scored)
        .groupBy("credit.doc_entry", "credit.line_num")
        .agg(*exprs("min(best) AS best", "sum(odds) AS odds"))
        .selectExpr(
            *LINE_KEY,
            "best.doc_entry AS predicted_entry",
            "best.line_num AS predicted_line",
            "round(exp(-best.cost) / odds, 12) AS confidence",
        )
    )


def _extract_link_features(
    lines: DataFrame, name: str, *extra_columns: str
) -> DataFrame:
    fields = ", ".join(f"{expr} AS {field}" for field, expr in _FIELDS.items())
    day = f"coalesce(unix_date(doc_date), {_NULL_DAY_SENTINEL}) AS day"
    return lines.selectExpr(
        f"{normalized('card_code')} AS customer",
        f"{normalized('item_code')} AS product",
        f"{currency_code('doc_cur')} AS currency",
        f"struct(doc_entry, line_num, {day}, {fields}) AS {name}",
        *extra_columns,
    )


def _count_candidates(lines: DataFrame, credits: DataFrame) -> DataFrame:
    """Return partial candidate counts per `field_set`, for the empty set and each single field."""
    small_pools, histories = _candidates(lines, credits, most_fields=1)
    pairs = small_pools.selectExpr("credit", "explode(lines) AS line")
    conditions = {0: "true"} | {
        1 << bit: matches for bit, matches in enumerate(_FIELD_MATCHES.values())
    }
    counts = ", ".join(
        f"{field_set}, count_if({expr})" for field_set, expr in conditions.items()
    )
    pair_counts = pairs.selectExpr(f"map({counts}) AS counts").selectExpr(
        "explode(counts)"
    )
    return histories.select("field_set", "candidates").union(pair_counts)


def _candidates(
    lines: DataFrame, credits: DataFrame, most_fields: int
) -> tuple[DataFrame, DataFrame]:
    """Return small-pool credits with their `lines`, and candidate histories for large pools."""
    credits = credits.select(*_POOL_KEY, "credit")
    large_pools = materialize(
        lines.groupBy(*_POOL_KEY).count().filter(f"count > {LISTED_LINES}")
    )
    small_pools = (
        lines.join(large_pools, _POOL_KEY, "left_anti")
        .repartition(*_POOL_KEY)
        .groupBy(*_POOL_KEY)
        .agg(*exprs("sort_array(collect_list(line)) AS lines"))
    )
    sides = (
        side.join(large_pools, _POOL_KEY, "left_semi") for side in (lines, credits)
    )
    return credits.join(small_pools, _POOL_KEY), _build_candidate_histories(
        *sides, most_fields
    )


def _build_candidate_histories(
    lines: DataFrame, credits: DataFrame, most_fields: int
) -> DataFrame:
    """Count matching candidates per credit and `field_set`, in total and by day.

    A `history` holds each day's count and first line, so its size is bounded by the number of days.
    """
    join_keys = [*_POOL_KEY, "field_set", "agreed"]
    exploded_credits = _explode_field_sets(credits, "credit", most_fields)
    histories = (
        _explode_field_sets(lines, "line", most_fields)
        .join(
            prepare_skew_join(exploded_credits.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys, "line.day")
        .agg(
            *exprs(
                "count(*) AS copies",
                "min(struct(line.doc_entry, line.line_num)) AS first",
            )
        )
        .groupBy(*join_keys)
        .agg(
            *exprs(
                "sum(copies) AS candidates",
                "sort_array(collect_list(struct(day, copies, first.*))) AS history",
            )
        )
    )
    return exploded_credits.join(prepare_skew_join(histories), join_keys)


def _explode_field_sets(rows: DataFrame, side: str, most_fields: int) -> DataFrame:
    """Emit a row per set of up to `most_fields` non-null fields, with their values in `agreed`."""
    bitmasks = [
        str(n) for n in range(2 ** len(_FIELDS)) if n.bit_count() <= most_fields
    ]
    values = (
        f"IF({in_set}, {side}.{name}, NULL) AS {name}"
        for name, in_set in _IN_SET.items()
    )
    non_null = (
        f"NOT ({in_set} AND {side}.{name} IS NULL)" for name, in_set in _IN_SET.items()
    )
    return (
        rows.selectExpr("*", f"explode(array({', '.join(bitmasks)})) AS field_set")
        .filter(" AND ".join(non_null))
        .selectExpr("*", f"struct({', '.join(values)}) AS agreed")
    )
