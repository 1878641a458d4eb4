"""Greedy matching of credit lines to invoice lines, for sources that do not link them.

Credits are processed in `doc_entry, line_num` order. Each is allocated its full quantity from one
candidate with enough remaining: the latest one dated on or before the credit or, only if all
earlier candidates are exhausted, the earliest one dated after it.

Credits compete only when they share a match key (customer, item, currency) and have similar prices.
These groups are matched in parallel. A group too large for one task is split into blocks by date;
see `_match_multi_block_groups`.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tallystar.functions.text import first_reason
from tallystar.operators.allocation import BLOCK_KEY, OUTCOME_COLUMN_TYPES, serve_blocks
from tallystar.operators.candidates import (
    HAS_MATCH_KEY,
    MATCH_KEY,
    SEARCH_KEY,
    Tolerances,
    add_wildcard_salesperson,
    find_nearest_candidates,
    prepare_invoice_lines,
    prepare_credit_lines,
)
from tallystar.operators.documents import LINE_KEY
from tallystar.operators.frames import (
    exprs,
    join_null_safe,
    materialize,
    materialize_with_count,
    prepare_skew_join,
    union_all,
    workspace,
)
from tallystar.operators.ordering import with_row_number, with_running_totals
from tallystar.operators.prefilter import bloom_prefilter
from tallystar.schemas import CREDIT_LINKS_SCHEMA, to_ddl

log = logging.getLogger(__name__)

# Maximum number of invoice lines that a task holds at a time.
BLOCK_ROWS = 50_000

_GROUP_KEY = [*MATCH_KEY, "price_group"]
_MATCH_COLUMNS = [*LINE_KEY, "base_entry", "base_line", "remaining"]
_ROUTE_KEY = [*MATCH_KEY, "slp_code", "cells"]
_NOT_CONVERGED = "passed != last_passed OR reach != last_reach"


def match_credits(
    sales: DataFrame,
    credits: DataFrame,
    tolerances: Tolerances = Tolerances(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the `base_entry` and `base_line` of the matched invoice line to each credit line.

    Both inputs are lines joined to their headers; existing links are ignored. `remaining` is the
    invoice line's quantity left just after the match. All three are null for an unmatched credit.
    The result does not depend on `block_rows`.
    """
    eligible_credits = prepare_credit_lines(
        credits.where(f"{HAS_MATCH_KEY} AND {tolerances.is_substantial()}")
    )
    rows = materialize(
        _assign_price_groups(
            prepare_invoice_lines(sales, tolerances),
            materialize(eligible_credits),
            tolerances,
        )
    )
    large_groups = rows.groupBy(*_GROUP_KEY).count().where(f"count > {block_rows}")
    if large_groups.isEmpty():
        matches = _match_single_block_groups(rows, tolerances)
    else:
        large_groups = materialize(large_groups)
        matches = _match_single_block_groups(
            rows.join(large_groups, _GROUP_KEY, "left_anti"), tolerances
        ).union(
            _match_multi_block_groups(
                rows.join(large_groups, _GROUP_KEY, "left_semi"), tolerances, block_rows
            )
        )
    return credits.drop(*CREDIT_LINKS_SCHEMA).join(matches, LINE_KEY, "left")


def explain_unmatched(
    sales: DataFrame, unmatched: DataFrame, tolerances: Tolerances = Tolerances()
) -> DataFrame:
    """Add a `reason` column explaining why each credit line matched no invoice line."""
    candidate_counts = find_nearest_candidates(sales, unmatched, tolerances).select(
        *LINE_KEY, "candidates"
    )
    reason = first_reason(
        {
            "no_quantity_or_amount": f"NOT {tolerances.is_substantial()}",
            "null_key": f"NOT ({HAS_MATCH_KEY})",
            "no_candidate": "candidates = 0",
        },
        otherwise="no_capacity",
    )
    return unmatched.join(candidate_counts, LINE_KEY).selectExpr(
        *unmatched.columns, f"{reason} AS reason"
    )


def _assign_price_groups(
    lines: DataFrame, credits: DataFrame, tolerances: Tolerances
) -> DataFrame:
    """Union credits with similarly priced invoice lines and assign a `price_group` per match key.

    Adjacent price cells share a group if any credit's price band overlaps both, so no credit has
    candidates in two groups. The window has one row per cell, so the price grid keeps it small.
    """
    credits = credits.selectExpr(
        "*", f"{tolerances.cells('price')} AS cells", "true AS is_credit"
    )
    cell_window = f"OVER (PARTITION BY {', '.join(MATCH_KEY)} ORDER BY cell)"
    price_groups = materialize(
        credits.selectExpr(*MATCH_KEY, "posexplode(cells) AS (place, cell)")
        .groupBy(*MATCH_KEY, "cell")
        .agg(expr("max(place) = 0 AS starts"))
        .selectExpr(
            *MATCH_KEY,
            "cell",
            f"max(IF(starts, cell, NULL)) {cell_window} AS price_group",
        )
    )
    lines = lines.selectExpr(
        "*", f"{tolerances.cell('price')} AS cell", "false AS is_credit"
    )
    union_inputs = [
        bloom_prefilter(lines, price_groups, [*MATCH_KEY, "cell"]),
        credits.selectExpr("*", "cells[0] AS cell"),
    ]
    return union_all(union_inputs).join(
        prepare_skew_join(price_groups), [*MATCH_KEY, "cell"]
    )


def _match_within_blocks(rows: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Repartition invoice lines and credit probes by block, sort them and match the credits."""
    return (
        rows.selectExpr(
            *BLOCK_KEY,
            "is_credit",
            *LINE_KEY,
            "step",
            "looks_back",
            "looks_ahead",
            "day",
            "price",
            "quantity",
            f"{tolerances.band('price')} AS band",
            "coalesce(string(slp_code), '') AS seller",
        )
        .repartition(*BLOCK_KEY)
        .sortWithinPartitions(
            *BLOCK_KEY, "is_credit", expr("IF(is_credit, 0, -day)"), *LINE_KEY, "step"
        )
        .mapInPandas(
            partial(serve_blocks, slack=tolerances.quantity),
            to_ddl(OUTCOME_COLUMN_TYPES),
        )
    )


def _match_single_block_groups(rows: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Match groups that fit in one block, where one probe covers all of a credit's candidates."""
    single_block_rows = rows.selectExpr(
        "*", "0L AS block", "1 AS step", "true AS looks_back", "true AS looks_ahead"
    )
    return _match_within_blocks(single_block_rows, tolerances).select(*_MATCH_COLUMNS)


def _match_multi_block_groups(
    rows: DataFrame, tolerances: Tolerances, block_rows: int
) -> DataFrame:
    """Iteratively match multi-block groups, giving the same result as one sequential pass.

    A credit's route lists the blocks that may contain its candidates, in priority order: backward
    from its date, then forward. The first `passed` blocks are assumed exhausted, and the rest are
    probed up to `reach`. This search range starts as one block, estimated from running totals of
    demand and supply. All blocks are processed in parallel, then the ranges are updated: extended
    if the credit found no match, shrunk if it overshot and consumed other credits' quantity, or
    moved back if it skipped a block that was not yet exhausted. Blocks whose probes changed are
    recomputed until the ranges converge.

    A credit depends only on earlier credits, so once those converge it also converges, to the line
    that a sequential pass would assign. Few iterations are needed unless returns leave fragmented
    quantities across many blocks.
    """
    with workspace(rows.sparkSession) as temp_workspace:
        materialize_temp = partial(materialize, within=temp_workspace)
        lines = materialize_temp(
            _split_into_blocks(rows, block_rows).where("NOT is_credit")
        )
        candidate_blocks = materialize_temp(
            _find_candidate_blocks(lines, rows.where("is_credit"))
        )
        routes = materialize_temp(_build_routes(candidate_blocks))
        search_ranges = materialize_temp(
            _estimate_search_ranges(rows.where("is_credit"), routes, tolerances)
        )
        outcomes = _match_within_blocks(
            union_all([lines, _explode_block_probes(search_ranges, routes)]), tolerances
        )
        while True:
            outcomes = materialize_temp(outcomes)
            updated_ranges = _update_search_ranges(
                search_ranges,
                materialize_temp(_build_routes(candidate_blocks, outcomes)),
                outcomes,
            )
            search_ranges, unconverged_count = materialize_with_count(
                updated_ranges, _NOT_CONVERGED, temp_workspace
            )
            log.info(
                "Matching large groups: %d credit lines still to settle",
                unconverged_count,
            )
            if not unconverged_count:
                return materialize(
                    outcomes.where("base_entry IS NOT NULL").select(*_MATCH_COLUMNS)
                )
            changed_blocks = materialize_temp(
                _find_blocks_to_recompute(search_ranges, routes)
            )
            rows_to_recompute = union_all(
                [lines, _explode_block_probes(search_ranges, routes)]
            ).join(changed_blocks, "block", "semi")
            unchanged_outcomes = outcomes.join(changed_blocks, "block", "anti")
            outcomes = _match_within_blocks(rows_to_recompute, tolerances).unionByName(
                unchanged_outcomes
            )


def _split_into_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Split groups by date, assigning a `block` number to each combination of `span` and chunk.

    A chunk is `block_rows` consecutive rows. Its first and last day may extend into adjacent
    chunks, so each gets its own span, and the days between them form a third. Spans therefore never
    overlap, and the blocks of a span are in line order in either search direction.
    """
    chunk_window = f"PARTITION BY {', '.join(_GROUP_KEY)}, chunk"
    first_day = f"min(day) OVER ({chunk_window})"
    last_day = f"max(day) OVER ({chunk_window})"
    return (
        with_row_number(rows, [*_GROUP_KEY, "day", *LINE_KEY, "is_credit"], "position")
        .selectExpr("*", f"position DIV {block_rows} AS chunk")
        .selectExpr(
            "*", f"IF(day IN ({first_day}, {last_day}), day, {first_day} + 1L) AS span"
        )
        .selectExpr(
            *rows.columns, "span", f"min(position) OVER ({chunk_window}, span) AS block"
        )
    )


def _find_candidate_blocks(lines: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the candidate blocks per route key, with their date ranges and quantity statistics."""

    def aggregate_block_stats(rows: DataFrame, key_columns: list[str]) -> DataFrame:
        agg_funcs = {
            "first_day": "min",
            "last_day": "max",
            "largest": "max",
            "supply": "sum",
        }
        aggregates = exprs(
            *(f"{func}({name}) AS {name}" for name, func in agg_funcs.items())
        )
        return rows.groupBy(*key_columns, "span", "block").agg(*aggregates)

    line_stats = add_wildcard_salesperson(lines).selectExpr(
        "*",
        "day AS first_day",
        "day AS last_day",
        "quantity AS largest",
        "quantity AS supply",
    )
    search_keys = (
        credits.select(*_ROUTE_KEY).distinct().selectExpr("*", "explode(cells) AS cell")
    )
    return aggregate_block_stats(
        join_null_safe(
            search_keys, aggregate_block_stats(line_stats, SEARCH_KEY), SEARCH_KEY
        ),
        _ROUTE_KEY,
    )


def _build_routes(stops: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Collect the candidate blocks (`stops`) per route key, in backward and forward date order.

    If `outcomes` is given, also record which credit exhausted each block.
    """
    fields = "block, first_day, last_day, supply"
    if outcomes is not None:
        exhausted_blocks = outcomes.where("empties_block").select(
            "block", struct(*LINE_KEY)
        )
        stops = stops.join(
            exhausted_blocks.toDF("block", "emptied_by"), "block", "left"
        )
        fields += ", emptied_by"
    return stops.groupBy(*_ROUTE_KEY).agg(
        *exprs(
            f"sort_array(collect_list(struct(-span AS place, {fields}))) AS backwards",
            f"sort_array(collect_list(struct(span AS place, {fields}))) AS forwards",
            "max(largest) AS largest",
        )
    )


def _with_route(credits: DataFrame, routes: DataFrame) -> DataFrame:
    return (
        join_null_safe(credits, routes, _ROUTE_KEY)
        .selectExpr("*", "filter(backwards, stop -> stop.first_day <= day) AS back")
        .selectExpr(
            *credits.columns,
            "largest",
            "size(back) AS steps_back",
            "concat(back, filter(forwards, stop -> stop.last_day > day)) AS route",
        )
    )


def _estimate_search_ranges(
    credits: DataFrame, routes: DataFrame, tolerances: Tolerances
) -> DataFrame:
    """Start each credit's search at the block where cumulative supply covers cumulative demand.

    Demand accumulates over credits with the same route key and first block.
    """
    feasible_credits = _with_route(credits, routes).where(
        f"quantity <= largest + {tolerances.quantity:f}"
    )
    credits_with_start = feasible_credits.selectExpr(
        *credits.columns, "route[0].block AS start"
    )
    credits_with_demand = with_running_totals(
        credits_with_start, LINE_KEY, {"demand": "quantity"}, [*_ROUTE_KEY, "start"]
    )
    exhausted_count_expr = """
        aggregate(
            route,
            named_struct('blocks', 0, 'unmet', double(demand)),
            (so_far, stop) -> named_struct(
                'blocks', so_far.blocks + int(so_far.unmet > stop.supply),
                'unmet', so_far.unmet - stop.supply),
            total -> total.blocks)"""
    return (
        _with_route(credits_with_demand, routes)
        .selectExpr(
            *credits.columns,
            f"least({exhausted_count_expr}, size(route) - 1) AS passed",
        )
        .selectExpr("*", "passed + 1 AS reach", "1 AS stride")
        .selectExpr("*", "passed AS last_passed", "reach AS last_reach")
    )


def _explode_block_probes(search_ranges: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per credit and probed block, with its 1-based route position as `step`."""
    return (
        _with_route(search_ranges, routes)
        .selectExpr(
            "* EXCEPT (route)",
            "posexplode(slice(route.block, passed + 1, reach - passed)) AS (before, block)",
        )
        .selectExpr("*", "passed + before + 1 AS step")
        .selectExpr(
            "*", "step <= steps_back AS looks_back", "step > steps_back AS looks_ahead"
        )
    )


def _find_blocks_to_recompute(search_ranges: DataFrame, routes: DataFrame) -> DataFrame:
    def slice_route(bound: str, previous_bound: str) -> str:
        return f"slice(route.block, least({bound}, {previous_bound}) + 1, abs({bound} - {previous_bound}))"

    changed_blocks_expr = f"concat({slice_route('passed', 'last_passed')}, {slice_route('reach', 'last_reach')})"
    changed_ranges = _with_route(search_ranges.where(_NOT_CONVERGED), routes)
    return changed_ranges.selectExpr(
        f"explode({changed_blocks_expr}) AS block"
    ).distinct()


def _update_search_ranges(
    search_ranges: DataFrame, routes: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Adjust each range to skip only blocks exhausted by earlier credits and end at its first match.

    A range also ends at the last backward step if an earlier invoice line rules out later ones.
    """
    search_results = outcomes.groupBy(*LINE_KEY).agg(
        *exprs(
            "min(IF(base_entry IS NULL, NULL, step)) AS matched_at",
            "bool_or(saw_earlier) AS blocked",
        )
    )
    is_available = f"(stop.emptied_by < struct({', '.join(LINE_KEY)})) IS NOT TRUE"
    first_available_step = f"array_position(array_append(transform(route, stop -> {is_available}), true), true)"
    extended_reach = "greatest(reach + stride, empty + 1)"
    last_step = "IF(blocked, steps_back, size(route))"
    return (
        _with_route(search_ranges.join(search_results, LINE_KEY, "left"), routes)
        .selectExpr("*", f"int({first_available_step}) - 1 AS empty")
        .withColumns(
            {
                "last_passed": col("passed"),
                "last_reach": col("reach"),
                "reach": expr(f"least(matched_at, {extended_reach}, {last_step})"),
            }
        )
        .withColumns(
            {
                "passed": expr("least(empty, IF(reach = last_reach, passed, reach))"),
                "stride": expr("IF(reach > last_reach, 2 * stride, 1)"),
            }
        )
        .select(*search_ranges.columns)
    )
