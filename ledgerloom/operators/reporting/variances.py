"""Actual versus Budget variance analysis."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    grouping_id,
    inline,
    isnull,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from ledgerloom.functions.accounts import ACTUAL, BUDGET, PNL_GROUPS
from ledgerloom.functions.expressions import alias_columns
from ledgerloom.functions.money import MONEY_TOTAL_TYPE, sum_cents, sum_money_array
from ledgerloom.operators.model.star import with_account_attributes
from ledgerloom.operators.reporting.kpis import compare_scenarios
from ledgerloom.operators.reporting.measures import (
    prepare_reporting_rows,
    sum_amount,
    variance,
)


def build_bridge(
    fact: DataFrame, accounts: DataFrame, by: Sequence[str] = ("entity", "year")
) -> DataFrame:
    """Build a Budget-to-Actual waterfall with one step for each of the four P&L groups in the chart of accounts.

    A missing group or scenario counts as zero, so the bridge always reconciles.
    """
    steps, pnl_group = PNL_GROUPS, col("pnl_group")
    step_variances = [
        sum_cents(when(pnl_group == step, _variance_cents()).otherwise(0))
        for step in steps
    ]
    amounts = array(sum_amount(covers=col("scenario") == BUDGET), *step_variances)
    rows = with_account_attributes(
        prepare_reporting_rows(fact), accounts, "pnl_group"
    ).filter(pnl_group.isin(*steps))
    totals = rows.groupBy(*by).agg(amounts.alias("amounts"))

    step_amounts = [col("amounts")[position] for position in range(len(steps) + 1)]
    running_totals = [
        total.cast(MONEY_TOTAL_TYPE) for total in accumulate(step_amounts)
    ]
    bars = zip(
        ["Budget", *steps, "Actual"],
        [*step_amounts, running_totals[-1]],
        [*running_totals, running_totals[-1]],
    )
    waterfall = (
        struct(
            *alias_columns(
                step_order=lit(order),
                step=lit(step),
                amount=amount,
                running_total=total,
            )
        )
        for order, (step, amount, total) in enumerate(bars)
    )
    return totals.select(*by, inline(array(*waterfall)))


def build_level_bridge(
    fact: DataFrame,
    accounts: DataFrame,
    by: Sequence[str] = ("entity", "year"),
    level: str = "level1",
) -> DataFrame:
    """Build the :func:`build_bridge` waterfall with one step per distinct ``level`` value, including null.

    Steps come from the chart of accounts, so they appear even without postings. They are ordered by minimum
    ``sort_order``, then by name. ``step_kind`` distinguishes them from the start and end bars, even if names collide.
    """
    pnl_accounts = accounts.filter(col("pnl_group").isin(*PNL_GROUPS)).withColumn(
        "step", col(level)
    )
    step_sort_orders = pnl_accounts.groupBy("step").agg(
        F.min("sort_order").alias("sort_order")
    )
    nulls_last_key = struct(isnull("sort_order"), "sort_order", isnull("step"), "step")
    steps = step_sort_orders.agg(
        sort_array(collect_list(nulls_last_key))["step"]
    ).scalar()
    group_totals = (
        prepare_reporting_rows(fact)
        .join(pnl_accounts.select("account_code", "step"), "account_code")
        .groupBy(*by, "step")
        .agg(
            *alias_columns(
                budget=sum_amount(covers=col("scenario") == BUDGET),
                change=sum_cents(_variance_cents()),
            )
        )
        .groupBy(*by)
        .agg(collect_list(struct("step", "budget", "change")).alias("booked"))
        .withColumn("bars", concat(lit(["Budget"]), steps, lit(["Actual"])))
    )
    step_order = col("step_order")
    budget = sum_money_array(col("booked.budget"))
    step_kind = (
        when(step_order == 0, "start")
        .when(step_order == size("bars") - 1, "end")
        .otherwise("change")
    )
    step_variance = sum_money_array(
        F.filter("booked", lambda entry: entry["step"].eqNullSafe(col("step")))[
            "change"
        ]
    )
    bars = group_totals.select(
        "*", posexplode_outer("bars").alias("step_order", "step")
    )
    step_amount = when(step_kind == "start", budget).when(
        step_kind == "change", step_variance
    )
    bars = bars.select(
        *by,
        step_order,
        step_kind.alias("step_kind"),
        "step",
        step_amount.alias("amount"),
    )
    running_total = (
        F.sum("amount")
        .over(Window.partitionBy(*by).orderBy(step_order))
        .cast(MONEY_TOTAL_TYPE)
    )
    return bars.withColumns(
        {"amount": coalesce("amount", running_total), "running_total": running_total}
    )


def build_matrix(
    fact: DataFrame,
    accounts: DataFrame,
    by: Sequence[str] = ("year",),
    levels: Sequence[str] = ("level1", "level2"),
) -> DataFrame:
    """Roll up Actual, Budget and variance at each ``depth`` of the account hierarchy, from total to account code.

    Levels below a row's depth are null. At any other level, null groups the accounts that are unmapped in the chart
    of accounts.
    """
    hierarchy = [*levels, "account_code"]
    leaves = with_account_attributes(
        compare_scenarios(fact, [*by, "account_code"]), accounts, *levels
    )
    grouping_sets = [[*by, *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)]
    nodes = leaves.groupingSets(grouping_sets, *by, *hierarchy).agg(
        (len(hierarchy) - bit_count(grouping_id())).alias("depth"),
        *(
            F.sum(scenario).cast(MONEY_TOTAL_TYPE).alias(scenario)
            for scenario in ("actual", "budget")
        ),
    )
    return nodes.select(*by, "depth", *hierarchy, "actual", "budget", *variance())


def find_top_variances(
    fact: DataFrame, accounts: DataFrame, by: Sequence[str] = ("year",), top: int = 10
) -> DataFrame:
    """Return each group's ``top`` accounts by absolute variance, excluding accounts that lack either scenario."""
    variances = compare_scenarios(fact, [*by, "account_code"]).dropna(
        subset=["account_code", "variance"]
    )
    rank_window = Window.partitionBy(*by).orderBy(
        F.abs("variance").desc(), "account_code"
    )
    ranked = variances.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top
    )
    return with_account_attributes(ranked, accounts, "account_name").select(
        *by,
        "rank",
        "account_code",
        "account_name",
        "actual",
        "budget",
        "variance",
        "variance_pct",
    )


def _variance_cents() -> Column:
    """Return a reporting row's signed contribution to Actual minus Budget, in cents."""
    return when(col("scenario") == ACTUAL, col("cents")).otherwise(-col("cents"))
