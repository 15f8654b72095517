"""Business rules for monthly courier statements, in exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, when

from tierhouse.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"

# Rates applied to monthly turnover, the mean rating thresholds that select a tier, and the payout limits.
COMMISSION_RATE = Decimal("0.5")
STANDARD_TIER_RATE = Decimal("0.05")
TOP_TIER_RATE = Decimal("0.1")
LOW_RATING_THRESHOLD = 8
TOP_RATING_THRESHOLD = 10
LOW_TIER_MIN_PAYOUT = 400
TOP_TIER_MAX_PAYOUT = 1000


def to_money(amount: ColumnOrName) -> Column:
    """Cast a number or numeric string to ``MONEY_TYPE``, rounding half away from zero."""
    return as_column(amount).cast(MONEY_TYPE)


def parse_money(text: ColumnOrName) -> Column:
    """Cast a raw source string like :func:`to_money`, but return null if it is not a valid amount."""
    return as_column(text).try_cast(MONEY_TYPE)


def company_commission(turnover: Column) -> Column:
    """Compute the company's commission on monthly turnover."""
    return to_money(turnover * lit(COMMISSION_RATE))


def mean_rating(rating_sum: Column, rating_count: Column) -> Column:
    """Return the mean rating to two decimal places, or null if there are no ratings."""
    return try_divide(rating_sum.cast("decimal(20,0)"), rating_count).cast(
        "decimal(12,2)"
    )


def pay_tier(rating_sum: Column, rating_count: Column) -> Column:
    """Return the pay tier: 'low', 'standard' or 'top'. A month with no ratings is 'standard'.

    The tier is derived from the sum and count of ratings, so rounding the mean cannot move a courier
    across a threshold.
    """
    has_ratings = rating_count > 0
    return (
        when(has_ratings & (rating_sum < rating_count * LOW_RATING_THRESHOLD), "low")
        .when(has_ratings & (rating_sum >= rating_count * TOP_RATING_THRESHOLD), "top")
        .otherwise("standard")
    )


def unbounded_payout(turnover: Column, tier: Column) -> Column:
    """Apply the tier's rate to monthly turnover, before any minimum or cap."""
    return to_money(
        turnover * when(tier == "top", TOP_TIER_RATE).otherwise(STANDARD_TIER_RATE)
    )


def courier_payout(
    turnover: Column, rating_sum: Column, rating_count: Column
) -> Column:
    """Return the monthly payout with the tier's minimum or cap applied, or null if the turnover is null."""
    tier = pay_tier(rating_sum, rating_count)
    base_payout = unbounded_payout(turnover, tier)
    return to_money(
        when((tier == "low") & (base_payout < LOW_TIER_MIN_PAYOUT), LOW_TIER_MIN_PAYOUT)
        .when(
            (tier == "top") & (base_payout > TOP_TIER_MAX_PAYOUT), TOP_TIER_MAX_PAYOUT
        )
        .otherwise(base_payout)
    )
