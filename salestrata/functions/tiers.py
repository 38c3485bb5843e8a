"""Customer value tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Minimum lifetime value per tier, in descending order. All other customers get the base tier.
TIER_THRESHOLDS = {"Platinum": 5000, "Gold": 2000, "Silver": 500}
BASE_TIER = "Bronze"
TIERS = (*TIER_THRESHOLDS, BASE_TIER)


def value_tier(lifetime_value: Column) -> Column:
    """Return the highest tier whose threshold the lifetime value meets."""
    matches = [
        when(lifetime_value >= threshold, tier)
        for tier, threshold in TIER_THRESHOLDS.items()
    ]
    return coalesce(*matches, lit(BASE_TIER))
