"""Synthetic deliveries of any size, for demos and load tests.

Every value is derived from a hash of the seed, column name and row ID, so the output is
deterministic across clusters and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    get,
    initcap,
    lit,
    pmod,
    timestamp_add,
    xxhash64,
)

from salestrata.datasets import (
    CATEGORIES,
    CUSTOMERS,
    ORDERS,
    PRICE_BOUNDS,
    PRODUCTS,
    QUANTITY_BOUNDS,
    REGIONS,
)
from salestrata.functions.clock import timestamp_literal, utc_now
from salestrata.sources.deliveries import CSV_OPTIONS
from salestrata.sources.folders import Folder

_SALES_MINUTES = 180 * 24 * 60
_SIGNUP_DAYS = 3 * 365
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


@dataclass(frozen=True)
class SampleDataGenerator:
    """Generate 180 days of sales up to ``now``, with unique IDs, valid keys and in-range values."""

    orders: int = 1_000_000
    customers: int = 50_000
    products: int = 2_000
    seed: int = 0
    now: datetime = field(default_factory=utc_now)

    def _between(self, column: str, low: int, high: int) -> Column:
        return low + pmod(
            xxhash64(lit(f"{self.seed}/{column}"), "id"), lit(high - low + 1)
        )

    def _one_of(self, column: str, values: Sequence[str]) -> Column:
        return get(
            lit(list(values)), self._between(column, 0, len(values) - 1).cast("int")
        )

    def _word(self, column: str) -> Column:
        return concat(*(self._one_of(f"{column}/{i}", _SYLLABLES) for i in range(3)))

    def _price(self, column: str) -> Column:
        return self._between(column, *(bound * 100 for bound in PRICE_BOUNDS)) / 100

    def customer_rows(self, spark: SparkSession) -> DataFrame:
        given_name = self._word("given_name")
        family_name = self._word("family_name")
        exprs = (
            initcap(concat_ws(" ", given_name, family_name)),
            format_string("%s.%s@mail.example", given_name, family_name),
            self._one_of("region", REGIONS),
            lit(self.now.date())
            - self._between("signup_date", 0, _SIGNUP_DAYS).cast("int"),
        )
        return (
            spark.range(1, self.customers + 1)
            .select("id", *exprs)
            .toDF(*CUSTOMERS.columns)
        )

    def product_rows(self, spark: SparkSession) -> DataFrame:
        exprs = (
            initcap(self._word("product_name")),
            self._one_of("category", CATEGORIES),
            self._price("base_price"),
        )
        return (
            spark.range(1, self.products + 1)
            .select("id", *exprs)
            .toDF(*PRODUCTS.columns)
        )

    def order_rows(self, spark: SparkSession) -> DataFrame:
        minutes_ago = self._between("order_ts", 0, _SALES_MINUTES)
        exprs = (
            self._between("customer_id", 1, self.customers),
            self._between("product_id", 1, self.products),
            self._between("quantity", *QUANTITY_BOUNDS).cast("int"),
            self._price("unit_price"),
            timestamp_add(
                "minute",
                -minutes_ago,
                timestamp_literal(self.now.replace(microsecond=0)),
            ),
        )
        return (
            spark.range(1, self.orders + 1).select("id", *exprs).toDF(*ORDERS.columns)
        )

    def deliver(self, landing: Folder) -> None:
        """Append CSV files for all three datasets to a landing folder."""
        builders = (self.order_rows, self.customer_rows, self.product_rows)
        for dataset, build_df in zip((ORDERS, CUSTOMERS, PRODUCTS), builders):
            writer = build_df(landing.spark).write.mode("append").options(**CSV_OPTIONS)
            writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            writer.csv((landing / dataset.name).path)
