"""Schemas and business rules for the orders, customers and products datasets."""

from __future__ import annotations

from dataclasses import dataclass

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
AUDIT_COLUMNS = (INGESTED_AT, SOURCE_FILE)
AUDIT_SCHEMA = f"{INGESTED_AT} timestamp_ntz, {SOURCE_FILE} string"

# Accepted values and inclusive bounds, as defined by the business.
REGIONS = ("North", "South", "East", "West")
CATEGORIES = ("Apparel", "Footwear", "Accessories", "Equipment")
QUANTITY_BOUNDS = (1, 5)
PRICE_BOUNDS = (10, 500)

# Default thresholds for the quality gates.
MAX_NULL_PCT = 5
MAX_VARIANCE_PCT = 20
MAX_AGE_HOURS = 24


@dataclass(frozen=True)
class Dataset:
    """A source dataset's schema: ``(name, type)`` fields in file order, with the key first."""

    name: str
    fields: tuple[tuple[str, str], ...]

    @property
    def json_name(self) -> str:
        """The landing folder and Bronze table name for the JSON Lines feed."""
        return f"{self.name}_json"

    @property
    def types(self) -> dict[str, str]:
        return dict(self.fields)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def text_schema(self) -> str:
        """The all-string DDL schema for raw records, before casting."""
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def typed_schema(self) -> str:
        return ", ".join(f"{column} {data_type}" for column, data_type in self.fields)

    @property
    def history_schema(self) -> str:
        """The typed DDL schema followed by the audit columns."""
        return f"{self.typed_schema}, {AUDIT_SCHEMA}"


ORDERS = Dataset(
    "orders",
    (
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "int"),
        ("unit_price", "double"),
        ("order_ts", "timestamp_ntz"),
    ),
)
CUSTOMERS = Dataset(
    "customers",
    (
        ("customer_id", "bigint"),
        ("name", "string"),
        ("email", "string"),
        ("region", "string"),
        ("signup_date", "date"),
    ),
)
PRODUCTS = Dataset(
    "products",
    (
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("category", "string"),
        ("base_price", "double"),
    ),
)
DATASETS = (ORDERS, CUSTOMERS, PRODUCTS)
