"""Schema drift detection and schema enforcement for table writes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import StructType


class SchemaDrift(NamedTuple):
    """Differences from the expected schema, ignoring column order and nullability."""

    missing: list[str]
    extra: list[str]
    retyped: list[str]


class SchemaMismatchError(ValueError):
    """Raised when incoming rows do not match the target table's schema."""

    def __init__(self, drift: SchemaDrift) -> None:
        errors = [
            f"{kind} {', '.join(names)}"
            for kind, names in drift._asdict().items()
            if names
        ]
        super().__init__(f"columns do not match the table: {'; '.join(errors)}")
        self.drift = drift


def detect_schema_drift(
    actual_schema: StructType, expected_schema: StructType
) -> SchemaDrift:
    actual = {field.name: field.dataType.simpleString() for field in actual_schema}
    expected = {field.name: field.dataType.simpleString() for field in expected_schema}
    return SchemaDrift(
        missing=sorted(expected.keys() - actual.keys()),
        extra=sorted(actual.keys() - expected.keys()),
        retyped=sorted(
            c for c in actual.keys() & expected.keys() if actual[c] != expected[c]
        ),
    )


def require_same_schema(actual_schema: StructType, expected_schema: StructType) -> None:
    drift = detect_schema_drift(actual_schema, expected_schema)
    if any(drift):
        raise SchemaMismatchError(drift)
