"""Bronze layer: append-only history of raw records with ingestion time and source file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from salestrata.datasets import DATASETS, INGESTED_AT, SOURCE_FILE, Dataset
from salestrata.functions.records import parse_csv_fields, get_field
from salestrata.functions.values import cast_columns
from salestrata.operators.skew import SkewProfile
from salestrata.quality.checks import has_columns
from salestrata.quality.files import validate_file_schemas
from salestrata.quality.gate import raise_on_failure, run_checks, require_rows
from salestrata.sources import deliveries
from salestrata.sources.archive import is_record
from salestrata.sources.folders import Folder, materialize
from salestrata.sources.tables import IdempotencyKey, Table
from salestrata.sources.warehouse import Warehouse


def append_records(
    table: Table, df: DataFrame, receipt: IdempotencyKey | None = None
) -> None:
    """Append records with schema evolution, casting string columns to the table's existing types."""
    if table.exists():
        string_columns = {column for column, dtype in df.dtypes if dtype == "string"}
        target_fields = (
            field for field in table.contents().schema if field.name in string_columns
        )
        df = cast_columns(
            df, {field.name: field.dataType.simpleString() for field in target_fields}
        )
    table.append(df, receipt, widen=True)


def ingest_csv(
    warehouse: Warehouse,
    dataset: Dataset,
    landing: Folder,
    loaded_at: Column | None = None,
    receipt: IdempotencyKey | None = None,
    infer_schema: bool = False,
    keep_added: bool = True,
) -> Table:
    """Append the dataset's CSV files from a landing folder, failing if they contain no records.

    Fields are read by position as strings or, with ``infer_schema``, by header name with inferred
    types. Extra columns present in only some files are kept unless ``keep_added`` is false. Every
    call appends, unless its idempotency key (``receipt``) matches that of the previous call.
    """
    table = warehouse.bronze(dataset.name)
    feed_folder = deliveries.csv_feed_folder(landing, dataset)
    if infer_schema:
        records = deliveries.read_csv_inferred(feed_folder, loaded_at)
        raise_on_failure(run_checks(records, table, [has_columns(dataset.columns)]))
    else:
        records = deliveries.read_csv(feed_folder, dataset, loaded_at, keep_added)
    require_rows(records, table)
    append_records(table, records, receipt)
    return table


def ingest_json(
    warehouse: Warehouse,
    dataset: Dataset,
    landing: Folder,
    loaded_at: Column | None = None,
) -> Table:
    """Append the dataset's JSON Lines files, including corrupt lines. Fail if all are blank."""
    table = warehouse.bronze(dataset.json_name)
    records = deliveries.read_json_lines(
        deliveries.json_feed_folder(landing, dataset), dataset, loaded_at
    )
    require_rows(records, table)
    table.append(records)
    return table


def ingest_matching_files(
    table: Table, dataset: Dataset, lines: DataFrame
) -> DataFrame:
    """Cast and append records from only the archived CSV files that pass schema validation.

    Fields are matched by header name, in any order. Returns the validation result for each file.
    """
    file_results = materialize(validate_file_schemas(lines, dataset))
    accepted_files = file_results.filter("accepted").select("file_name", "positions")
    fields = (
        get_field(col("fields"), col("positions")[i]).alias(column)
        for i, column in enumerate(dataset.columns)
    )
    audit_columns = col("delivered_at").alias(INGESTED_AT), col("file_name").alias(
        SOURCE_FILE
    )
    records = (
        SkewProfile.measure(lines, ["file_name"], spread_by="line_no")
        .join(lines.filter(is_record()), accepted_files, "file_name", "inner")
        .withColumn("fields", parse_csv_fields(col("line_text")))
        .select(*fields, *audit_columns)
    )
    table.append(cast_columns(records, dataset.types))
    return file_results.drop("positions")


def run(
    warehouse: Warehouse,
    landing: Folder,
    loaded_at: Column | None = None,
    datasets: Sequence[Dataset] = DATASETS,
    **reading: bool,
) -> None:
    """Ingest each dataset in order. An empty one fails the stage; earlier appends stay committed."""
    for dataset in datasets:
        ingest_csv(warehouse, dataset, landing, loaded_at, **reading)
