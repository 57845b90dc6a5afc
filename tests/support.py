"""Test data builders and result comparison helpers. All people and IDs are synthetic."""

import csv
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import takewhile
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardstar.catalog import INPUT_TABLES, SOURCE_TABLES
from wardstar.operators.frames import create_literal_df
from wardstar.schema import Table

DAY_ZERO = date(2025, 1, 1)
TABLES = {table.name: table for table in INPUT_TABLES}

# Maps DuckDB type names to Spark's where they differ. DuckDB sums integers as HUGEINT.
SPARK_TYPES = {"integer": "int", "hugeint": "bigint", "varchar": "string"}

RowsByTable = Mapping[str, Sequence[tuple]]


def date_from_offset(days: int | None) -> date | None:
    return None if days is None else DAY_ZERO + timedelta(days)


def make_encounter(
    encounter_id,
    admit_offset,
    discharge_offset,
    patient="P1",
    facility=1,
    department=11,
) -> tuple:
    """Build an encounters row, with dates given as day offsets from ``DAY_ZERO``."""
    dates = (date_from_offset(admit_offset), date_from_offset(discharge_offset))
    return (
        encounter_id,
        patient,
        facility,
        department,
        *dates,
        "Emergent",
        "Own Residence",
    )


def make_patient(
    patient_id, born=date(1980, 6, 15), mrn=None, zip_code="01234"
) -> tuple:
    return (
        patient_id,
        f"R-{patient_id}" if mrn is None else mrn,
        born,
        "F",
        "Self Pay",
        zip_code,
    )


def make_diagnosis(
    encounter_id, code, sequence=1, primary=True, description=None
) -> tuple:
    return (encounter_id, sequence, code, description or f"Condition {code}", primary)


def message(
    message_id: int, hour_offset: int, row: tuple, delay_hours: int = 0
) -> tuple:
    """Build a change feed message with new state ``row``, ``hour_offset`` hours into 2026."""
    changed_at = datetime(2026, 1, 1) + timedelta(hours=hour_offset)
    return (message_id, changed_at, changed_at + timedelta(hours=delay_hours), *row)


def make_source_rows(**overrides: Sequence[tuple]) -> dict[str, Sequence[tuple]]:
    """Return valid rows for the five source tables, with optional per-table ``overrides``."""
    return {
        "facilities": [(1, "Hilltop", "North"), (2, "Riverside", "South")],
        "departments": [
            (11, 1, "Heart Care", "Inpatient", 2),
            (21, 2, "Day Unit", "Outpatient", 0),
        ],
        "patients": [make_patient("P1"), make_patient("P2", born=date(1950, 1, 1))],
        "encounters": [
            make_encounter("E1", 0, 4),
            make_encounter("E2", 10, 12),
            make_encounter("E3", 3, None, "P2", 2, 21),
        ],
        "diagnoses": [
            make_diagnosis("E1", "A1"),
            make_diagnosis("E2", "B2"),
            make_diagnosis("E3", "A1"),
        ],
        **overrides,
    }


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple]
) -> DataFrame:
    return create_literal_df(spark, rows, table.schema)


def create_table_dfs(
    spark: SparkSession, rows_by_table: RowsByTable
) -> dict[str, DataFrame]:
    return {
        name: create_table_df(spark, TABLES[name], rows_by_table[name])
        for name in rows_by_table
    }


def append_parquet_file(data_dir: Path, table: Table, rows: Iterable[tuple]) -> None:
    """Append ``rows`` to a table under ``data_dir`` as one new Parquet file."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
    pq.write_table(arrow_table, table_dir / f"{uuid4().hex}.parquet")


def write_data_dir(data_dir: Path, rows_by_table: RowsByTable) -> str:
    """Write every input table to ``data_dir``. Tables not in ``rows_by_table`` are empty."""
    for table in INPUT_TABLES:
        append_parquet_file(data_dir, table, rows_by_table.get(table.name, []))
    return str(data_dir)


def csv_record(values: Iterable, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=quoting)
    writer.writerow(
        int(value) if isinstance(value, bool) else value for value in values
    )
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_records(
    export_no: int, table_name: str, records: Sequence[str], file_id=1
) -> list[tuple]:
    """Build the export records for one CSV file. The first record is the header."""
    return [
        (export_no, table_name, file_id, record_no, text)
        for record_no, text in enumerate(records)
    ]


def make_export_records(export_no: int, rows_by_table: RowsByTable) -> list[tuple]:
    """Build export records with one CSV file per source table in ``rows_by_table``."""
    return [
        record
        for table in SOURCE_TABLES
        if table.name in rows_by_table
        for record in make_csv_records(
            export_no,
            table.name,
            [*map(csv_record, [table.columns, *rows_by_table[table.name]])],
        )
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(tuple(row) for row in (df.select(*columns or "*")).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [SPARK_TYPES.get(dtype.id, dtype.id) for dtype in relation.types]
        expected_dtypes = list(zip(relation.columns, types, strict=True))
        expected = sort_rows(relation.fetchall())
    actual = collect_sorted_rows(df)
    assert df.dtypes == expected_dtypes
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Capture the physical plans and total job count of the queries run inside the block.

    The yielded object's ``plans`` and ``jobs`` attributes are only set after the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_latest_executions() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    baseline_id = next(
        (execution.executionId() for execution in iter_latest_executions()), -1
    )
    stats = SimpleNamespace()
    yield stats
    new_executions = list(
        takewhile(
            lambda execution: execution.executionId() > baseline_id,
            iter_latest_executions(),
        )
    )
    stats.plans = [execution.physicalPlanDescription() for execution in new_executions]
    stats.jobs = sum(execution.jobs().size() for execution in new_executions)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(
    owner: type, method: str, when=lambda *args, **kwargs: True
) -> Iterator[None]:
    """Inject a crash at the first ``method`` call matching ``when``; assert the block raises."""
    original = getattr(owner, method)

    def crash_on_match(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, crash_on_match)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
