"""Table definitions: columns, maximum lengths, keys and foreign keys.

Parquet enforces none of these constraints. Readers take their schema from a table definition,
and the quality checks and CSV conversion derive their rules from it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum string length in code points."""

    name: str
    dtype: DataType
    width: int | None = None
    required: bool = True


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must reference an existing key in ``parent``."""

    column: str
    parent: Table

    @property
    def parent_column(self) -> str:
        return self.parent.surrogate or self.parent.key[0]


@dataclass(frozen=True)
class Table:
    """A table definition with a natural ``key`` and, for dimensions, a ``surrogate`` key.

    ``alternate_key`` also uniquely identifies a row. ``divided_by`` is an integer SQL expression
    that splits the stored table into partitions that are rewritten independently.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    surrogate: str | None = None
    alternate_key: tuple[str, ...] = ()
    divided_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the requested order."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def conform(
        self, df: DataFrame, column_mapping: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types.

        ``column_mapping`` supplies expressions for renamed, constant or derived columns.
        """
        df = df.withColumns(dict(column_mapping)) if column_mapping else df
        return df.select(
            *(F.col(field.name).cast(field.dtype) for field in self.fields)
        )
