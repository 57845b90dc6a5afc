"""Row-level validation rules derived from a table's schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.schema import TEXT, Table


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true. The result is never null, and false for empty input."""
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    names = (F.when(condition, name) for name, condition in conditions.items())
    return F.array_compact(F.array(*names).cast("array<string>"))


def missing_values(table: Table) -> dict[str, Column]:
    """Map each required column to a condition that is true when it is null."""
    return {
        field.name: F.isnull(field.name) for field in table.fields if field.required
    }


def overlong_values(table: Table) -> dict[str, Column]:
    """Map each length-limited column to a check for exceeding its width in code points."""
    return {
        field.name: F.length(field.name) > field.width
        for field in table.fields
        if field.width
    }


def is_valid_row(table: Table) -> Column:
    """Check whether a row satisfies all not-null and maximum length constraints."""
    return ~any_of([*missing_values(table).values(), *overlong_values(table).values()])


def validation_errors(table: Table) -> Column:
    """Why a row isn't sound, such as ``['not_null:mrn', 'too_long:gender']``."""
    return matching_condition_names(
        {f"not_null:{name}": is_null for name, is_null in missing_values(table).items()}
        | {
            f"too_long:{name}": is_too_long
            for name, is_too_long in overlong_values(table).items()
        }
    )


def uniform_key(table: Table, columns: Sequence[str]) -> list[Column]:
    """Normalize a key (at most one string and one number) so tables can share an aggregation."""
    columns_by_is_text = {
        field.dtype == TEXT: F.col(field.name) for field in table.pick(*columns)
    }
    if len(columns_by_is_text) < len(columns):
        raise ValueError(f"The key {columns} of {table.name} has two columns of a kind")
    return [
        columns_by_is_text.get(True, F.lit("")).alias("key_text"),
        columns_by_is_text.get(False, F.lit(0)).cast("long").alias("key_number"),
    ]
