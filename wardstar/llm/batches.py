"""Running Python on Arrow batches inside tasks, a bounded amount of data at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Working arrays are many times the size of their text, and are fastest while they fit the cache.
SLICE_BYTES = 1 << 20


def slice_by_budget(sizes: np.ndarray, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows, each within ``budget`` apart from its first row."""
    cuts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // budget, prepend=-1)
    )
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(sizes)]))


def value_lengths(values: pa.Array) -> np.ndarray:
    """The length of each list, or the bytes of each string."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy()


def map_slices(
    compute: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    budget: int = SLICE_BYTES,
) -> Column:
    """Apply ``compute`` to Arrow slices of ``columns``, cut by the sizes of the first."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def on_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_budget(value_lengths(batch.field(0)), budget):
                yield compute(*batch[rows].flatten()).cast(arrow_type)

    arguments = F.struct(*(column.alias(f"_{no}") for no, column in enumerate(columns)))
    return F.arrow_udf(on_slices, result_type)(arguments)


def map_values(
    compute: Callable[..., object], result_type: str, *columns: Column
) -> Column:
    """Like :func:`map_slices`, for a function of the Python values of one row."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def on_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(compute, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return map_slices(on_rows, result_type, *columns)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of ``keys``."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    payload: str,
    row_bytes: int = 32,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by ``keys`` into slices of whole groups, with the groups' bounds.

    Many small groups are then handled in one go. A row weighs ``row_bytes`` besides its
    ``payload``. The caller must have bounded the size of a group.
    """
    unfinished = []
    for batch in batches:
        for part in slice_by_budget(value_lengths(batch[payload]) + row_bytes):
            rows = pa.concat_batches([*unfinished, batch[part]])
            starts = np.flatnonzero(run_starts(*(rows[key].to_numpy() for key in keys)))
            if len(starts) > 1:
                yield rows[: starts[-1]], starts
            unfinished = [rows[starts[-1] :]]
    for rows in unfinished:
        yield rows, np.array([0, len(rows)])
