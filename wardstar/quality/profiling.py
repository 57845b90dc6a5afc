"""Table profiling: null counts, cardinalities, candidate keys and candidate joins."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.rules import any_of
from wardstar.functions.sketches import distinct_sketch
from wardstar.operators.frames import count_table_rows, create_literal_df, union_frames
from wardstar.operators.grouping import aggregate_in_parts
from wardstar.schema import TEXT, Table
from wardstar.session import map_concurrently
from wardstar.sources.store import Snapshot, TableStore

# Candidate composite keys, tested in addition to each individual column.
KEY_CANDIDATES = {
    "departments": [("facility_id", "department_name")],
    "patients": [("birth_date", "gender", "zip_code")],
    "encounters": [("patient_id", "admit_date")],
    "diagnoses": [
        ("encounter_id", "diagnosis_sequence"),
        ("encounter_id", "icd10_code"),
    ],
}

# Candidate keys up to this estimated cardinality share one aggregation, reduced before the shuffle.
LOW_CARDINALITY_THRESHOLD = 100_000


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``empty_count`` for each table and column."""
    return union_frames(
        _aggregate_to_rows(
            df,
            (
                {
                    "table_name": F.lit(table_name),
                    "column_name": F.lit(field.name),
                    "row_count": F.count("*"),
                    "null_count": F.count_if(F.isnull(field.name)),
                    "empty_count": F.count_if(
                        F.col(field.name) == ""
                        if field.dataType == TEXT
                        else F.lit(False)
                    ),
                }
                for field in df.schema
            ),
        )
        for table_name, df in tables.items()
    )


def publish_profile(
    tables: Mapping[str, DataFrame], table_defs: Iterable[Table], store: TableStore
) -> Snapshot:
    """Publish ``column_profile``, and ``table_profile`` with one JSON document per table."""
    keys_df = create_literal_df(
        store.spark,
        [(table.name, table.key, _foreign_key_targets(table)) for table in table_defs],
        "table_name string, primary_key array<string>, foreign_keys map<string, string>",
    )
    column_stats = F.array_sort(
        F.collect_list(F.struct("column_name", "null_count", "empty_count"))
    )
    draft = store.begin()
    draft.replace("column_profile", profile_columns(tables))
    by_table = draft["column_profile"].groupBy("table_name", "row_count")
    profile_df = by_table.agg(column_stats.alias("columns")).join(
        keys_df, "table_name", "left"
    )
    draft.replace("table_profile", profile_df, "json")
    return draft.publish()


def estimate_cardinalities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact ``non_null_count`` and a ``distinct_estimate`` for each table and column."""
    return union_frames(
        _aggregate_to_rows(
            df,
            (
                {
                    "table_name": F.lit(table_name),
                    "column_name": F.lit(name),
                    "non_null_count": F.count(name),
                    "distinct_estimate": F.hll_sketch_estimate(distinct_sketch(name)),
                }
                for name in df.columns
            ),
        )
        for table_name, df in tables.items()
    )


def profile_candidate_keys(
    tables: Mapping[str, DataFrame],
    composite_keys: Mapping[str, Sequence[Sequence[str]]] = KEY_CANDIDATES,
) -> DataFrame:
    """Check whether each column and each of a table's ``composite_keys`` is unique and non-null."""

    def profile_table(name: str) -> DataFrame:
        df = tables[name]
        candidates = [
            *([column] for column in df.columns),
            *composite_keys.get(name, ()),
        ]
        return _compute_key_stats(df, candidates).select(
            F.lit(name).alias("table_name"), "*"
        )

    key_stats = union_frames(
        map_concurrently(
            next(iter(tables.values())).sparkSession, profile_table, tables
        )
    )
    return key_stats.withColumn(
        "is_key", F.col("distinct_values") == F.col("row_count")
    )


def _compute_key_stats(df: DataFrame, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """Compute exact counts per candidate key. Estimates only select the aggregation strategy."""
    estimates = (
        F.approx_count_distinct(F.xxhash64(*columns), 0.2) for columns in candidates
    )
    row_count, *cardinalities = df.agg(F.count("*"), *estimates).first()

    def build_aggregates(
        columns: Sequence[str], weight: Column, distinct_count: Column
    ) -> dict[str, Column]:
        return {
            "column_names": F.lit(",".join(columns)),
            "row_count": F.zeroifnull(F.sum(weight)),
            "null_rows": F.zeroifnull(
                F.sum(F.when(any_of(map(F.isnull, columns)), weight))
            ),
            "distinct_values": distinct_count,
        }

    def profile_high_cardinality(columns: Sequence[str]) -> DataFrame:
        key_counts = aggregate_in_parts(
            df, columns, [F.count("*").alias("_rows")], row_count
        )
        distinct_count = F.count_if(~any_of(map(F.isnull, columns)))
        return _aggregate_to_rows(
            key_counts, [build_aggregates(columns, F.col("_rows"), distinct_count)]
        )

    high_cardinality_keys = [
        columns
        for columns, count in zip(candidates, cardinalities, strict=True)
        if count > LOW_CARDINALITY_THRESHOLD
    ]
    low_cardinality_aggs = [
        build_aggregates(columns, F.lit(1), F.count_distinct(*columns))
        for columns in candidates
        if columns not in high_cardinality_keys
    ]
    return union_frames(
        [
            *map(profile_high_cardinality, high_cardinality_keys),
            *(
                [_aggregate_to_rows(df, low_cardinality_aggs)]
                if low_cardinality_aggs
                else []
            ),
        ]
    )


def profile_candidate_joins(
    tables: Mapping[str, DataFrame], suffix: str = "_id"
) -> DataFrame:
    """Return the join match rate and fan-out for each pair of tables sharing an id column.

    No join is executed. The statistics are derived from per-table row counts for each key value.
    """
    tables_by_column = defaultdict(list)
    row_counts = count_table_rows(tables)
    for table_name, df in tables.items():
        for column in df.columns:
            tables_by_column[column].append(table_name)
    return union_frames(
        _compute_join_stats(
            {table_name: tables[table_name] for table_name in table_names},
            column,
            row_counts,
        )
        for column, table_names in tables_by_column.items()
        if column.endswith(suffix) and len(table_names) > 1
    )


def _compute_join_stats(
    tables: Mapping[str, DataFrame], join_key: str, row_counts: Mapping[str, int]
) -> DataFrame:
    keys_df = union_frames(
        df.select(join_key, F.lit(table_no).alias("table_no"))
        for table_no, df in enumerate(tables.values())
    )
    aggregates = [
        F.count_if(F.col("table_no") == no).alias(name)
        for no, name in enumerate(tables)
    ]
    key_counts = aggregate_in_parts(
        keys_df, [join_key], aggregates, sum(row_counts[name] for name in tables)
    )

    def build_aggregates(left: str, right: str) -> dict[str, Column]:
        is_match = F.isnotnull(join_key) & (F.col(left) > 0) & (F.col(right) > 0)
        matched_rows = F.zeroifnull(F.sum(F.when(is_match, F.col(left))))
        return {
            "left_table": F.lit(left),
            "right_table": F.lit(right),
            "column_name": F.lit(join_key),
            "left_rows": F.zeroifnull(F.sum(left)),
            "matched_rows": matched_rows,
            "match_rate": F.try_divide(matched_rows, F.sum(left)),
            "joined_rows": F.zeroifnull(
                F.sum(F.when(is_match, F.col(left) * F.col(right)))
            ),
            "max_fan_out": F.zeroifnull(F.max(F.when(is_match, F.col(right)))),
        }

    return _aggregate_to_rows(
        key_counts,
        (build_aggregates(left, right) for left, right in permutations(tables, 2)),
    )


def _aggregate_to_rows(
    df: DataFrame, aggregate_sets: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per set of named aggregates, computed in a single pass over ``df``."""
    structs = (
        F.struct(*(expr.alias(name) for name, expr in aggs.items()))
        for aggs in aggregate_sets
    )
    return df.agg(F.array(*structs).alias("results")).select(F.inline("results"))


def _foreign_key_targets(table: Table) -> dict[str, str]:
    return {
        fk.column: f"{fk.parent.name}.{fk.parent_column}" for fk in table.foreign_keys
    }
