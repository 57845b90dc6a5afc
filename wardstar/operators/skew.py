"""Operators for handling data skew, where a single key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Approximate row count at which a key is hot, provided it is among the most frequent keys.
HOT_ROWS = 10_000
MAX_HOT_KEYS = 10_000
SAMPLE_FRACTION = 0.005

SALTS = 1024
JOIN_SALTS = 64

Transform = Callable[..., DataFrame]


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the hot values of ``key``, estimated from a sample."""
    sample_counts = (
        rows.select(key).dropna().sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    frequent_keys = sample_counts.filter(F.col("count") >= HOT_ROWS * SAMPLE_FRACTION)
    return [
        row[key] for row in frequent_keys.orderBy(F.desc("count")).head(MAX_HOT_KEYS)
    ]


def route_hot_keys(
    key: str, *tables: DataFrame, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest, then union the results.

    Hot keys are detected in the first table. Both transforms must produce the same result for a
    key, so that sampling affects only how the work is distributed.
    """
    hot_values = hot_keys(tables[0], key)
    if not hot_values:
        return ordinary(*tables)
    is_hot = F.col(key).isin(hot_values)
    return ordinary(
        *(rows.filter(~is_hot | F.isnull(key)) for rows in tables)
    ).unionByName(hot(*(rows.filter(is_hot) for rows in tables)))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join to ``lookup`` so that adaptive execution can always broadcast or split on skew.

    AQE can do neither if the join reuses the partitioning of an upstream aggregate, or a downstream
    aggregate reuses the join's. The null-safe comparison prevents both. Null keys still match
    nothing.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    lookup = lookup.dropna(subset=key).withColumnsRenamed(key_aliases)
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(lookup, join_conditions, how).drop(*key_aliases.values())


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join of ``rows``, for tables that grow with the input.

    Spark chooses broadcasts by compressed size, but a broadcast is built in one JVM and needs many
    times that much memory.
    """
    return rows.hint("merge")


def salted_join(
    rows: DataFrame, right: DataFrame, key: str, *extra_keys: str
) -> DataFrame:
    """Inner equi-join with salting, for many-to-many keys where the output dominates the cost.

    The ``rows`` of a hot ``key`` are salted across many tasks, and the matching ``right`` rows are
    replicated for each salt.
    """
    num_salts = F.when(F.col(key).isin(hot_keys(rows, key)), JOIN_SALTS).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_salts))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, *extra_keys, "_salt"]).drop("_salt")


def with_group_minimum(
    rows: DataFrame, group_columns: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Add each group's minimum ``value_column`` as ``name``, salting large groups across tasks."""
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(value_column), F.lit(SALTS)))
    group_minimums = (
        salted.groupBy(*group_columns, "_salt")
        .agg(F.min(value_column).alias(name))
        .withColumn(name, F.min(name).over(Window.partitionBy(*group_columns)))
    )
    return salted.join(
        force_shuffle_join(group_minimums), [*group_columns, "_salt"]
    ).drop("_salt")
