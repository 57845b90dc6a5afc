"""Metric definitions and helpers for grouping, slicing and drill-down.

Every metric is a sum, or a ratio of two sums, of additive stay columns. Ratios are recomputed
from the sums at each grain and are never averaged.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import DATE_PARTS, date_part
from wardstar.operators.stays import StayProvider

DateRole = Literal["discharge", "admit"]


@dataclass(frozen=True)
class Metric:
    """A metric defined as the sum of ``total``, optionally divided by the sum of ``per``.

    A ratio is null when its denominator is zero or null. A sum with no non-null inputs defaults
    to ``empty``.
    """

    total: str
    per: str | None = None
    empty: int | None = 0

    @property
    def parts(self) -> tuple[str, ...]:
        return (self.total, self.per) if self.per else (self.total,)

    def aggregate(self, only: Column | None = None) -> Column:
        """Build the aggregate expression, optionally restricted to rows matching ``only``."""
        sums = [
            F.sum(column if only is None else F.when(only, F.col(column)))
            for column in self.parts
        ]
        return F.try_divide(*sums) if self.per else F.coalesce(*sums, F.lit(self.empty))


METRICS = {
    "encounter_count": Metric("encounter_count"),
    "discharge_count": Metric("discharge_count"),
    "readmission_count_30d": Metric("readmission_30d_flag"),
    "readmission_rate_30d": Metric("readmission_30d_flag", per="discharge_count"),
    "total_days": Metric("length_of_stay_days", empty=None),
    "average_length_of_stay": Metric("length_of_stay_days", per="discharge_count"),
    # Every stay has weight 1, so this differs from the average only by counting open stays.
    "weighted_length_of_stay": Metric("length_of_stay_days", per="encounter_count"),
}

# Drill-down hierarchies as (parent, child) attribute pairs.
HIERARCHIES = {
    "facility": ("region", "facility_name"),
    "department": ("department_type", "department_name"),
    "diagnosis": ("icd10_code", "diagnosis_description"),
}


@dataclass(frozen=True)
class SlicedStayProvider:
    """A stay provider filtered to rows that match a selected value in every slicer.

    Filters are applied after readmission matching, so they never change readmission flags.
    """

    stays: StayProvider
    slicers: Mapping[str, Collection]

    def select(self, *columns: str) -> DataFrame:
        df = self.stays.select(*dict.fromkeys([*columns, *self.slicers]))
        for attribute, values in self.slicers.items():
            is_selected = F.col(attribute).isin(
                [value for value in values if value is not None]
            )
            df = df.filter(
                is_selected | F.isnull(attribute) if None in values else is_selected
            )
        return df.select(*columns)


def build_aggregates(metrics: Sequence[str]) -> list[Column]:
    """Build an aliased aggregate expression for each metric."""
    return [METRICS[name].aggregate().alias(name) for name in metrics]


def get_additive_columns(metrics: Sequence[str]) -> list[str]:
    """Return the distinct additive columns required by the given metrics."""
    return list(
        dict.fromkeys(column for name in metrics for column in METRICS[name].parts)
    )


def compute_metrics(
    stays: StayProvider,
    metrics: Sequence[str],
    group_cols: Sequence[str] = (),
    date_role: DateRole = "discharge",
) -> DataFrame:
    """Compute metrics grouped by ``group_cols``, or as a single row if none are given.

    ``group_cols`` may contain stay columns or calendar attributes such as ``year_month``. Calendar
    attributes are derived from the discharge date or the admit date, depending on ``date_role``.
    """
    date_col = f"{date_role}_date"
    source_cols = [date_col if name in DATE_PARTS else name for name in group_cols]
    group_exprs = [
        date_part(date_col, name).alias(name) if name in DATE_PARTS else name
        for name in group_cols
    ]
    df = stays.select(*dict.fromkeys([*source_cols, *get_additive_columns(metrics)]))
    return df.groupBy(*group_exprs).agg(*build_aggregates(metrics))


def pre_aggregate(
    stays: StayProvider, metrics: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Sum the metrics' additive columns by ``group_cols`` for rollup to any coarser grain."""
    additive_cols = get_additive_columns(metrics)
    return (
        stays.select(*group_cols, *additive_cols)
        .groupBy(*group_cols)
        .agg(*(F.sum(column).alias(column) for column in additive_cols))
    )


def compute_breakdown(
    stays: StayProvider, metrics: Sequence[str], attributes: Mapping[str, str]
) -> DataFrame:
    """Compute metrics per attribute in a single pass, keyed by ``breakdown`` and ``member``."""
    member_structs = [
        F.struct(
            F.lit(label).alias("breakdown"), F.col(name).cast("string").alias("member")
        )
        for label, name in attributes.items()
    ]
    return (
        stays.select(*attributes.values(), *get_additive_columns(metrics))
        .select("*", F.inline(F.array(*member_structs)))
        .groupBy("breakdown", "member")
        .agg(*build_aggregates(metrics))
    )


def compute_subtotals(
    stays: StayProvider, metrics: Sequence[str], rollup_cols: Sequence[str]
) -> DataFrame:
    """Roll up metrics over ``rollup_cols``. ``drill_level`` counts the active grouping columns."""
    drill_level = F.lit(len(rollup_cols)) - F.bit_count(F.grouping_id())
    return (
        pre_aggregate(stays, metrics, rollup_cols)
        .rollup(*rollup_cols)
        .agg(drill_level.alias("drill_level"), *build_aggregates(metrics))
        .select("drill_level", *rollup_cols, *metrics)
    )


def compute_drilldown(
    stays: StayProvider,
    metrics: Sequence[str],
    hierarchies: Mapping[str, tuple[str, str]] = HIERARCHIES,
) -> DataFrame:
    """Compute total (level 0), parent (1) and child (2) metrics per hierarchy in a single pass.

    ``drill_level`` distinguishes subtotal rows from null members.
    """
    rollup_cols = ("hierarchy", "parent_member", "child_member")
    member_structs = [
        F.struct(
            *(
                expr.alias(alias)
                for expr, alias in zip(
                    (F.lit(name), F.col(parent), F.col(child)), rollup_cols
                )
            )
        )
        for name, (parent, child) in hierarchies.items()
    ]
    attributes = dict.fromkeys(name for pair in hierarchies.values() for name in pair)
    exploded_df = stays.select(*attributes, *get_additive_columns(metrics)).select(
        "*", F.inline(F.array(*member_structs))
    )
    return (
        compute_subtotals(exploded_df, metrics, rollup_cols)
        .filter(F.col("drill_level") > 0)
        .select(
            "hierarchy",
            (F.col("drill_level") - 1).alias("drill_level"),
            *rollup_cols[1:],
            *metrics,
        )
    )
