"""Non-additive metrics: distinct patient counts and length-of-stay percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import length_of_stay, year_month
from wardstar.functions.sketches import distinct_sketch
from wardstar.operators.frames import create_literal_df
from wardstar.operators.stays import filter_discharged


def estimate_distinct_patients(encounters: DataFrame) -> DataFrame:
    """Estimate distinct patients per facility and admission month; null keys denote totals.

    HyperLogLog sketches are built once at the finest grain and merged to produce the totals.
    """
    return (
        encounters.groupBy("facility_id", F.trunc("admit_date", "month").alias("month"))
        .agg(
            F.count("*").alias("stays"), distinct_sketch("patient_id").alias("patients")
        )
        .withColumn("admit_month", year_month("month"))
        .transform(_with_zero_count_row)
        .cube("facility_id", "admit_month")
        .agg(
            F.sum("stays").alias("encounter_count"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
                "distinct_patients"
            ),
        )
        .filter((F.col("encounter_count") > 0) | (F.grouping_id() == 0b11))
    )


def length_of_stay_percentiles(
    encounters: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute length-of-stay percentiles per department and overall (null ``department_id``).

    Lengths are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    department_window = Window.partitionBy("department_id")
    histogram = (
        filter_discharged(encounters)
        .select(
            "department_id", length_of_stay().alias("days"), F.lit(1).alias("stays")
        )
        .transform(_with_zero_count_row)
        .groupingSets([["department_id", "days"], ["days"]], "department_id", "days")
        .agg(F.sum("stays").alias("stays"))
        .withColumn("so_far", F.sum("stays").over(department_window.orderBy("days")))
        .withColumn("total", F.sum("stays").over(department_window))
    )

    def build_percentile_expr(percentile: int) -> Column:
        reaches_percentile = F.col("so_far") * 100 >= F.col("total") * percentile
        return F.min(F.when(reaches_percentile, F.col("days"))).alias(
            f"p{percentile}_days"
        )

    return histogram.groupBy("department_id").agg(
        F.sum("stays").alias("discharge_count"),
        *map(build_percentile_expr, percentiles),
    )


def _with_zero_count_row(cells: DataFrame) -> DataFrame:
    """Append a row with zero ``stays``, as Spark's grouping sets emit no total for empty input."""
    zero_count_df = create_literal_df(cells.sparkSession, [(0,)], "stays long")
    return cells.unionByName(zero_count_df, allowMissingColumns=True)
