"""Case-mix adjustment: compare facilities while controlling for diagnosis and patient age."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from wardstar.operators.frames import create_literal_df
from wardstar.operators.stays import StayProvider
from wardstar.reporting.metrics import compute_metrics
from wardstar.sources.scratch import stage

RIDGE_PENALTY = 10.0

# Factors with few levels regardless of data volume. Diagnosis codes are high-cardinality.
_LOW_CARDINALITY_FACTORS = ("facility_id", "department_name", "age_group")


def risk_adjusted_readmissions(stays: StayProvider) -> DataFrame:
    """Compute observed and expected readmissions, and their ratio, for each facility.

    Expected counts use indirect standardisation: the network-wide rate for each diagnosis code and
    age group is applied to the facility's discharges in that stratum.
    """
    discharges = F.col("discharge_count")
    readmissions = F.col("readmission_count_30d")
    aggregates = compute_metrics(
        stays,
        ["discharge_count", "readmission_count_30d"],
        ["icd10_code", "age_group", "facility_id"],
    ).filter(discharges > 0)
    stratum_window = Window.partitionBy("icd10_code", "age_group")
    stratum_rate = F.sum(readmissions).over(stratum_window) / F.sum(discharges).over(
        stratum_window
    )
    return (
        aggregates.withColumn("expected", discharges * stratum_rate)
        .groupBy("facility_id")
        .agg(
            F.sum(discharges).alias("discharge_count"),
            F.sum(readmissions).alias("observed_readmissions"),
            F.sum("expected").alias("expected_readmissions"),
        )
        .withColumn(
            "observed_to_expected",
            F.try_divide("observed_readmissions", "expected_readmissions"),
        )
    )


def length_of_stay_effects(
    stays: StayProvider, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate ``adjusted_days`` for each facility, department name, primary code and age group.

    Length of stay is modelled as the overall mean plus one effect per factor, fitted by ridge
    regression. The normal equations are solved exactly. Every stay has one code, so the code block
    is diagonal and can be eliminated in Spark. The reduced system (the Schur complement) is solved
    on the driver, with one unknown per facility, department name and age group.
    """
    aggregates = stage(
        compute_metrics(
            stays,
            ["discharge_count", "total_days"],
            [*_LOW_CARDINALITY_FACTORS, "icd10_code"],
        )
        .filter(F.col("discharge_count") > 0)
        .withColumns(
            {
                factor: F.col(factor).cast("string")
                for factor in _LOW_CARDINALITY_FACTORS
            }
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("discharge_count", "total_days")]
    unpivoted = aggregates.unpivot(
        ["icd10_code", "discharge_count", "total_days"], None, "factor", "member"
    )
    levels = unpivoted.groupBy("factor", "member").agg(*sum_exprs).collect()
    schema = (
        "factor string, member string, discharge_count bigint, adjusted_days double"
    )
    if not levels:
        return create_literal_df(aggregates.sparkSession, [], schema)

    mean_days = sum(row.total_days for row in levels) / sum(
        row.discharge_count for row in levels
    )
    aggregates = _with_level_indices(aggregates, levels)
    code_equations = stage(
        _build_code_equations(aggregates, len(levels), mean_days, penalty)
    )

    residuals = [row.total_days - mean_days * row.discharge_count for row in levels]
    system = (
        np.column_stack(
            [_compute_cooccurrence_matrix(aggregates, len(levels)), residuals]
        )
        - _compute_gramian(code_equations)[:-1]
    )
    effects = np.linalg.solve(
        system[:, :-1] + penalty * np.eye(len(levels)), system[:, -1]
    )

    terms = F.zip_with("equation", F.lit(np.append(-effects, 1.0)), lambda a, b: a * b)
    code_effect = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x) / F.col(
        "scale"
    )
    level_rows = [
        (*row[:3], mean_days + effect)
        for row, effect in zip(levels, effects, strict=True)
    ]
    return create_literal_df(aggregates.sparkSession, level_rows, schema).union(
        code_equations.select(
            F.lit("icd10_code"),
            "icd10_code",
            "discharge_count",
            mean_days + code_effect,
        )
    )


def _with_level_indices(aggregates: DataFrame, levels: list[Row]) -> DataFrame:
    """Add ``unknowns``, the indices in ``levels`` of each row's low-cardinality factor values."""
    for factor in _LOW_CARDINALITY_FACTORS:
        level_indices = [
            (row.member, index)
            for index, row in enumerate(levels)
            if row.factor == factor
        ]
        schema = f"{factor} string, {factor}_place int"
        aggregates = aggregates.join(
            create_literal_df(aggregates.sparkSession, level_indices, schema), factor
        )
    return aggregates.withColumn(
        "unknowns", F.array(*(f"{factor}_place" for factor in _LOW_CARDINALITY_FACTORS))
    )


def _compute_cooccurrence_matrix(aggregates: DataFrame, num_levels: int) -> np.ndarray:
    """Count the discharges shared by each pair of low-cardinality factor levels."""
    cooccurrence = np.zeros((num_levels, num_levels))
    for level_indices, discharges in (
        aggregates.groupBy("unknowns").sum("discharge_count").collect()
    ):
        cooccurrence[np.ix_(level_indices, level_indices)] += discharges
    return cooccurrence


def _build_code_equations(
    aggregates: DataFrame, num_levels: int, mean_days: float, penalty: float
) -> DataFrame:
    """Build the scaled normal ``equation`` for each diagnosis code.

    The array holds the code's discharge count for each low-cardinality level, followed by its
    summed residual. All entries are divided by ``scale``, the square root of its diagonal entry.
    """
    num_factors = len(_LOW_CARDINALITY_FACTORS)
    code_stats = (
        aggregates.withColumn("unknown", F.explode("unknowns"))
        .groupBy("icd10_code", "unknown")
        .agg(
            F.sum("discharge_count").alias("discharges"),
            F.sum("total_days").alias("days"),
        )
        .groupBy("icd10_code")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("unknown", "discharges"))).alias(
                "shared"
            ),
            (F.sum("discharges") / num_factors).cast("long").alias("discharge_count"),
            ((F.sum("days") - mean_days * F.sum("discharges")) / num_factors).alias(
                "residual"
            ),
        )
        .withColumn("scale", F.sqrt(F.col("discharge_count") + penalty))
    )
    level_indices = F.sequence(F.lit(0), F.lit(num_levels - 1))
    scaled_counts = F.transform(
        level_indices,
        lambda index: F.zeroifnull(F.col("shared")[index]) / F.col("scale"),
    )
    equation = F.array_append(scaled_counts, F.col("residual") / F.col("scale"))
    return code_stats.select(
        "icd10_code", "discharge_count", "scale", equation.alias("equation")
    )


def _compute_gramian(code_equations: DataFrame) -> np.ndarray:
    """Compute the Gramian (sum of outer products) of the equation vectors on the executors."""
    vectors = code_equations.select(
        array_to_vector(F.col("equation")).alias("equation")
    )
    return (
        RowMatrix(MLUtils.convertVectorColumnsFromML(vectors))
        .computeGramianMatrix()
        .toArray()
    )
