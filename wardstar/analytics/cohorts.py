"""Cluster patients into cohorts by age, hospital utilisation and disease burden."""

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.analytics.prediction import UNLIMITED_ITERATIONS
from wardstar.functions.dates import length_of_stay
from wardstar.sources.scratch import stage
from wardstar.sources.store import Snapshot, TableStore

FEATURES = ("encounter_count", "total_days", "code_count", "age_years")
MAX_AGE = 100

# K-means has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 1e-3


def build_patient_features(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``FEATURES`` for each patient with at least one encounter.

    Open stays and stays with a negative length do not contribute to ``total_days``.
    """
    encounters = sources["encounters"]
    utilisation = encounters.groupBy("patient_id").agg(
        F.count("*").alias("encounter_count"),
        F.sum(F.greatest(length_of_stay(), F.lit(0))).alias("total_days"),
        F.max("admit_date").alias("last_admit_date"),
    )
    code_counts = (
        encounters.join(sources["diagnoses"], "encounter_id")
        .groupBy("patient_id")
        .agg(F.count_distinct("icd10_code").alias("code_count"))
    )
    age = F.year("last_admit_date") - F.year("birth_date")
    return (
        utilisation.join(sources["patients"], "patient_id")
        .join(code_counts, "patient_id", "left")
        .fillna(0, "code_count")
        .withColumn("age_years", F.least(F.greatest(age, F.lit(0)), F.lit(MAX_AGE)))
        .select("patient_id", *FEATURES)
    )


def cluster_patients(
    sources: Mapping[str, DataFrame],
    store: TableStore,
    num_cohorts: int = 6,
    seed: int = 0,
) -> Snapshot:
    """Publish each patient's ``cohort_id`` in ``patient_cohorts``, and a ``cohort_summary``.

    The number of k-means ``iterations`` is recorded in the snapshot's ``notes``.
    """
    draft = store.begin()
    assignments, iterations = _with_cohort(
        stage(build_patient_features(sources)), num_cohorts, seed
    )
    draft.replace("patient_cohorts", assignments)
    mean_exprs = (F.avg(name).alias(f"mean_{name}") for name in FEATURES)
    by_cohort = draft["patient_cohorts"].groupBy("cohort_id")
    draft.replace(
        "cohort_summary", by_cohort.agg(F.count("*").alias("patients"), *mean_exprs)
    )
    return draft.publish(iterations=iterations)


def _with_cohort(
    patients: DataFrame, num_cohorts: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the patients with a k-means ``cohort_id``, and the iteration count.

    The model is fitted on distinct feature rows weighted by count, as there are far fewer of these
    than patients.
    """
    weighted_points = stage(patients.groupBy(*FEATURES).count())
    if len(weighted_points.head(2)) < 2:
        return patients.withColumn("cohort_id", F.lit(0)), 0
    feature_vector = _standardise_features(patients).alias("features")
    kmeans = KMeans(
        k=num_cohorts, seed=seed, weightCol="count", predictionCol="cohort_id"
    )
    kmeans.setParams(tol=TOLERANCE, maxIter=UNLIMITED_ITERATIONS)
    model = kmeans.fit(weighted_points.select(feature_vector, "count"))
    return (
        model.transform(patients.select("*", feature_vector)).drop("features"),
        model.summary.numIter,
    )


def _standardise_features(patients: DataFrame) -> Column:
    """Build a feature vector with zero mean and unit variance, log-transforming all but age first."""
    features = [
        F.col(name) if name == "age_years" else F.log1p(name) for name in FEATURES
    ]
    stats = patients.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    )
    return array_to_vector(F.array(*scaled))
