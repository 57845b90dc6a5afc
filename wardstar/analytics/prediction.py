"""Encounter-level models for readmission risk and length of stay.

Both are linear models over hashed categorical and bucketed numeric features, so unseen codes need
no special handling. Each is trained on an earlier period and evaluated on a later one. Each job
publishes a ``scores`` table and records the ``model_path``, training ``iterations`` and evaluation
metrics (``quality``) in the snapshot's ``notes``.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.operators.frames import create_literal_df
from wardstar.operators.readmissions import READMISSION_FLAG, with_patient_history
from wardstar.operators.stays import SourceStayProvider
from wardstar.sources.scratch import stage
from wardstar.sources.store import Draft, Snapshot, TableStore

log = logging.getLogger(__name__)

NUM_HASHED_FEATURES = 1 << 15

# Train until the objective's relative improvement falls below this, with no iteration limit.
TOLERANCE = 1e-5
UNLIMITED_ITERATIONS = 2**31 - 1

# L2 (ridge) regularisation strength, expressed as an equivalent number of training rows.
PENALTY_ROWS = 8

_ADMISSION_CATEGORIES = (
    "facility_id",
    "department_name",
    "department_type",
    "admission_type",
    "insurance_type",
    "icd10_code",
)


def score_readmission_risk(
    sources: Mapping[str, DataFrame],
    store: TableStore,
    train_until: date,
    scoring_period: tuple[date, date],
) -> Snapshot:
    """Train on discharges through ``train_until`` and score readmission risk in ``scoring_period``.

    Leave a gap of one readmission window between the two periods to avoid label leakage.
    """
    diagnosis_counts = (
        sources["diagnoses"]
        .groupBy("encounter_id")
        .agg(F.count("*").alias("diagnoses"))
    )
    discharge_features = {
        "disposition": F.col("discharge_disposition"),
        "length": _log2_bucket(F.col("length_of_stay_days")),
        "diagnoses": _log2_bucket(F.col("diagnoses")),
    }
    discharge_date = F.col("discharge_date")
    discharges = stage(
        _stays_with_history(sources, "discharge_disposition", READMISSION_FLAG)
        .filter(
            (discharge_date <= train_until) | discharge_date.between(*scoring_period)
        )
        .join(diagnosis_counts, "encounter_id", "left")
        .select(
            "encounter_id",
            discharge_date,
            READMISSION_FLAG,
            _to_feature_tokens(_admission_features() | discharge_features),
        )
    )
    train_df = discharges.filter(discharge_date <= train_until).withColumn(
        "label", F.col(READMISSION_FLAG)
    )
    draft = store.begin()
    model = _save_and_reload_model(
        draft, _fit(LogisticRegression(), train_df, prior_labels=(0.0, 1.0))
    )
    scores = model.transform(
        discharges.filter(discharge_date.between(*scoring_period))
    ).select(
        "encounter_id",
        READMISSION_FLAG,
        vector_to_array(F.col("probability"))[1].alias("risk"),
    )
    draft.replace("scores", scores)
    return _publish(draft, _evaluate_risk_scores(draft["scores"]))


def predict_length_of_stay(
    sources: Mapping[str, DataFrame], store: TableStore, scoring_start: date
) -> Snapshot:
    """Train on stays discharged before ``scoring_start`` and score those admitted on or after it.

    The target is log-transformed, so predictions reflect a typical length of stay and are not
    skewed by the few stays that last months.
    """
    los_days = F.col("length_of_stay_days")
    stays = stage(
        _stays_with_history(sources).select(
            "encounter_id",
            "admit_date",
            "discharge_date",
            los_days,
            _to_feature_tokens(_admission_features()),
        )
    )
    train_df = stays.filter((F.col("discharge_date") < scoring_start) & (los_days >= 0))
    labelled_df = train_df.withColumn("label", F.log1p(los_days))
    draft = store.begin()
    model = _save_and_reload_model(
        draft, _fit(LinearRegression(), labelled_df, prior_labels=(0.0, 2.0))
    )
    scores = model.transform(stays.filter(F.col("admit_date") >= scoring_start)).select(
        "encounter_id",
        los_days,
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_days"),
    )
    draft.replace("scores", scores)
    train_median = train_df.agg(F.median(los_days)).first()[0]
    metrics = (
        draft["scores"]
        .filter(los_days >= 0)
        .agg(
            F.count("*").alias("completed_stays"),
            F.avg(F.abs(los_days - F.col("predicted_days"))).alias(
                "mean_absolute_error"
            ),
            F.avg(F.abs(los_days - F.lit(train_median))).alias(
                "error_of_training_median"
            ),
        )
    )
    return _publish(draft, metrics.first().asDict())


def _stays_with_history(
    sources: Mapping[str, DataFrame], *extra_cols: str
) -> DataFrame:
    stays = SourceStayProvider(
        {**sources, "encounters": with_patient_history(sources["encounters"])}
    )
    return stays.select(
        "encounter_id",
        "admit_date",
        "discharge_date",
        "length_of_stay_days",
        "age_at_admit",
        "recent_stays",
        "days_at_home",
        *_ADMISSION_CATEGORIES,
        *extra_cols,
    )


def _admission_features() -> dict[str, Column]:
    return {name: F.col(name) for name in _ADMISSION_CATEGORIES} | {
        "decade": F.floor(F.col("age_at_admit") / 10),
        "weekday": F.dayofweek("admit_date"),
        "recent_stays": _log2_bucket(F.col("recent_stays")),
        "days_at_home": _log2_bucket(F.col("days_at_home")),
    }


def _log2_bucket(value: Column) -> Column:
    """Return the log2 bucket: 0 for null or <= 0, 1 for 1-2, 2 for 3-6, 3 for 7-14 and so on."""
    return F.floor(F.log2(F.greatest(value, F.lit(0)) + 1))


def _to_feature_tokens(features: Mapping[str, Column]) -> Column:
    tokens = (F.concat_ws("=", F.lit(name), value) for name, value in features.items())
    return F.array(*tokens).alias("traits")


def _fit(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    prior_labels: Sequence[float],
) -> PipelineModel:
    """Fit a model that predicts ``label`` from the hashed feature tokens in ``traits``.

    One featureless row is added per prior label, so fitting works even on an empty training set.
    """
    prior_df = create_literal_df(
        train_df.sparkSession,
        [(label, []) for label in prior_labels],
        "label double, traits array<string>",
    )
    train_df = train_df.select("label", "traits").union(prior_df)
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    estimator.setParams(
        regParam=PENALTY_ROWS / train_df.count(),
        standardization=False,
        tol=TOLERANCE,
        maxIter=UNLIMITED_ITERATIONS,
    )
    return PipelineModel([hashing_tf, estimator.fit(hashing_tf.transform(train_df))])


def _save_and_reload_model(draft: Draft, model: PipelineModel) -> PipelineModel:
    """Save and reload the model so that scoring uses the persisted version.

    Reloading also drops the training summary, which references the SparkSession and cannot be
    serialised to tasks.
    """
    path = draft.notes["model_path"] = f"{draft.store.root}/_models/{uuid4().hex}"
    draft.notes["iterations"] = model.stages[-1].summary.totalIterations
    model.save(path)
    return PipelineModel.load(path)


def _publish(draft: Draft, metrics: dict[str, float | None]) -> Snapshot:
    log.info("Quality on the scored period: %s", metrics)
    return draft.publish(quality=metrics)


def _evaluate_risk_scores(scores: DataFrame) -> dict[str, float | None]:
    metrics = scores.agg(
        F.count("*").alias("discharges"),
        F.avg(READMISSION_FLAG).alias("readmission_rate"),
        F.avg("risk").alias("mean_risk"),
    ).first()
    auc = None
    if 0 < (metrics.readmission_rate or 0) < 1:
        # Round to three decimals so the evaluator sorts at most about 1,000 distinct scores.
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="risk", labelCol=READMISSION_FLAG
        )
        auc = evaluator.evaluate(scores.withColumn("risk", F.round("risk", 3)))
    return {**metrics.asDict(), "area_under_roc": auc}
