"""Test the models on a holdout period and on small edge-case inputs."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    date_from_offset,
    connect_duckdb,
    create_table_df,
    create_table_dfs,
    make_source_rows,
    sort_rows,
    make_patient,
    collect_sorted_rows,
    make_encounter,
)
from wardstar.analytics.cohorts import FEATURES, cluster_patients
from wardstar.analytics.forecast import forecast_admissions
from wardstar.analytics.prediction import predict_length_of_stay, score_readmission_risk
from wardstar.catalog import ENCOUNTERS
from wardstar.operators.readmissions import READMISSION_FLAG
from wardstar.queries import analytics
from wardstar.queries.shared_sql import STAYS


def test_readmission_risk_meets_auc_and_calibration_targets_on_holdout_year(
    spark, data_dir, store
):
    scores_df = analytics.readmission_risk_model(spark, data_dir, store.root)
    expected = connect_duckdb(data_dir).sql(
        f"SELECT encounter_id, {READMISSION_FLAG} FROM {STAYS}"
        " WHERE discharge_date BETWEEN '2025-01-01' AND '2025-12-01'"
    )
    assert collect_sorted_rows(
        scores_df, "encounter_id", READMISSION_FLAG
    ) == sort_rows(expected.fetchall())

    labels, risks = np.array(collect_sorted_rows(scores_df, READMISSION_FLAG, "risk")).T
    auc = (risks[labels == 1, None] > risks[None, labels == 0]).mean()
    assert auc >= 0.65
    assert risks.mean() == pytest.approx(labels.mean(), abs=0.03)

    metadata = store.latest().notes
    assert metadata["quality"]["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert PipelineModel.load(metadata["model_path"]).stages
    assert metadata["iterations"] > 20


def test_length_of_stay_model_beats_median_baseline_on_holdout_year(
    spark, data_dir, store
):
    scores_df = analytics.length_of_stay_model(spark, data_dir, store.root)
    stays = connect_duckdb(data_dir).sql(f"FROM {STAYS}")
    holdout_stays = stays.filter("admit_date >= '2025-01-01'").select(
        "encounter_id, length_of_stay_days"
    )
    assert collect_sorted_rows(scores_df.drop("predicted_days")) == sort_rows(
        holdout_stays.fetchall()
    )

    training_stays = stays.filter(
        "discharge_date < '2025-01-01' AND length_of_stay_days >= 0"
    )
    [(median,)] = training_stays.median("length_of_stay_days").fetchall()
    completed_df = scores_df.filter("length_of_stay_days >= 0").drop("encounter_id")
    actual, predicted = np.array(collect_sorted_rows(completed_df)).T
    mae = np.abs(actual - predicted).mean()
    assert mae <= 0.8 * np.abs(actual - median).mean()
    assert store.latest().notes["quality"]["mean_absolute_error"] == pytest.approx(mae)


def test_readmission_risk_has_no_leakage_from_future_stays(spark, store):
    def score_probe_encounter(*future_encounters):
        rows_by_table = generate_edge_case_tables()
        rows_by_table["encounters"] += [
            make_encounter("probe", 600, 603),
            *future_encounters,
        ]
        tables = score_readmission_risk(
            create_table_dfs(spark, rows_by_table),
            store,
            date_from_offset(300),
            (date_from_offset(340), date_from_offset(700)),
        )
        assert all(
            0 < risk < 1 for (risk,) in collect_sorted_rows(tables["scores"], "risk")
        )
        return tables["scores"].filter("encounter_id = 'probe'").first()[1:]

    label, risk = score_probe_encounter()
    assert (label, score_probe_encounter(make_encounter("return", 610, 590))) == (
        0,
        (1, pytest.approx(risk)),
    )


def test_length_of_stay_prediction_has_no_leakage_from_discharge_date(spark, store):
    rows_by_table = generate_edge_case_tables()
    rows_by_table["encounters"] += [
        make_encounter(f"probe{end}", 600, end) for end in (590, 600, 690, None)
    ]
    scores_df = predict_length_of_stay(
        create_table_dfs(spark, rows_by_table), store, date_from_offset(600)
    )["scores"]
    predictions = [days for (days,) in collect_sorted_rows(scores_df, "predicted_days")]
    assert predictions == [predictions[0]] * 4 and predictions[0] >= 0


def test_readmission_risk_defaults_to_half_without_training_data(spark, store):
    tables = score_readmission_risk(
        create_table_dfs(spark, make_source_rows()),
        store,
        date_from_offset(-40),
        (date_from_offset(0), date_from_offset(99)),
    )
    assert collect_sorted_rows(tables["scores"]) == [
        ("E1", 1, pytest.approx(0.5)),
        ("E2", 0, pytest.approx(0.5)),
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    rows = collect_sorted_rows(analytics.admission_forecast(spark, data_dir))
    daily_admissions = connect_duckdb(data_dir).sql(
        "SELECT (facility_id, admit_date), count(*) FROM encounters GROUP BY ALL"
    )
    counts = dict(daily_admissions.fetchall())
    facilities = {
        facility for facility, admit_date in counts if admit_date <= date(2025, 12, 3)
    }
    forecast_keys = [
        (facility, date(2025, 12, day))
        for facility in sorted(facilities)
        for day in range(4, 32)
    ]
    assert [row[:3] for row in rows] == [
        (*key, counts.get(key, 0)) for key in forecast_keys
    ]

    actual, predicted = np.array([row[2:] for row in rows]).T
    baseline = [
        counts.get((facility, forecast_date - timedelta(364)), 0)
        for facility, forecast_date in forecast_keys
    ]
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert np.linalg.norm(actual - predicted) <= 0.9 * np.linalg.norm(actual - baseline)


def test_forecast_learns_weekly_seasonality_and_ignores_data_after_cutoff(spark):
    admit_offsets = [
        offset for offset in range(-139, 1) if offset % 7 for _ in range(20)
    ]
    training_encounters = [
        make_encounter(f"E{i}", offset, None) for i, offset in enumerate(admit_offsets)
    ]
    future_encounters = [
        make_encounter(f"F{i}", 1, None, facility=1 + i % 2) for i in range(200)
    ]
    rows = collect_sorted_rows(
        forecast_admissions(
            create_table_df(spark, ENCOUNTERS, training_encounters + future_encounters),
            date_from_offset(0),
            horizon=7,
        )
    )
    assert [row[:3] for row in rows] == [
        (1, date_from_offset(offset), 100 * (offset == 1)) for offset in range(1, 8)
    ]
    assert [row[3] for row in rows] == pytest.approx([20] * 6 + [0], abs=2.5)


def test_cohorts_explain_most_of_the_variance(spark, data_dir, store):
    cohorts_df = analytics.patient_cohort_clusters(spark, data_dir, store.root)
    expected = connect_duckdb(data_dir).sql("""
        SELECT patient_id, count(*), sum(greatest(discharge_date - admit_date, 0)),
            (
                SELECT count(DISTINCT icd10_code)
                FROM diagnoses JOIN encounters e USING (encounter_id)
                WHERE e.patient_id = p.patient_id
            ),
            least(greatest(year(max(admit_date)) - year(birth_date), 0), 100)
        FROM patients p JOIN encounters USING (patient_id) GROUP BY patient_id, birth_date
        """)
    assert collect_sorted_rows(cohorts_df.drop("cohort_id")) == sort_rows(
        expected.fetchall()
    )

    matrix = np.array(collect_sorted_rows(cohorts_df, *FEATURES, "cohort_id"))
    features, labels = (
        np.column_stack([np.log1p(matrix[:, :3]), matrix[:, 3]]),
        matrix[:, 4],
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [features[labels == label] for label in range(6)]
    assert (
        sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
        <= 0.4 * features.size
    )
    summary = collect_sorted_rows(
        store.latest()["cohort_summary"], "cohort_id", "patients"
    )
    assert summary == list(enumerate(map(len, clusters)))


def test_patients_with_identical_features_form_one_cohort(spark, store):
    rows_by_table = make_source_rows(
        patients=[make_patient("P1"), make_patient("P2"), make_patient("P3")],
        encounters=[
            make_encounter("E1", 0, None),
            make_encounter("E2", 5, 2, "P2"),
            make_encounter("E3", 0, 1, "P9"),
        ],
        diagnoses=[],
    )
    assert collect_sorted_rows(
        cluster_patients(create_table_dfs(spark, rows_by_table), store)[
            "patient_cohorts"
        ]
    ) == [
        ("P1", 1, 0, 0, 45, 0),
        ("P2", 1, 0, 0, 45, 0),
    ]
