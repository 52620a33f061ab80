"""Check models for holdout performance, label leakage and edge-case handling."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from firstrung.jobs import JOBS
from firstrung.plans.employers.segments import employer_segments
from firstrung.plans.predictions.applicants import (
    learn_ghost_risk,
    learn_missing_applicants,
)
from firstrung.plans.predictions.forecast import forecast_daily_postings
from firstrung.plans.predictions.from_text import (
    learn_missed_tech_roles,
    learn_missing_seniority,
)
from tests.awkward import generate_edge_case_tables
from tests.results import run_reference_sql, collect_sorted_rows, select_from_reference
from tests.tables import to_epoch_millis, make_posting

HOLDOUT_PREDICATE = "(job_id IS NULL OR job_id % 5 = 0)"

# Per model: a predicate for its output rows, and holdout overrides that must not affect predictions.
MODELS = {
    "learn_missing_seniority": (
        f"is_tech AND ({HOLDOUT_PREDICATE} OR NOT is_known)",
        {"formatted_experience_level": "Director"},
    ),
    "learn_missing_applicants": (
        f"is_tech AND ({HOLDOUT_PREDICATE} OR (applicant_count >= 0) IS NOT TRUE)",
        {"applies": 900.0},
    ),
    "learn_ghost_risk": (
        f"is_tech AND ({HOLDOUT_PREDICATE} OR applicant_count IS NULL)",
        {"applies": 900.0, "views": 9000.0},
    ),
    "learn_missed_tech_roles": ("is_dated", {"title": "Nurse"}),
}


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.astype(bool)
    return (scores.rank()[positives].mean() - (positives.sum() + 1) / 2) / (
        ~positives
    ).sum()


def test_seniority_model_beats_majority_class_baseline(spark, sample_dir):
    holdout_pdf = to_pandas(learn_missing_seniority(spark, sample_dir)).query(
        "is_holdout"
    )
    accuracy = (holdout_pdf.predicted_category == holdout_pdf.seniority_category).mean()
    assert accuracy > (holdout_pdf.seniority_category == "Mid Level").mean() + 0.12


def test_tech_scores_meet_auc_threshold_and_are_calibrated(spark, sample_dir):
    holdout_pdf = to_pandas(learn_missed_tech_roles(spark, sample_dir)).query(
        "is_holdout"
    )
    assert area_under_roc(holdout_pdf.is_tech_role, holdout_pdf.tech_score) >= 0.85
    for _, bin_pdf in holdout_pdf.groupby(holdout_pdf.tech_score > 0.5):
        assert bin_pdf.tech_score.mean() == pytest.approx(
            bin_pdf.is_tech_role.mean(), abs=0.05
        )


def test_applicant_model_beats_mean_baseline(spark, sample_dir):
    holdout_pdf = to_pandas(learn_missing_applicants(spark, sample_dir)).query(
        "is_holdout"
    )
    actual = np.log1p(holdout_pdf.applicant_count)
    predicted = np.log1p(holdout_pdf.predicted_applicants)
    assert math.sqrt(((actual - predicted) ** 2).mean()) <= 0.6 * actual.std()


def test_ghost_risk_meets_auc_threshold_and_sums_to_ghost_count(spark, sample_dir):
    holdout_pdf = to_pandas(learn_ghost_risk(spark, sample_dir)).dropna(
        subset="is_ghost"
    )
    assert area_under_roc(holdout_pdf.is_ghost, holdout_pdf.ghost_risk) >= 0.75
    assert holdout_pdf.ghost_risk.sum() == pytest.approx(
        holdout_pdf.is_ghost.sum(), rel=0.25
    )


@pytest.mark.parametrize("name", MODELS)
def test_edge_case_rows_are_predicted_without_label_leakage(spark, source, name):
    output_predicate, holdout_overrides = MODELS[name]
    postings = generate_edge_case_tables(seed=3)["postings"]
    source_dir = source(postings=postings)
    result_df = JOBS[name](spark, source_dir)
    predictions = collect_sorted_rows(result_df, "job_id", result_df.columns[-1])

    expected = select_from_reference(
        "described_postings", source_dir, "job_id", f"WHERE {output_predicate}"
    )
    assert [(job_id,) for job_id, _ in predictions] == collect_sorted_rows(expected)
    assert all(
        isinstance(value, str) or 0 <= value < math.inf for _, value in predictions
    )

    def override_holdout_label(row):
        is_holdout = row["job_id"] is None or row["job_id"] % 5 == 0
        is_staged = None not in (row["title"], row["formatted_experience_level"])
        return row | holdout_overrides if is_holdout and is_staged else row

    rerun_df = JOBS[name](spark, source(postings=map(override_holdout_label, postings)))
    assert collect_sorted_rows(rerun_df, "job_id", rerun_df.columns[-1]) == predictions


@pytest.mark.parametrize("name", MODELS)
def test_predictions_are_null_without_training_rows(spark, source, name):
    result_df = JOBS[name](
        spark, source(postings=[make_posting(job_id=5), make_posting(job_id=None)])
    )
    assert collect_sorted_rows(result_df, "job_id", result_df.columns[-1]) == [
        (None, None),
        (5, None),
    ]


@pytest.mark.parametrize(
    ("name", "prediction"),
    [
        ("learn_missing_seniority", "Entry Level"),
        ("learn_missing_applicants", pytest.approx(10)),
        ("learn_ghost_risk", None),
        ("learn_missed_tech_roles", None),
    ],
)
def test_single_training_row_yields_its_label_or_null_probability(
    spark, source, name, prediction
):
    holdout_posting = make_posting(
        job_id=5, description=None, views=None, company_id=None
    )
    result_df = JOBS[name](
        spark, source(postings=[make_posting(job_id=1), holdout_posting])
    )
    assert collect_sorted_rows(result_df)[-1][-1] == prediction


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    companies_pdf = to_pandas(employer_segments(spark, sample_dir))
    features_pdf = companies_pdf.filter(like="_share").assign(
        volume=np.log(companies_pdf.job_count)
    )
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std()
    residuals_pdf = scaled_pdf - scaled_pdf.groupby(companies_pdf.segment).transform(
        "mean"
    )
    assert set(companies_pdf.segment) == set(range(5))
    assert (residuals_pdf**2).sum().sum() <= 0.55 * (scaled_pdf**2).sum().sum()


def test_segments_cover_every_company_in_ghost_mart(spark, awkward_dir):
    shares_sql = "avg(is_ghost::INT), avg(is_entry::INT), avg((is_remote IS TRUE)::INT)"
    columns_sql = f"company_name, count(*), {shares_sql}"
    group_by_sql = "GROUP BY ALL HAVING count(*) >= 2"
    expected = collect_sorted_rows(
        select_from_reference(
            "eligible_postings", awkward_dir, columns_sql, group_by_sql
        )
    )
    actual = collect_sorted_rows(employer_segments(spark, awkward_dir))
    assert [row[:-1] for row in actual] == [
        pytest.approx(company) for company in expected
    ]
    assert len({row[1:] for row in actual}) == len({row[1:-1] for row in actual})


@pytest.mark.parametrize("applicants", [[], [10.0], [10.0, 10.0], [10.0, 10.0, 70.0]])
def test_segments_handle_fewer_companies_than_clusters(spark, source, applicants):
    postings = [
        make_posting(company_name=str(n), applies=count)
        for n, count in enumerate(applicants)
    ]
    segments = collect_sorted_rows(
        employer_segments(spark, source(postings=postings * 2)), "segment"
    )
    assert len(segments) == len(applicants)
    assert len(set(segments)) == len(set(applicants))


def test_segments_separate_two_companies_differing_in_every_feature(spark, source):
    other_posting = make_posting(
        company_name="Other",
        applies=90.0,
        remote_allowed=1.0,
        formatted_experience_level="",
    )
    source_dir = source(postings=[make_posting()] * 2 + [other_posting] * 3)
    assert collect_sorted_rows(employer_segments(spark, source_dir), "segment") == [
        (0,),
        (1,),
    ]


def test_forecast_beats_four_week_mean_baseline(spark, large_sample_dir):
    forecast_pdf = to_pandas(forecast_daily_postings(spark, large_sample_dir))
    trends_pdf = run_reference_sql(
        "mart_seniority_trends", large_sample_dir
    ).to_pandas()
    start_date = forecast_pdf.posted_date.min()
    history_pdf = trends_pdf[
        trends_pdf.posted_date.between(
            start_date - timedelta(28), start_date - timedelta(1)
        )
    ]
    daily_means = history_pdf.groupby("seniority_category").job_count.sum() / 28
    baseline = forecast_pdf.seniority_category.map(daily_means)
    assert len(forecast_pdf) == 42
    error = (forecast_pdf.job_count - forecast_pdf.forecast).abs().sum()
    assert error <= 0.7 * (forecast_pdf.job_count - baseline).abs().sum()


@pytest.mark.parametrize("weeks_of_history", [4, 10])
def test_forecast_ignores_surges_and_holdout_period(spark, source, weeks_of_history):
    monday = date(2024, 4, 1)
    history = {day: 0 if day % 7 >= 5 else 4 for day in range(-7 * weeks_of_history, 0)}
    postings = [
        make_posting(original_listed_time=to_epoch_millis(str(monday + timedelta(day))))
        for day, count in (history | {-6: 90, 13: 50}).items()
        for _ in range(count)
    ]
    forecast_df = forecast_daily_postings(spark, source(postings=postings))
    assert collect_sorted_rows(
        forecast_df.where("seniority_category = 'Entry Level'").drop(
            "seniority_category"
        )
    ) == [
        (
            monday + timedelta(day),
            50 if day == 13 else 0,
            pytest.approx(history[day - 14]),
        )
        for day in range(14)
    ]


def test_forecast_uses_older_history(spark, source):
    dates = ["2024-01-01"] * 6 + ["2024-04-14"]
    postings = [
        make_posting(original_listed_time=to_epoch_millis(day)) for day in dates
    ]
    forecast_df = forecast_daily_postings(spark, source(postings=postings)).where(
        "forecast > 0"
    )
    expected_mondays = [(date(2024, 4, day), pytest.approx(6)) for day in (1, 8)]
    assert (
        collect_sorted_rows(forecast_df, "posted_date", "forecast") == expected_mondays
    )


def test_forecast_handles_missing_history_and_empty_input(
    spark, awkward_dir, empty_dir
):
    assert (
        collect_sorted_rows(forecast_daily_postings(spark, awkward_dir), "forecast")
        == [(0.0,)] * 42
    )
    assert collect_sorted_rows(forecast_daily_postings(spark, empty_dir)) == []
