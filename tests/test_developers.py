"""Tests for the survey jobs that cannot be expressed in SQL."""

from collections import Counter

import numpy as np
import pytest

from firstrung.plans.developers.ai_adoption import survey_reweighted_adoption
from firstrung.plans.developers.ai_and_hiring import (
    ai_effect_on_entry_hiring,
    ai_exposure_by_technology,
)
from firstrung.plans.developers.reach import developer_job_reach
from tests.by_hand import raked_weights
from tests.results import collect_sorted_rows, select_from_reference
from tests.tables import to_epoch_millis, make_posting, make_response, write_tables

# (year, technology) -> (AI users out of 20 developers, entry-level postings, total postings)
MARKET = {
    (2023, "Go"): (4, 6, 10),
    (2023, "C++"): (8, 9, 20),
    (2023, "Vue.js"): (14, 1, 5),
    (2024, "Go"): (10, 4, 10),
    (2024, "C++"): (9, 14, 30),
    (2024, "Vue.js"): (18, 1, 8),
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_reweighted_adoption_matches_reference_raking(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    columns = (
        "survey_year, country, experience_band, count(*), count(*) FILTER (uses_ai)"
    )
    clauses = "WHERE answered_ai AND country NOT IN ('', 'NA') GROUP BY ALL"
    cells = collect_sorted_rows(
        select_from_reference("professionals", source_dir, columns, clauses)
    )
    weights = raked_weights({cell[:3]: cell[3] for cell in cells}, passes=20)
    respondents, ai_users = Counter(), Counter()
    for cell in cells:
        respondents[cell[0]] += weights[cell[:3]] * cell[3]
        ai_users[cell[0]] += weights[cell[:3]] * cell[4]
    adoption = {
        year: pytest.approx(100 * ai_users[year] / respondents[year], 1e-10)
        for year in respondents
    }

    assert collect_sorted_rows(survey_reweighted_adoption(spark, source_dir)) == [
        (*cell, pytest.approx(weights[cell[:3]], 1e-10), adoption[cell[0]])
        for cell in cells
    ]


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    responses, postings = [], []
    for (year, technology), (ai_users, entry_jobs, jobs) in MARKET.items():
        responses += [
            make_response(
                len(responses) + offset,
                survey_year=year,
                language_have_worked_with=f" {technology};NA;{technology}",
                ai_select=answer,
            )
            for offset, answer in enumerate(
                ["Yes"] * ai_users + ["No"] * (20 - ai_users) + ["NA"]
            )
        ]
        postings += [
            make_posting(
                description=f"Good to go with C. We use ({technology}), only {technology}.",
                formatted_experience_level=level,
                original_listed_time=to_epoch_millis(f"{year}-06-01"),
            )
            for level in ["Entry level"] * entry_jobs
            + ["Director"] * (jobs - entry_jobs)
            + [""]
        ]
    source_dir = tmp_path_factory.mktemp("market")
    return write_tables(source_dir, survey_responses=responses, postings=postings)


def test_exposure_counts_whole_word_mentions(spark, market_dir):
    exposure_df = ai_exposure_by_technology(spark, market_dir)
    assert collect_sorted_rows(exposure_df.filter("technology IS NOT NULL")) == [
        (
            *key,
            20,
            5.0 * ai_users,
            jobs,
            entry_jobs,
            pytest.approx(100 * entry_jobs / jobs),
        )
        for key, (ai_users, entry_jobs, jobs) in sorted(MARKET.items())
    ]
    market_totals = collect_sorted_rows(
        exposure_df.filter("technology IS NULL"), "developers", "job_count"
    )
    assert market_totals == [(60, 35), (60, 48)]


def test_exposure_includes_technology_with_one_developer_and_no_postings(spark, source):
    zig_response = make_response(1, language_have_worked_with="Zig", ai_select="Yes")
    source_dir = source(survey_responses=[zig_response], postings=[make_posting()])
    assert collect_sorted_rows(ai_exposure_by_technology(spark, source_dir)) == [
        (2024, None, 1, 100.0, 1, 1, 100.0),
        (2024, "Zig", 1, 100.0, 0, 0, None),
    ]


def test_ai_effect_matches_weighted_linear_regression(spark, market_dir):
    ai_users, entry_jobs, jobs = np.array(list(MARKET.values())).T.reshape(3, 2, -1)
    adoption = 5 * ai_users
    entry_share = 100 * entry_jobs / jobs
    variance = 1 / jobs + 1 / 20

    def fit(x, y, weights):
        (slope, _), covariance = np.polyfit(x, y, 1, w=np.sqrt(weights), cov=True)
        return pytest.approx(slope), pytest.approx(np.sqrt(covariance[0, 0]))

    market_slope = (
        np.diff(100 * entry_jobs.sum(1) / jobs.sum(1))[0] / np.diff(adoption.mean(1))[0]
    )
    yearly_change_fit = fit(
        adoption[1] - adoption[0], entry_share[1] - entry_share[0], 1 / variance.sum(0)
    )
    effect = ai_effect_on_entry_hiring(spark, market_dir).toArrow()
    assert collect_sorted_rows(
        effect, "comparison", "survey_year", "slope", "standard_error"
    ) == [
        (
            "across_technologies",
            2023,
            *fit(adoption[0], entry_share[0], 1 / variance[0]),
        ),
        (
            "across_technologies",
            2024,
            *fit(adoption[1], entry_share[1], 1 / variance[1]),
        ),
        ("across_years", None, pytest.approx(market_slope), None),
        ("yearly_change", 2024, *yearly_change_fit),
    ]
    correlations = collect_sorted_rows(effect, "points", "correlation")
    assert [points for points, correlation in correlations if correlation is None] == [
        2
    ]


def test_ai_effect_handles_edge_case_and_empty_tables(spark, awkward_dir, empty_dir):
    metrics = collect_sorted_rows(
        ai_effect_on_entry_hiring(spark, awkward_dir), "slope", "correlation"
    )
    assert metrics
    assert all(value is None or np.isfinite(value) for row in metrics for value in row)
    assert collect_sorted_rows(ai_effect_on_entry_hiring(spark, empty_dir)) == []


def test_job_reach_requires_every_technology_in_posting(spark, source):
    experience_by_stack = {
        "C": "Under 1",
        "C; Go": "3",
        "C++;C;Go;Vue.js": "NA",
        "NA": "Over 50",
    }
    descriptions = [
        "C",
        "C, Go and 3-5 years of experience",
        "(C++)",
        "go with Vue.jsx",
        None,
    ]
    source_dir = source(
        survey_responses=[
            make_response(
                response_id, language_have_worked_with=stack, years_code_pro=years
            )
            for response_id, (stack, years) in enumerate(experience_by_stack.items())
        ],
        postings=[
            *(make_posting(description=description) for description in descriptions),
            *[make_posting(title="Go Software Engineer", formatted_experience_level="")]
            * 2,
        ],
    )
    assert collect_sorted_rows(developer_job_reach(spark, source_dir)) == [
        (2024, 0, 0, 1, 1, 1),
        (2024, 1, 3, 4, 4, 2),
        (2024, 2, None, 5, 4, 2),
        (2024, 3, 51, 0, 0, 0),
    ]
