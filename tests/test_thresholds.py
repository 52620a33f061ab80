"""Check analyses at their threshold boundaries against hand-calculated results."""

from datetime import date, timedelta

import pytest

from firstrung.plans.dashboard.kpis import kpi_surge_day
from firstrung.plans.dashboard.tiles import (
    tile_top_entry_competition,
    tile_top_ghost_companies,
)
from firstrung.plans.developers.technologies import (
    framework_supply_demand,
    survey_common_stacks,
)
from firstrung.plans.employers.comparisons import (
    applicant_concentration,
    entry_top_employers,
    experience_inflation,
)
from firstrung.plans.ghosts.evidence import repost_chains
from firstrung.plans.ghosts.suspects import ghost_rate_intervals
from firstrung.plans.market.timeline import hiring_surges
from tests.results import collect_sorted_rows
from tests.tables import to_epoch_millis, make_posting, make_response


def date_from_offset(day_offset: int) -> date:
    return date(2024, 1, 1) + timedelta(day_offset)


def make_posting_on_day(day_offset: int, **overrides) -> dict:
    return make_posting(
        original_listed_time=to_epoch_millis(str(date_from_offset(day_offset))),
        **overrides
    )


@pytest.mark.parametrize(
    ("active_days", "peak", "is_surge"),
    [(14, 3, True), (14, 2, False), (13, 99, False)],
)
def test_surge_requires_triple_baseline_and_min_active_days(
    spark, source, active_days, peak, is_surge
):
    postings = [
        make_posting_on_day(day_offset)
        for day_offset in [*range(active_days)] * 2 + [28] * peak
    ]
    daily_rows = collect_sorted_rows(
        hiring_surges(spark, source(postings=postings)), "posted_date", "is_surge"
    )
    assert daily_rows[-1] == (date_from_offset(28), is_surge)


def test_gap_over_thirty_days_ends_repost_chain(spark, source):
    day_job_pairs = [
        (0, 1),
        (0, 1),
        (30, 2),
        (45, 1),
        (76, 1),
        (76, 3),
        (200, 4),
        (201, 4),
    ]
    postings = [
        make_posting_on_day(day_offset, job_id=job_id)
        for day_offset, job_id in day_job_pairs
    ]
    chains_df = repost_chains(spark, source(postings=postings))
    assert collect_sorted_rows(chains_df, "first_posted", "last_posted", "job_ids") == [
        (date_from_offset(0), date_from_offset(45), 2),
        (date_from_offset(76), date_from_offset(76), 2),
    ]


def test_required_years_is_max_lower_bound_in_description(spark, source):
    years_by_text = {
        "3-5 years of experience": 3,
        "2+ Years Of Experience, ideally 10 years of experience": 10,
        "100 years of experience": None,
        "4  years of experience": None,
    }
    postings = [
        make_posting(company_name=text, description=text) for text in years_by_text
    ] * 2
    companies_df = experience_inflation(spark, source(postings=postings))
    assert (
        dict(collect_sorted_rows(companies_df, "company_name", "avg_required_years"))
        == years_by_text
    )


def test_top_employers_include_all_ties_at_cutoff(spark, source):
    counts = [3] * 24 + [2] * 3 + [1]
    postings = [
        make_posting(company_name=str(n))
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    ranks = collect_sorted_rows(
        entry_top_employers(spark, source(postings=postings)), "place"
    )
    assert ranks == [(1,)] * 24 + [(25,)] * 3


def test_gini_coefficient_matches_pairwise_formula(spark, source):
    totals = [0, 1, 1, 4, 4, 4, 4, 4, 4, 4, 9, 30, 30]
    postings = [
        make_posting(company_name=str(n), applies=float(t))
        for n, t in enumerate(totals)
    ]
    expected_gini = sum(abs(a - b) for a in totals for b in totals) / (
        2 * len(totals) * sum(totals)
    )
    (result,) = collect_sorted_rows(
        applicant_concentration(spark, source(postings=postings)), "top10_pct", "gini"
    )
    assert result == pytest.approx(
        (100 * sum(totals[-10:]) / sum(totals), expected_gini)
    )


def test_ghost_rate_confidence_interval_accounts_for_sample_size(spark, source):
    applicants = {
        "Few": [60.0] * 2,
        "Many": [60.0] * 16 + [1.0] * 4,
        "None": [1.0] * 23,
    }
    postings = [
        make_posting(company_name=name, applies=n)
        for name in applicants
        for n in applicants[name]
    ]
    intervals_df = ghost_rate_intervals(spark, source(postings=postings))
    assert collect_sorted_rows(
        intervals_df, "company_name", "lower_pct", "is_above_market"
    ) == [
        ("Few", pytest.approx(34.24, abs=0.01), False),
        ("Many", pytest.approx(58.40, abs=0.01), True),
        ("None", 0.0, False),
    ]


@pytest.mark.parametrize(
    "chart", [tile_top_ghost_companies, tile_top_entry_competition]
)
def test_tied_companies_sort_by_code_point_with_nulls_last(spark, source, chart):
    names = ["", "Zeta", "alpha", "\uffee", "😀", None]
    postings = [make_posting(company_name=name) for name in reversed(names)] * 2
    chart_df = chart(spark, source(postings=postings))
    assert collect_sorted_rows(chart_df, "place", "company_name") == list(
        enumerate(names, 1)
    )


def test_surge_day_breaks_ties_by_earliest_date(spark, source):
    postings = [make_posting_on_day(day_offset) for day_offset in (9, 9, 5, 5, 1)]
    assert collect_sorted_rows(
        kpi_surge_day(spark, source(postings=postings)), "posted_date"
    ) == [(date_from_offset(5),)]


@pytest.mark.parametrize(("others", "stacks"), [(19, [("Go;Rust", 5.0)]), (20, [])])
def test_common_stack_requires_at_least_five_percent_support(
    spark, source, others, stacks
):
    answers = ["Rust;Go", "NA", *["Go"] * others]
    responses = [
        make_response(n, language_have_worked_with=answer)
        for n, answer in enumerate(answers)
    ]
    common_stacks_df = survey_common_stacks(spark, source(survey_responses=responses))
    assert collect_sorted_rows(common_stacks_df, "stack", "support_pct") == stacks


def test_mention_does_not_span_title_and_description(spark, source):
    source_dir = source(
        survey_responses=[
            make_response(1, webframe_have_worked_with="Spring Boot;SpringBoot;Boot")
        ],
        postings=[
            make_posting(
                title="Data Engineer, Spring", description="Boot camps welcome."
            )
        ],
    )
    demand = collect_sorted_rows(
        framework_supply_demand(spark, source_dir), "framework", "job_count"
    )
    assert demand == [("Boot", 1), ("Spring Boot", 0), ("SpringBoot", 0)]
