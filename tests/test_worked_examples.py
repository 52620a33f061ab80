"""Test jobs on small tables against hand-computed results, independent of the reference SQL."""

import hashlib
from datetime import date, timedelta

import pytest

from firstrung.functions.survey_answers import PROFESSIONAL
from firstrung.jobs import JOBS
from tests.results import collect_sorted_rows
from tests.tables import (
    to_epoch_millis,
    make_posting,
    make_csv_records,
    make_response,
    update,
    write_tables,
)

ENTRY = "Entry Level"
MID = "Mid Level"
SENIOR = "Senior Level"
UNKNOWN = "Unknown"
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)


def make_job_posting(
    job_id, company, level, applies, listed_date=MARCH, days=30, **overrides
) -> dict:
    return make_posting(
        job_id=job_id,
        company_name=company,
        formatted_experience_level=level,
        applies=applies,
        original_listed_time=listed_date and to_epoch_millis(str(listed_date)),
        expiry=days and to_epoch_millis(str(listed_date + timedelta(days))),
        **overrides,
    )


def make_posting_update(update_id, job_id, day, applies, level="Entry level") -> dict:
    fields = {"job_id": job_id, "applies": applies, "formatted_experience_level": level}
    return update(update_id, 24 * day, **fields)


def make_survey_response(
    response_id, years, ai_usage, sentiment, country, languages, **overrides
) -> dict:
    answers = {
        "years_code_pro": years,
        "ai_select": ai_usage,
        "ai_sent": sentiment,
        "country": country,
    }
    return make_response(
        response_id, language_have_worked_with=languages, **answers, **overrides
    )


# Seven tech postings (six eligible, four of those potential ghost postings) and three others.
POSTINGS = [
    make_job_posting(1, "", "Entry level", 49.5, remote_allowed=1.0),
    make_job_posting(
        2, "", "Internship", 60.0, days=29, title="React Software Engineer"
    ),
    make_job_posting(3, None, "Associate", 49.4, company_id=2),
    make_job_posting(None, None, "Director", 100.0, days=None, company_id=None),
    make_job_posting(5, "Top Staffing", "", 200.0, APRIL, company_id=3, views=0.0),
    make_job_posting(6, "Acme", "Mid-Senior level", 10.0, APRIL, company_id=3),
    make_job_posting(7, "Acme", "Entry level", None, JANUARY, days=-1, company_id=3),
    make_job_posting(8, "Acme ", "Director", 99.0, title="Sales Software Engineer"),
    make_job_posting(9, "Acme", "Director", 99.0, None, None),
    make_job_posting(9, "Acme", None, 99.0),
]
SKILLS = [
    (1, "IT"),
    (1, "IT"),
    (1, ""),
    (2, "a;B"),
    (6, "IT"),
    (3, None),
    (None, "IT"),
    (99, "IT"),
]
INDUSTRIES = [(job_id, 4) for job_id in (1, 1, 2, 3, 5, 7, 8, 9)] + [(1, 5), (None, 4)]
TABLES = {
    "postings": POSTINGS,
    "job_skills": [{"job_id": job_id, "skill_abr": code} for job_id, code in SKILLS],
    "job_industries": [
        {"job_id": job_id, "industry_id": code} for job_id, code in INDUSTRIES
    ],
    "companies": [
        {"company_id": 1, "company_size": 7},
        {"company_id": 2, "company_size": None},
    ],
    "posting_updates": [
        make_posting_update(1, 1, 0, 40.0),
        make_posting_update(2, 1, 2, 50.0),
        make_posting_update(2, 1, 2, 50.0),
        make_posting_update(3, 2, 3, 66.0, "Director"),
        make_posting_update(4, 2, 0, 60.0),
        make_posting_update(5, 3, 0, 10.0),
    ],
    "survey_responses": [
        make_survey_response(1, "Under 1", "Yes", "Very positive", "North", "Go; Go;C"),
        make_survey_response(2, "2", "yes", "Unsure", "North", "C;NA;;go"),
        make_survey_response(3, "3", "NA", "Negative", "", "NA"),
        make_survey_response(4, " 3", "No", "", None, None),
        make_survey_response(1, "Over 50", None, None, "NA", "C", survey_year=2023),
        make_survey_response(
            5, "2", "Yes", "Positive", "North", "C", main_branch=f"{PROFESSIONAL} "
        ),
    ],
    "postings_csv": make_csv_records(
        {"gaps.csv": ["h", None, '"é\n"', ""], "headless.csv": [None, "1"]}
    ),
    "survey_csv": make_csv_records(
        {
            "survey_2022.csv": ["Id,A b,Id", "1"],
            "survey_2023.csv": ["A_b"],
            "survey_2024.csv": ['"'],
        }
    ),
}

# Job name -> (columns to compare, or '' for all; expected rows in sorted order).
EXPECTED = {
    "ghosts_by_employer_kind": (
        "",
        [
            ("agency", 1, 0, 1, 1, 100, 25),
            ("direct", 1, 0, 1, 0, 0, 0),
            ("unnamed", 2, 1, 4, 3, 75, 75),
        ],
    ),
    "applicant_growth": ("", [(ENTRY, 1, 1, 5), (SENIOR, 1, 0, 2)]),
    "seniority_relabelling": ("", [(ENTRY, ENTRY, 1, 50), (ENTRY, SENIOR, 1, 50)]),
    "stage_job_skills": (
        "",
        [(1, ""), (1, "IT"), (1, "IT"), (2, "a;B"), (6, "IT"), (99, "IT")],
    ),
    "stage_survey": (
        "response_id country ai_use_currently ai_sentiment",
        [
            (1, "NA", None, None),
            (1, "North", "Yes", "Very positive"),
            (2, "North", "yes", "Unsure"),
            (3, "", "NA", "Negative"),
            (4, None, "No", ""),
        ],
    ),
    "tile_seniority_share": ("", [(ENTRY, 4, 66.7), (MID, 1, 16.7), (SENIOR, 1, 16.7)]),
    "kpi_ghost_rate": ("", [(6, 4, 66.7, 4, 3)]),
    "kpi_posting_funnel": ("", [(10, 9, 8, 7, 6, 6, 3)]),
    "kpi_full_ghost_companies": ("", [("", 2, 50, 55)]),
    "landing_audit": (
        "file_name data_records physical_lines size_bytes missing_records status",
        [
            ("gaps.csv", 1, 4, 9, 1, "gaps"),
            ("headless.csv", 1, 1, 2, 1, "no_header"),
            ("survey_2022.csv", 1, 2, 12, 0, "ok"),
            ("survey_2023.csv", 0, 1, 4, 0, "empty"),
            ("survey_2024.csv", 0, 1, 2, 0, "empty"),
        ],
    ),
    "supplement_version_check": (
        "",
        [
            ("job_industries", 6, "no_supplement", 1),
            *(("job_skills", job_id, "no_supplement", 1) for job_id in (5, 7, 8)),
            ("job_skills", 9, "no_supplement", 2),
            ("job_skills", 99, "no_posting", 1),
        ],
    ),
    "survey_header_drift": (
        "",
        [
            (2022, "A_b", 1, 1, 2, 2, True),
            (2022, "Id", 1, 1, 1, 1, False),
            (2023, "A_b", 1, 1, 1, 1, True),
            (2023, "Id", 1, 0, None, None, False),
        ],
    ),
    "title_rule_impact": (
        "keyword matched_rows tech_rows decisive_rows",
        [
            *(
                (keyword, 0, 0, 0)
                for keyword in (" java", ".net developer", "data engineer")
            ),
            *((keyword, 0, 0, 0) for keyword in ("développeur", "javascript")),
            ("react", 1, 1, 0),
            ("react native", 0, 0, 0),
            ("sales", 1, 0, 1),
            ("software engineer", 10, 9, 8),
        ],
    ),
    "monthly_accessible_share": (
        "",
        [(JANUARY, 1, 1, 100, None), (MARCH, 4, 3, 75, None), (APRIL, 1, 0, 0, -75)],
    ),
    "role_family_accessibility": (
        "",
        [("software", 7, 6, 4, 400 / 6, 53), ("web", 1, 1, 1, 100, 60)],
    ),
    "skill_demand_by_seniority": (
        "",
        [
            ("", 1, 0, 25, 0, None),
            ("IT", 1, 1, 25, 50, 0.5),
            ("a;B", 1, 0, 25, 0, None),
        ],
    ),
    "industry_accessibility": (
        "",
        [(None, 2, 0, 2, 50), (4, 5, 100, 4, 75), (5, 1, 100, 1, 100)],
    ),
    "entry_competition_by_location": ("", [("Springfield, XX", 3, 1, 53, 50, 100 / 3)]),
    "jobs_with_skills_and_industries": (
        "job_id is_tech_role skills industries",
        [
            (None, True, [], []),
            (1, True, ["", "IT"], [4, 5]),
            (2, True, ["a;B"], [4]),
            (3, True, [], [4]),
            (5, True, [], [4]),
            (6, True, ["IT"], []),
            (7, True, [], [4]),
            (8, False, [], [4]),
        ],
    ),
    "ghost_flagged_postings": (
        "job_id applicant_count days_listed is_potential_ghost is_full_window_ghost",
        [
            (None, 100, None, True, False),
            (1, 50, 30, True, True),
            (2, 60, 29, True, False),
            (3, 49, 30, False, False),
            (5, 200, 30, True, True),
            (6, 10, 30, False, False),
        ],
    ),
    "ghost_threshold_sweep": (
        "min_days min_applicants flagged companies_flagged companies_all_flagged",
        [
            (0, 10, 6, 2, 2),
            (0, 25, 5, 2, 2),
            (0, 50, 4, 2, 1),
            (0, 100, 2, 1, 0),
            (0, 200, 1, 0, 0),
            (30, 10, 4, 2, 0),
            (30, 25, 3, 2, 0),
            (30, 50, 2, 1, 0),
            (30, 100, 1, 0, 0),
            (30, 200, 1, 0, 0),
            *((60, applicants, 0, 0, 0) for applicants in (10, 25, 50, 100, 200)),
        ],
    ),
    "listing_duration_profile": (
        "",
        [
            (ENTRY, -1, 1, 25, 100),
            (ENTRY, 29, 1, 25, 75),
            (ENTRY, 30, 2, 50, 50),
            (MID, 30, 1, 100, 100),
            (SENIOR, None, 1, 100, None),
            (UNKNOWN, 30, 1, 100, 100),
        ],
    ),
    "open_postings_daily": (
        "",
        [
            (ENTRY, MARCH, 3, 0, 3),
            (ENTRY, date(2024, 3, 30), 0, 1, 2),
            (ENTRY, date(2024, 3, 31), 0, 2, 0),
            (MID, APRIL, 1, 0, 1),
            (MID, date(2024, 5, 1), 0, 1, 0),
            (UNKNOWN, APRIL, 1, 0, 1),
            (UNKNOWN, date(2024, 5, 1), 0, 1, 0),
        ],
    ),
    "company_scorecard": ("", [(None, 2, 50, None, None, 0), ("", 2, 100, 2, 55, 50)]),
    "competition_by_company_size": (
        "",
        [(None, 5, 2, 2, 49, 50), (7, 2, 1, 2, 55, 100)],
    ),
    "survey_ai_adoption": (
        "",
        [
            (2023, "11+", 1, 0, 0, None),
            (2024, "0-2", 2, 2, 1, 50),
            (2024, "3-5", 1, 0, 0, None),
            (2024, "unknown", 1, 1, 0, 0),
        ],
    ),
    "survey_ai_sentiment": (
        "",
        [(2024, None, 1, 0, 1, -100, 0), (2024, "North", 2, 1, 0, 50, 0)],
    ),
    "survey_technology_trends": (
        "survey_year technology users share_pct place previous_share_pct",
        [
            (2023, "C", 1, 100, 1, None),
            (2024, "C", 2, 100, 1, 100),
            (2024, "Go", 1, 50, 2, None),
            (2024, "go", 1, 50, 2, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


def approx_rows(expected: list[tuple]) -> list[tuple]:
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_results(spark, example_dir, name):
    columns, expected = EXPECTED[name]
    assert collect_sorted_rows(
        JOBS[name](spark, example_dir), *columns.split()
    ) == approx_rows(expected)


def test_cube_distinguishes_subtotals_from_nulls(spark, example_dir):
    cube_df = JOBS["market_summary_cube"](spark, example_dir)
    assert collect_sorted_rows(
        cube_df.filter("rolled_up >= 6").drop("seniority_category", "work_type")
    ) == approx_rows(
        [
            (6, False, 6, 5, 3, 419 / 5, 219 / 400),
            (6, True, 1, 1, 1, 50, 50 / 100),
            (7, None, 7, 6, 4, 469 / 6, 269 / 500),
        ]
    )


def test_column_profile_distinguishes_null_from_blank(spark, example_dir):
    profile_rows = collect_sorted_rows(
        JOBS["postings_column_profile"](spark, example_dir)
    )
    assert len(profile_rows) == 13
    assert ("company_name", 10, 2, 4, 2, 1, 12) in profile_rows
    assert ("applies", 10, 1, 7, None, None, None) in profile_rows


def test_review_sample_selects_100_lowest_title_hashes_per_stratum(spark, source):
    titles = [f"Nurse {i}" for i in range(150)]
    sampled_titles = sorted(
        titles, key=lambda title: hashlib.sha256(title.encode()).digest()
    )[:100]
    postings = [
        make_posting(title=title)
        for title in [*titles, "React", "React", "React Sales"]
    ]
    expected = [(title, "no_match", 1, 1.5) for title in sorted(sampled_titles)]
    expected += [("React", "tech", 2, 1.0), ("React Sales", "excluded", 1, 1.0)]
    assert (
        collect_sorted_rows(
            JOBS["title_review_sample"](spark, source(postings=postings))
        )
        == expected
    )


def test_ingest_companies_keeps_last_record_per_company(spark, source):
    files = {
        "companies_0.csv": [
            "name,company_id,company_size",
            "Old,1,2",
            ",2,",
            "None,,3",
            "Big,3,x",
        ],
        "companies_1.csv": ["company_id,name", "1,New"],
    }
    companies_df = JOBS["ingest_companies"](
        spark, source(supplement_csv=make_csv_records(files))
    )
    assert collect_sorted_rows(companies_df, "company_id", "name", "company_size") == [
        (1, "New", None),
        (2, "", None),
    ]


def test_ghost_rate_is_significantly_above_market_only_with_enough_postings(
    spark, source
):
    posting_counts = {("Few", 50.0): 2, ("Many", 50.0): 10, ("Honest", 49.0): 12}
    postings = [
        make_posting(company_name=name, applies=applies)
        for (name, applies), count in posting_counts.items()
        for _ in range(count)
    ]
    # For n postings with a ghost rate of 0% or 100%, the Wilson interval width is z^2 / (n + z^2).
    few_width, many_width, honest_width = (
        100 * 3.8415 / (n + 3.8415) for n in posting_counts.values()
    )
    intervals = collect_sorted_rows(
        JOBS["ghost_rate_intervals"](spark, source(postings=postings))
    )
    assert intervals == [
        pytest.approx(("Few", 2, 2, 100 - few_width, 100, False), abs=0.01),
        pytest.approx(("Honest", 12, 0, 0, honest_width, False), abs=0.01),
        pytest.approx(("Many", 10, 10, 100 - many_width, 100, True), abs=0.01),
    ]
