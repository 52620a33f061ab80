"""Sketches stay within their stated error bounds, even when cardinality exceeds their capacity."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from firstrung.plans.estimates.sketches import (
    approx_applicant_percentiles,
    approx_frequent_unmatched_titles,
    approx_hiring_employers,
    estimate_employers,
)
from firstrung.session import overridden
from firstrung.sinks.warehouse import Warehouse
from tests.results import LARGE_DATA_SETTINGS, run_reference_sql, collect_sorted_rows
from tests.tables import add_file, to_epoch_millis, make_posting, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write three postings files whose employer and title cardinality exceeds sketch capacity."""
    rng = Random(0)
    data_dir = write_tables(tmp_path_factory.mktemp("crowded"))
    title_weights = {
        "Data Engineer": 0.6,
        " Cook": 0.05,
        "COOK": 0.05,
        "Just Enough": 0.0022,
    }
    title_weights |= {"Not Quite": 0.0014, "Clerk {}": 0.2964}
    for month in (1, 1, 2):
        titles = rng.choices(
            list(title_weights), list(title_weights.values()), k=30_000
        )
        postings = [
            make_posting(
                title=title.format(rng.random()),
                company_id=rng.randrange(100_000),
                applies=rng.lognormvariate(3, 2),
                original_listed_time=to_epoch_millis(f"2024-0{month}-10"),
            )
            for title in titles
        ]
        add_file(data_dir, "postings", postings)
    return data_dir


@pytest.fixture(params=["crowded_dir", "awkward_dir", "empty_dir"])
def source_dir(spark, request):
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield request.getfixturevalue(request.param)


def test_distinct_employer_estimates_are_within_five_percent(spark, source_dir):
    company_ids = {}
    postings = run_reference_sql("tech_postings", source_dir)
    for day, seniority, company_id in collect_sorted_rows(
        postings, "posted_date", "seniority_category", "company_id"
    ):
        for month in (day.isoformat()[:7], "all"):
            company_ids.setdefault((month, seniority), []).append(company_id)
            company_ids.setdefault((month, "all"), []).append(company_id)

    assert collect_sorted_rows(approx_hiring_employers(spark, source_dir)) == [
        (
            *key,
            len(company_ids[key]),
            pytest.approx(len(set(company_ids[key]) - {None}), rel=0.05),
        )
        for key in sorted(company_ids)
    ]


def test_stored_sketches_can_be_merged_across_months(spark, source, warehouse_dir):
    postings = [
        make_posting(
            company_id=company_id,
            original_listed_time=to_epoch_millis(f"2024-0{month}-10"),
        )
        for month in (1, 2, 3)
        for company_id in (0, month)
    ]
    approx_hiring_employers(spark, source(postings=postings), warehouse_dir)
    sketches_df = spark.read.parquet(Warehouse(warehouse_dir).mart("employer_sketches"))
    assert collect_sorted_rows(
        sketches_df.filter("post_month <> '2024-02'").agg(estimate_employers())
    ) == [(3,)]


def test_percentile_rank_error_is_within_half_a_percent(spark, source_dir):
    groups = {}
    columns = ("applicant_count", "is_tech_role", "seniority_category")
    for applicant_count, *group_key in collect_sorted_rows(
        run_reference_sql("jobs_unified", source_dir), *columns
    ):
        if applicant_count is not None:
            groups.setdefault(tuple(group_key), []).append(applicant_count)

    result = collect_sorted_rows(approx_applicant_percentiles(spark, source_dir))
    assert [row[:3] for row in result] == [
        (*key, len(groups[key])) for key in sorted(groups)
    ]
    for row in result:
        counts = np.array(groups[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in counts
            assert (counts < estimate).mean() <= quantile + 0.005
            assert (counts <= estimate).mean() >= quantile - 0.005


def test_includes_all_frequent_titles_and_excludes_rare_titles(spark, source_dir):
    postings = collect_sorted_rows(
        run_reference_sql("described_postings", source_dir), "title", "is_tech_role"
    )
    counts = Counter(
        title.lower().strip(" ")
        for title, is_tech in postings
        if title is not None and not is_tech
    )
    total = counts.total()

    result = collect_sorted_rows(approx_frequent_unmatched_titles(spark, source_dir))
    assert {key for key in counts if counts[key] >= 0.005 * total} <= {
        row[0] for row in result
    }
    for key, estimate, total_rows in result:
        assert total_rows == total
        assert counts[key] >= 0.004 * total
        assert abs(estimate - counts[key]) <= 0.001 * total
