"""Check the query plan properties that determine performance at scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from firstrung.jobs import JOBS
from firstrung.session import overridden
from firstrung.sinks.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    get_scratch_dir,
    working_folder,
)
from tests.results import LARGE_DATA_SETTINGS, get_query_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_METHOD_BYTES = 8000


def test_company_chart_uses_one_pruned_filtered_scan_and_one_shuffle(spark, sample_dir):
    plan = get_query_plan(
        JOBS["tile_top_ghost_companies"](spark, sample_dir), "formatted"
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "company_name",
        "title",
        "formatted_experience_level",
        "applies",
        "original_listed_time",
    ]
    assert (
        "IsNotNull(title)" in pushed_filters
        and "GreaterThan(original_listed_time" in pushed_filters
    )
    assert plan.count(") Exchange") == 1
    assert "TakeOrderedAndProject" in plan


def test_entry_level_filter_is_pushed_down(spark, sample_dir):
    plan = get_query_plan(
        JOBS["tile_top_entry_competition"](spark, sample_dir), "formatted"
    )
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert "IsNotNull(applies)" in pushed_filters
    assert (
        "In(formatted_experience_level, [Associate,Entry level,Internship])"
        in pushed_filters
    )


def test_date_filter_prunes_partitions(spark, sample_dir):
    plan = get_query_plan(JOBS["trends_date_range"](spark, sample_dir), "formatted")
    assert re.search(r"PartitionFilters: .*>= 2024-03-01.*<= 2024-03-31", plan)


def test_unified_postings_are_shuffled_once(spark, sample_dir):
    with overridden(spark, LARGE_DATA_SETTINGS):
        plan = get_query_plan(JOBS["jobs_unified"](spark, sample_dir))
    postings_side, skills_side, _ = plan.split("FileScan")
    assert (postings_side.count("Exchange"), skills_side.count("Exchange")) == (1, 2)


def test_title_sample_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(JOBS["title_review_sample"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "jobs_unified",
        "market_summary_cube",
        "role_family_accessibility",
        "snapshot_diff",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, name):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_query_plan(JOBS[name](spark, sample_dir), "codegen")
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", code)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) < MAX_METHOD_BYTES


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3

    with working_folder(spark) as temp_dir:
        assert Path(temp_dir).parent == checkpoint_dir and Path(temp_dir).exists()
    assert not Path(temp_dir).exists()


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
