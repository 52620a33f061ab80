"""Streaming aggregation of daily posting counts by seniority."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firstrung.plans.warehouse.marts import daily_counts
from firstrung.plans.warehouse.unified import tech_postings
from firstrung.sinks.tables import create_empty_df, read_stored_table, write_table
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.tables import (
    get_table_generation,
    read_title_rule,
    stream_table,
    get_source_version,
)
from firstrung.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    prepare_checkpoint_dir,
    run_stream,
)

TABLE = "seniority_trends"
_STATE_PARTITIONS = 4


def stream_seniority_trends(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the daily seniority counts as postings arrive, including late data.

    Spark holds the counts as streaming state. That is three values per calendar day regardless of
    volume, so state never needs to be evicted and each batch can overwrite the whole table. If the
    postings are overwritten or the title rule changes, the next run recomputes all counts.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    path = warehouse.live(TABLE)
    postings = stream_table(spark, source_dir, "postings", pace.max_files_per_batch)
    counts = daily_counts(tech_postings(postings, read_title_rule(spark, source_dir)))
    source_version = get_table_generation(spark, source_dir, "postings")
    source_version += get_source_version(spark, source_dir, "title_rules")
    truncate_table = partial(write_table, create_empty_df(spark, counts.schema), path)

    run_stream(
        counts,
        lambda batch_df, _: write_table(batch_df, path),
        prepare_checkpoint_dir(
            spark, warehouse.state(TABLE), source_version, truncate_table
        ),
        pace,
        output_mode="complete",
        state_partitions=_STATE_PARTITIONS,
    )
    return read_stored_table(spark, path, counts.schema)
