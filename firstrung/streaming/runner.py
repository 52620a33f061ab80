"""Helpers for running streaming queries with a `foreachBatch` sink."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from firstrung.session import overridden
from firstrung.sinks import files


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    Without an `interval`, the query processes all available input and stops. With one, such as
    '5 minutes', it polls for new files at that interval until it is stopped.
    """

    max_files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = Pace()

# A query copies the session config when it starts, so config overrides must be serialized.
_START_LOCK = Lock()


def prepare_checkpoint_dir(
    spark: SparkSession, state_dir: str, version: str, reset_state: Callable[[], object]
) -> str:
    """Return the checkpoint directory for a stream whose state is tied to one input `version`.

    On the first run, or if the version has changed, call `reset_state` and return a new directory.
    """
    pointer_path = f"{state_dir}/current"
    checkpoint_name = (
        files.read_text(spark, pointer_path)
        if files.exists(spark, pointer_path)
        else ""
    )
    if not checkpoint_name.startswith(f"{version}-"):
        files.write_text(spark, pointer_path, "")
        reset_state()
        checkpoint_name = f"{version}-{uuid.uuid4().hex}"
        files.write_text(spark, pointer_path, checkpoint_name)
    return f"{state_dir}/{checkpoint_name}"


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    pace: Pace,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Run a streaming query until it terminates, passing each micro-batch to `write_batch`.

    After a failure, Spark replays the unfinished batch with the same batch ID, so `write_batch`
    must be idempotent. Set `state_partitions` for queries with little state; otherwise Spark keeps
    a state store for each of the cluster's shuffle partitions.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    conf_overrides = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with _START_LOCK, overridden(stream_df.sparkSession, conf_overrides):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
