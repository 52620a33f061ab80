"""Directory layout of the warehouse."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from firstrung.operators.concurrency import run_concurrently
from firstrung.sinks.scratch import new_scratch_path, working_folder
from firstrung.sinks.tables import replace_by_files, write_table
from firstrung.sources.tables import read_checked_table, table_path


@dataclass(frozen=True)
class Warehouse:
    """Resolves the path of every table that the jobs write under one root directory."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, warehouse_dir: str | None) -> "Warehouse":
        """Return the warehouse at `warehouse_dir`, defaulting to a new shared scratch path."""
        return cls(
            str(warehouse_dir or new_scratch_path(spark, "warehouse")).rstrip("/")
        )

    @property
    def raw_dir(self) -> str:
        """The raw table directory. It has the layout of a source directory and is used as one."""
        return f"{self.root}/raw"

    def raw(self, name: str) -> str:
        """Return the path of a raw table ingested from landed files."""
        return table_path(self.raw_dir, name)

    def adopt(self, spark: SparkSession, source_dir: str, *table_names: str) -> None:
        """Overwrite raw tables with copies from `source_dir`, which may be `raw_dir` itself."""

        def copy_table(name: str) -> None:
            source_df = read_checked_table(spark, source_dir, name)
            with working_folder(spark, self.state("loads")) as staging_dir:
                write_table(source_df, staging_dir)
                replace_by_files(spark, source_df.schema, staging_dir, self.raw(name))

        run_concurrently(spark, *(partial(copy_table, name) for name in table_names))

    def view(self, name: str) -> str:
        """Return the path of a view definition."""
        return f"{self.root}/views/{name}.json"

    def quarantine(self, name: str) -> str:
        """Return the path of a table of rejected records and their rejection reasons."""
        return table_path(f"{self.root}/quarantine", name)

    def report(self, name: str) -> str:
        """Return the path of a load report, which holds the load's record counts."""
        return table_path(f"{self.root}/reports", name)

    def mart(self, name: str) -> str:
        """Return the path of a mart table built for downstream consumers."""
        return table_path(f"{self.root}/marts", name)

    def live(self, name: str) -> str:
        """Return the path of a table updated incrementally by merges or by a stream."""
        return table_path(f"{self.root}/live", name)

    def state(self, name: str) -> str:
        """Return the directory where an incremental job or stream persists state between runs."""
        return f"{self.root}/state/{name}"
