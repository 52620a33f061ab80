"""Shared fixtures for the training data operator tests."""

from itertools import count
from pathlib import Path

import pytest

from firstrung.llm.bpe import load_vocabulary
from tests.llm.corpus import write_corpus


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture
def shuffled_bytes(spark, monkeypatch):
    """Return a callable that sums the sizes of shuffle files written since the test started."""
    monkeypatch.setattr("firstrung.sinks.scratch._FREE_SHUFFLES_AT_ONCE", {})
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in block_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def get_file_size(file: Path) -> int:
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    return lambda: sum(map(get_file_size, list_shuffle_files() - existing_files))


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a factory that writes the named corpus tables to a new source directory."""
    counter = count()
    return lambda **tables: write_corpus(tmp_path / f"corpus-{next(counter)}", **tables)
