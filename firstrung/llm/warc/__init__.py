"""Read and write web archives (WARC 1.1) with deduplicated payloads."""

from firstrung.llm.warc.reading import read_archives, resolve_revisits
from firstrung.llm.warc.writing import write_archives

__all__ = ["read_archives", "resolve_revisits", "write_archives"]
