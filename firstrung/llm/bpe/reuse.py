"""Per-worker codec cache, reused across the tasks of a stage and evicted afterwards.

A codec is expensive to build and benefits from the words it has already encoded, so each worker
process caches it. Workers outlive their stage, so an idle codec is evicted to free memory for
later stages.
"""

import gc
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from threading import Timer

import pyarrow as pa

from firstrung.llm.bpe.codec import Codec
from firstrung.llm.bpe.vocabulary import Vocabulary

IDLE_SECONDS = 2.0

_get_cached_codec = lru_cache(maxsize=1)(Codec)
_pending_releases: list[Timer] = []


@contextmanager
def borrowed_codec(
    vocabulary: Vocabulary, idle_seconds: float = IDLE_SECONDS
) -> Iterator[Codec]:
    """Yield this process's cached codec, evicting it unless it is reused within `idle_seconds`."""
    while _pending_releases:
        _pending_releases.pop().cancel()
    try:
        yield _get_cached_codec(vocabulary)
    finally:
        release_timer = Timer(idle_seconds, _release_unused_memory)
        release_timer.daemon = True
        release_timer.start()
        _pending_releases.append(release_timer)


def _release_unused_memory() -> None:
    _get_cached_codec.cache_clear()
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
