"""Helpers for running vectorised text functions in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.ragged import batch_slices

CHUNK_BYTES = 2 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]
T = TypeVar("T")


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes of whole texts, releasing memory after large chunks."""
    for chunk_slice in batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit
    ):
        yield chunk_slice
        if limit >= CHUNK_BYTES:
            release_memory()


def in_chunks(
    function: ArrayFunction, texts: pa.Array, limit: int = CHUNK_BYTES
) -> pa.Array:
    """Apply ``function`` to ``texts`` one chunk at a time and concatenate the results."""
    chunk_slices = list(chunks(texts, limit)) or [slice(0, 0)]
    return pa.concat_arrays(
        [function(texts[chunk_slice]) for chunk_slice in chunk_slices]
    )


def release_memory() -> None:
    """Return unused memory to the OS.

    Otherwise Arrow and NumPy each retain their peak allocation for the lifetime of the worker.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    function: ArrayFunction,
    text: Column | str,
    return_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF that returns one ``return_type`` value per text.

    Only the text column is sent to Python; the rest of the row stays in the JVM.
    """

    @F.arrow_udf(return_type)
    def per_text(texts: pa.Array) -> pa.Array:
        return in_chunks(lambda chunk: function(chunk.cast(pa.string())), texts, limit)

    return per_text(sanitize_text(text))


def document_key() -> Column:
    """Build a document join key that handles null ids and ids shared by different texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def cache_per_worker(factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result.

    Workers keep their copy of a broadcast variable across the tasks of a stage, so an empty
    broadcast serves as the cache. A new worker, e.g. after executor loss, rebuilds the value.
    """
    cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def memoize_by_word(
    function: ArrayFunction, max_bytes: int = 64 << 20
) -> ArrayFunction:
    """Memoize ``function`` so that each worker only calls it for uncached words.

    Input words must be distinct. The cache is reset when its words and values exceed ``max_bytes``.
    """
    get_cache = cache_per_worker(dict)

    def get_or_compute(words: pa.Array) -> pa.Array:
        cache = get_cache()
        if not cache or cache["words"].nbytes + cache["values"].nbytes > max_bytes:
            cache.update(words=words, values=function(words))
            return cache["values"]
        input_idx = pc.index_in(cache["words"], words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        if len(misses):
            cache_idx[misses] = len(cache["words"]) + np.arange(len(misses))
            uncached_words = words.take(misses)
            cache.update(
                values=pa.concat_arrays([cache["values"], function(uncached_words)]),
                words=pa.concat_arrays([cache["words"], uncached_words]),
            )
        return cache["values"].take(cache_idx)

    return get_or_compute
