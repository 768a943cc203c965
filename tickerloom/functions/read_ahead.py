"""Input prefetching to avoid a deadlock in tasks that emit results while still receiving input.

Spark writes input until the socket is full, and only then reads results. A worker blocked on writing
a result reads nothing, so its receive buffer can overflow. Linux may then also drop the notification
that Spark is ready for results, and both sides block forever. Reading more input unblocks them.
"""

import threading
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import Future

import pyarrow as pa

from tickerloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Batch = pa.Array | pa.RecordBatch
# Larger than a socket receive buffer.
_MAX_BUFFER_BYTES = 48 << 20


def prefetch_batches(
    batches: Iterable[Batch], patience: float = 0.5, most_bytes: int = _MAX_BUFFER_BYTES
) -> Iterator[Batch]:
    """Yield ``batches`` in order, prefetching one whenever none is requested for ``patience`` seconds.

    Prefetching pauses once ``most_bytes`` are buffered. A read error is raised when the consumer
    reaches the failed batch.
    """
    source = iter(batches)
    buffer = deque()
    read_lock = threading.Lock()
    requested = threading.Event()
    finished = threading.Event()

    def read_next_batch() -> None:
        future, batch = Future(), None
        try:
            future.set_result(batch := next(source, None))
        except Exception as error:
            future.set_exception(error)
        buffer.append((future, 0 if batch is None else batch.nbytes))
        if batch is None:
            finished.set()

    def prefetch_on_stall() -> None:
        while not finished.wait(patience):
            with read_lock:
                is_stalled = not requested.is_set() and not finished.is_set()
                if is_stalled and sum(size for _, size in buffer.copy()) < most_bytes:
                    read_next_batch()
                requested.clear()

    threading.Thread(target=prefetch_on_stall, daemon=True).start()
    try:
        while True:
            requested.set()
            if not buffer:
                with read_lock:
                    if not buffer:
                        read_next_batch()
            if (batch := buffer.popleft()[0].result()) is None:
                return
            yield batch
    finally:
        finished.set()
