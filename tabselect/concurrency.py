"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from threading import Condition, Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_PARALLELISM = 8

Result = TypeVar("Result")

# Sorts and shuffles may evict data cached beyond this fraction of Spark's memory.
_CACHE_MEMORY_FRACTION = 0.5

_cache_reservations: list[int] = []
_reservations_changed = Condition()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Run the actions, at most ``parallelism`` at a time, and return their results in input order.

    An iterative fit runs hundreds of short jobs and leaves executors idle in between; concurrent fits use that time.
    Worker threads inherit the caller's job group and tags, so cancellation propagates to their jobs.
    They also share the caller's scratch scope.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(parallelism) as pool:
        calls = [(copy_context(), inherit(action)) for action in actions]
        return list(pool.map(lambda call: call[0].run(call[1]), calls))


def get_cache_capacity_bytes(spark: SparkSession) -> float:
    """Return the number of bytes that can safely be cached in memory on the current executors."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return _CACHE_MEMORY_FRACTION * sum(
        executor.totalOnHeapStorageMemory() for executor in executors
    )


@contextmanager
def room_to_cache(spark: SparkSession, size_bytes: int) -> Iterator[None]:
    """Block until ``size_bytes`` of cache capacity can be reserved. A request above total capacity runs alone.

    Otherwise concurrent actions evict each other's cached data and reread it from disk on every pass.
    """
    with _reservations_changed:
        _reservations_changed.wait_for(
            lambda: not _cache_reservations
            or sum(_cache_reservations) + size_bytes <= get_cache_capacity_bytes(spark)
        )
        _cache_reservations.append(size_bytes)
    try:
        yield
    finally:
        with _reservations_changed:
            _cache_reservations.remove(size_bytes)
            _reservations_changed.notify_all()


def run_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe memoized wrapper for the action. Concurrent callers wait for the first call's result."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper
