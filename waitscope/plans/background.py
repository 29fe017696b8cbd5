"""Run a job's independent steps concurrently so straggler tasks don't leave executors idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def background_steps(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(step, *args)`` function. On exit, wait for all steps and raise any error."""
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(step: Callable, *args) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(step), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
