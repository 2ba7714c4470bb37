"""Helpers for submitting work to the cluster."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def arrow_batches_of(spark: SparkSession, size: str) -> Iterator[None]:
    """Set the Arrow batch size limit to `size` bytes for actions run within the block."""
    previous_size = spark.conf.get(_ARROW_BATCH_BYTES, None)
    spark.conf.set(_ARROW_BATCH_BYTES, size)
    try:
        yield
    finally:
        if previous_size is None:
            spark.conf.unset(_ARROW_BATCH_BYTES)
        else:
            spark.conf.set(_ARROW_BATCH_BYTES, previous_size)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
