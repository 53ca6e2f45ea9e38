"""Helpers for concurrent job submission, shuffle parallelism and code serialization."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``actions`` in a thread pool and return their results in input order.

    This keeps executors busy with one job while another is being planned or committed. Exceptions
    are raised only after all actions finish, so no write is left running in the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
