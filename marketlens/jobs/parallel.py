"""Run independent steps concurrently so that small Spark stages do not leave cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run steps in parallel in the caller's Spark job group and return results once all finish."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
    return [future.result() for future in futures]
