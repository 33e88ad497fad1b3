"""Submitting independent Spark jobs side by side."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in threads that inherit the caller's job group and scratch scope; return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [action.result() for action in running]


def once(build: Callable[[Any], Any]) -> property:
    """A cached property that threads can share: the first caller builds it and the others wait."""

    @wraps(build)
    def get(owner: Any) -> Any:
        claim = Future()
        outcome = vars(owner).setdefault(f"_{build.__name__}_outcome", claim)
        if outcome is claim:
            try:
                claim.set_result(build(owner))
            except BaseException as error:
                claim.set_exception(error)
        return outcome.result()

    return property(get)
