"""Submit independent Spark jobs together.

The tables of one load step are independent of each other, so their writes and checks are
submitted from a small thread pool; Spark runs the jobs side by side and no executor idles while
a single small table is written. The caller's job group is carried into the pool's threads, so
cancelling the group stops every job of the step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkContext

K = TypeVar("K")
V = TypeVar("V")

MAX_CONCURRENT_JOBS = 8
JOB_GROUP = "spark.jobGroup.id"


def _in_group(fn: Callable[[], V], sc: SparkContext | None, group: str | None):
    def run() -> V:
        if sc is not None and group:
            sc.setJobGroup(group, "encore concurrent step", interruptOnCancel=True)
        return fn()
    return run


def run_all(tasks: Mapping[K, Callable[[], V]], workers: int | None = None) -> dict[K, V]:
    """Run every task, concurrently; re-raise the first failure after all have finished."""
    if not tasks:
        return {}
    sc = SparkContext._active_spark_context
    group = sc.getLocalProperty(JOB_GROUP) if sc is not None else None
    size = min(workers or MAX_CONCURRENT_JOBS, len(tasks))
    with ThreadPoolExecutor(max_workers=size) as pool:
        futures = {k: pool.submit(_in_group(fn, sc, group)) for k, fn in tasks.items()}
        return {k: f.result() for k, f in futures.items()}
