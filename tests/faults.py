"""Fault injection helpers that simulate executor loss in a local Spark session."""

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, collect_rows

_KILL_REASON = "lost for the test"


def assert_fault_tolerant(
    spark: SparkSession, jobs: Sequence[Callable[[], DataFrame]]
) -> None:
    """Run the jobs concurrently, with and without fault injection, and assert that the results match."""
    finished = threading.Event()
    with ThreadPoolExecutor(len(jobs) + 1) as pool:
        expected = list(pool.map(lambda job: collect_rows(job()), jobs))
        n_killed = pool.submit(_inject_faults_until, spark, finished)
        try:
            actual = list(pool.map(lambda job: collect_rows(job()), jobs))
        finally:
            finished.set()
    assert n_killed.result() >= len(jobs) and all(expected)
    for actual_rows, expected_rows in zip(actual, expected):
        assert_same_rows(actual_rows, expected_rows)


def _inject_faults_until(spark: SparkSession, finished: threading.Event) -> int:
    """Repeatedly kill all running tasks and invalidate all shuffle output. Return the number of tasks killed.

    Each Spark job is disrupted at most once, so no stage exhausts its retries, even on a slow machine.
    """
    context = spark.sparkContext._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    disrupted_jobs, n_killed = set(), 0
    while not finished.wait(0.1):
        active_jobs = set(spark.sparkContext.statusTracker().getActiveJobsIds())
        if active_jobs and not active_jobs & disrupted_jobs:
            context.dagScheduler().workerRemoved("local", host, _KILL_REASON)
            task_ids = list(
                context.taskScheduler().taskIdToTaskSetManager().keySet().toArray()
            )
            n_killed += sum(
                context.killTaskAttempt(task_id, False, _KILL_REASON)
                for task_id in task_ids
            )
            disrupted_jobs = active_jobs | set(
                spark.sparkContext.statusTracker().getActiveJobsIds()
            )
    return n_killed
