"""Spark execution metrics for performance assertions that do not depend on wall-clock time."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class ExecutionMetrics:
    most_tasks: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    rows_written: int = 0


@contextmanager
def recorded_work(spark):
    """Yield metrics aggregated over the stages run in the block, populated when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id) is None:
            continue
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.most_tasks = max(metrics.most_tasks, stage.numCompleteTasks())
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
        metrics.rows_written += stage.outputRecords()
    assert metrics.most_tasks, "No stage was recorded"
