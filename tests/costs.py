"""Collect Spark's input, shuffle and memory metrics for the jobs run by a block of code."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass(frozen=True)
class StageMetrics:
    tasks: int
    rows_scanned: int
    rows_received: int
    rows_shuffled: int
    bytes_shuffled: int
    memory: int


@contextmanager
def stages_run(spark):
    """Yield a list that is filled with completed-stage metrics when the ``with`` block exits."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in sorted(
        {stage for job in job_ids for stage in tracker.getJobInfo(job).stageIds}
    ):
        stage_info = tracker.getStageInfo(stage_id)
        if stage_info and stage_info.numCompletedTasks:
            attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
            row_counts = (
                attempt.inputRecords(),
                attempt.shuffleReadRecords(),
                attempt.shuffleWriteRecords(),
            )
            byte_counts = attempt.shuffleWriteBytes(), attempt.peakExecutionMemory()
            stages.append(
                StageMetrics(stage_info.numCompletedTasks, *row_counts, *byte_counts)
            )
    assert stages
