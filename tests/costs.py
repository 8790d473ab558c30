"""Spark stage metrics: input records, shuffle write records and peak execution memory."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    memory: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is filled on exit with metrics for the stages the block ran, in order."""
    tag, stages = uuid.uuid4().hex, []
    spark.sparkContext.addJobTag(tag)
    try:
        yield stages
    finally:
        spark.sparkContext.removeJobTag(tag)
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = jvm_context.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds()}):
        attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
        if attempt.numCompleteTasks():
            metrics = (
                attempt.inputRecords(),
                attempt.shuffleWriteRecords(),
                attempt.peakExecutionMemory(),
            )
            stages.append(StageMetrics(*metrics))
