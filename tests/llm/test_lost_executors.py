"""Tests that results are unchanged when shuffle files are lost after only some of a stage's tasks have finished."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from regsift.llm import bpe, queries
from regsift.llm.corpus import read_corpus_table
from regsift.llm.packing import pack_documents

MAX_EXECUTOR_LOSSES = 5


@contextmanager
def losing_shuffle_files(spark):
    """Simulate the loss of Spark's only worker host partway through several stages. Yields the affected stage IDs."""
    sc = spark.sparkContext
    stop_event = Event()
    affected_stage_ids = set()
    tracker = sc.statusTracker()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_failures():
        while len(affected_stage_ids) < MAX_EXECUTOR_LOSSES and not stop_event.wait(
            0.005
        ):
            for job in filter(
                None, map(tracker.getJobInfo, tracker.getActiveJobsIds())
            ):
                stage = (
                    tracker.getStageInfo(max(job.stageIds))
                    if len(job.stageIds) > 1
                    else None
                )
                if (
                    stage
                    and stage.stageId not in affected_stage_ids
                    and stage.numCompletedTasks
                ):
                    if stage.numCompletedTasks + stage.numActiveTasks < stage.numTasks:
                        affected_stage_ids.add(stage.stageId)
                        sc._jsc.sc().dagScheduler().workerRemoved(
                            "worker", host, "made up for the test"
                        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_stage_ids
        finally:
            stop_event.set()
            future.result()


def small_packs(spark, folder):
    return pack_documents(
        read_corpus_table(spark, folder, "documents"), bpe.Vocabulary(), pack_bytes=4096
    )


def collect_sorted_rows(df):
    return sorted(map(str, df.toArrow().to_pylist()))


@pytest.mark.parametrize(
    "job",
    [queries.substring_dedup, queries.suffix_dedup, small_packs],
    ids=lambda job: job.__name__,
)
def test_lost_shuffle_files_do_not_change_result(spark, data_dir, configure, job):
    sf_dir = str(data_dir / "sf0.01")
    tracker = spark.sparkContext.statusTracker()
    expected = collect_sorted_rows(job(spark, sf_dir))
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 4 * spark.sparkContext.defaultParallelism,
        }
    )
    with losing_shuffle_files(spark) as affected_stage_ids:
        actual = collect_sorted_rows(job(spark, sf_dir))
    assert actual == expected
    if not any(
        stage.currentAttemptId
        for stage in filter(None, map(tracker.getStageInfo, affected_stage_ids))
    ):
        pytest.skip(
            "every stage had read its input before the loss, so nothing was computed again"
        )
