"""Tables with many folders, and months too large for one task."""

from __future__ import annotations

import glob
import os
from stationcast.session import LISTING_TASKS
from stationcast.sources.archive import read_observation_folders


def tasks_to_list(spark, read, path) -> int:
    """Tasks of the largest stage that runs when a reader is made."""
    group = f"listing-{read.__name__}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        read(spark, path)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return max(tracker.getStageInfo(s).numTasks for s in stages)


def make_folders(path: str, name: str, count: int = LISTING_TASKS + 40) -> None:
    for i in range(count):
        os.makedirs(f"{path}/{name.format(i)}")


def test_interchange_folders_are_listed_many_a_task(spark, scratch):
    make_folders(scratch, "measure=humidity/station_id={}")
    for i in range(LISTING_TASKS + 40):
        with open(f"{scratch}/measure=humidity/station_id={i}/part-0.txt", "w", encoding="utf-8") as out:
            out.write("1.0,9.0,-30.0,150.0,10.0,55.0\n")
    assert tasks_to_list(spark, read_observation_folders, scratch) <= LISTING_TASKS
