"""Helpers for inspecting query execution through the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from tests.helpers import session_settings


class SparkEventLog(list):
    def scans(self, table: str) -> list[dict]:
        """Return the metadata of every planned scan of a table."""
        stack = [event["sparkPlanInfo"] for event in self if "sparkPlanInfo" in event]
        scans = []
        while stack:
            node = stack.pop()
            stack += node["children"]
            if f"/{table}" in node["metadata"].get("Location", ""):
                scans.append(node["metadata"])
        return scans

    def task_rows(self, operator: str) -> list[int]:
        """Return the nonzero shuffle-read row counts per task for stages containing the operator."""
        stage_ids = {
            event["Stage Info"]["Stage ID"]
            for event in self
            if operator in str(event.get("Stage Info", {}).get("RDD Info"))
        }
        counts = (
            event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            for event in self
            if event["Event"] == "SparkListenerTaskEnd"
            and event["Stage ID"] in stage_ids
        )
        return list(filter(None, counts))


@contextmanager
def recorded_events(spark: SparkSession, folder: Path) -> Iterator[SparkEventLog]:
    """Record Spark events during the block. The yielded log is only populated on exit."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark._jsc.sc()
    events = SparkEventLog()
    settings = context.getConf()
    for name in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        settings.set(name, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), settings
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_bytes().splitlines())
