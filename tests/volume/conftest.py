"""Fixtures for measuring shuffle volume with automatic broadcast joins disabled."""

import json
from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from tests.helpers import spark_setting


@pytest.fixture
def shuffled(spark, tmp_path_factory):
    """Return a context manager that totals shuffle writes in ``rows`` and ``bytes`` on exit."""

    @contextmanager
    def measure_shuffle():
        log_dir = tmp_path_factory.mktemp("events")
        metrics = SimpleNamespace(rows=0, bytes=0)
        with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            with event_log(spark, log_dir):
                yield metrics
        with (log_dir / "measured").open() as log_file:
            for event in map(json.loads, log_file):
                write_metrics = event.get("Task Metrics", {}).get(
                    "Shuffle Write Metrics", {}
                )
                metrics.rows += write_metrics.get("Shuffle Records Written", 0)
                metrics.bytes += write_metrics.get("Shuffle Bytes Written", 0)
        assert metrics.rows > 0

    return measure_shuffle


@contextmanager
def event_log(spark, folder):
    """Log Spark events to the file ``measured`` in ``folder`` while the context is active."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_args = "measured", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *log_args, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
