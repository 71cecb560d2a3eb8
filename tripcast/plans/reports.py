"""Jobs over the training logs: the epoch metrics table and the summaries built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import training_logs as tl
from tripcast.operators import transitions as tn
from tripcast.plans.common import stay_table
from tripcast.sources.run_tables import read_runs, store_run
from tripcast.sources.tables import Tables
from tripcast.sources.workspace import append_metrics, new_output_dir


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return tl.parse_run_logs(Tables(spark, folder).run_logs())


def parse_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch rows of every log file, appended to a metrics table and read back."""
    return append_metrics(_metrics(spark, folder), "parse_run_logs")


def best_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """The epoch each fold keeps and how often its accuracy improved."""
    return tl.best_epoch(_metrics(spark, folder))


def summarize_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Mean best accuracy and epoch per run, and whether the run finished."""
    return tl.summarize_runs(_metrics(spark, folder))


def smoothed_batch_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean of the last hundred mini-batch losses within each epoch; a step logged twice counts once."""
    losses = Tables(spark, folder).batch_losses().dropDuplicates(["run", "fold", "epoch", "step"])
    return tl.smooth_losses(losses, ["run", "fold", "epoch"], "step", "loss", 100)


METRIC_SCHEMA = "job string, name string, log_run int, fold int, step int, metric string, value double"


def record_metrics(spark: SparkSession, folder: str, store: str, run_id: int) -> None:
    """Add the metrics of all training logs and of the ranker sweep to ``store`` as one run.

    A run that is repeated under its id replaces its own rows; other runs stay.
    """
    logs = _metrics(spark, folder).unpivot(
        ["path", "run", "fold", "epoch"], ["loss", "accuracy", "val_loss"], "metric", "value"
    )
    sweep = tn.context_sweep(stay_table(spark, folder, shared=True))
    rows = logs.select(
        F.lit("parse_run_logs").alias("job"), F.col("path").alias("name"), F.col("run").alias("log_run"), "fold",
        F.col("epoch").alias("step"), "metric", "value",
    ).unionByName(
        sweep.select(
            F.lit("context_sweep").alias("job"), F.col("context").alias("name"), F.lit(None).cast("int").alias("log_run"), "fold",
            F.col("k").alias("step"), F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"),
        )
    )
    store_run(rows.where("value is not null"), store, run_id)


def experiment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of two runs in one stored table, the second of them repeated."""
    store = f"{new_output_dir(spark, 'experiment_metrics')}/metrics"
    for run_id in (1, 2, 2):
        record_metrics(spark, folder, store, run_id)
    return read_runs(spark, store, METRIC_SCHEMA)


SMOOTHED_BATCH_LOSS_SQL = """
SELECT *, avg(loss) OVER (PARTITION BY run, fold, epoch ORDER BY step ROWS 99 PRECEDING) AS smoothed_loss
FROM (SELECT DISTINCT run, fold, epoch, step, loss FROM batch_losses)
"""
