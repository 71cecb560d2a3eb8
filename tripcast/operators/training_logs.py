"""Training logs: free text to an epoch metrics table, best epochs and run summaries.

A log file is one row ``(path, content)``.  Its text is cut into epoch blocks
with a zero-width split before every ``Epoch e/E`` header, so a file never
leaves the task that read it; the fields of a block come from regular
expressions.  The only window runs over the blocks of one file (bounded by the
size of that row) to count fold starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.columns import NUMBER

FOLDS_PER_RUN = 5
ACCURACY_FIELD = "val_weighted_sum_sparse_top_k_categorical_accuracy"
_HEADER = r"Epoch\s+(\d+)\s*/\s*(\d+)"


def _number_after(label_regex: str) -> F.Column:
    return F.regexp_extract(F.col("block"), f"{label_regex}\\s*({NUMBER})", 1)


def _as_double(text: F.Column) -> F.Column:
    return F.when(text == "", F.lit(None).cast("double")).otherwise(text.cast("double"))


def parse_run_logs(logs: DataFrame, folds_per_run: int = FOLDS_PER_RUN) -> DataFrame:
    """One row per epoch block: ``path, run, fold, epoch, epochs, loss, accuracy, val_loss``.

    Each block whose header says epoch 1 starts a fold; the j-th such block of a
    file (from 0) opens fold ``j mod folds_per_run`` of run ``j div folds_per_run``.
    Hand-written fold markers are ignored.  Blocks before the first epoch-1
    header belong to no fold and are dropped.
    """
    blocks = logs.select(
        "path", F.posexplode(F.split(F.col("content"), f"(?={_HEADER})")).alias("pos", "block")
    ).filter(F.col("block").rlike(f"^{_HEADER}"))
    parsed = blocks.select(
        "path",
        "pos",
        F.regexp_extract("block", f"^{_HEADER}", 1).cast("int").alias("epoch"),
        F.regexp_extract("block", f"^{_HEADER}", 2).cast("int").alias("epochs"),
        _as_double(_number_after(r"(?<![A-Za-z_])Loss:")).alias("loss"),
        _as_double(_number_after(ACCURACY_FIELD + ":")).alias("accuracy"),
        _as_double(_number_after(r"(?<![A-Za-z_])val_loss:")).alias("val_loss"),
    )
    w = Window.partitionBy("path").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_fold = parsed.withColumn("_j", F.sum((F.col("epoch") == 1).cast("int")).over(w) - 1)
    return with_fold.filter(F.col("_j") >= 0).select(
        "path",
        F.floor(F.col("_j") / folds_per_run).cast("int").alias("run"),
        F.pmod(F.col("_j"), F.lit(folds_per_run)).cast("int").alias("fold"),
        "epoch",
        "epochs",
        "loss",
        "accuracy",
        "val_loss",
    )


def best_epoch(metrics: DataFrame) -> DataFrame:
    """Per fold: the epoch of best accuracy (earliest on ties) and the number of strict improvements."""
    scored = metrics.filter(F.col("accuracy").isNotNull())
    fold = ["path", "run", "fold"]
    earlier = Window.partitionBy(*fold).orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    flagged = scored.withColumn(
        "_improves",
        F.coalesce(F.col("accuracy") > F.max("accuracy").over(earlier), F.lit(True)).cast("int"),
    )
    return flagged.groupBy(*fold).agg(
        F.min_by("epoch", F.struct(-F.col("accuracy"), F.col("epoch"))).cast("int").alias("best_epoch"),
        F.max("accuracy").alias("best_accuracy"),
        F.sum("_improves").cast("int").alias("improvements"),
    )


def summarize_runs(metrics: DataFrame, folds_per_run: int = FOLDS_PER_RUN) -> DataFrame:
    """Per run: folds present, mean best accuracy and epoch, and whether every fold ran to its end."""
    best = best_epoch(metrics)
    per_fold = metrics.groupBy("path", "run", "fold").agg(
        F.count_distinct("epoch").alias("_blocks"), F.max("epochs").alias("_epochs")
    )
    complete_fold = per_fold.withColumn("_done", F.col("_blocks") == F.col("_epochs"))
    completeness = complete_fold.groupBy("path", "run").agg(
        (F.count_distinct("fold") == folds_per_run).alias("_all_folds"),
        F.bool_and("_done").alias("_all_done"),
    )
    summary = best.groupBy("path", "run").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("best_accuracy").alias("mean_best_accuracy"),
        F.avg(F.col("best_epoch").cast("double")).alias("mean_best_epoch"),
    )
    return summary.join(completeness, ["path", "run"], "left").select(
        "path",
        "run",
        "folds",
        "mean_best_accuracy",
        "mean_best_epoch",
        F.coalesce(F.col("_all_folds") & F.col("_all_done"), F.lit(False)).alias("complete"),
    )


def smooth_losses(metrics: DataFrame, keys: list[str], order: str, value: str = "loss", window: int = 100) -> DataFrame:
    """Running mean of the last ``window`` values of ``value`` per ``keys`` in ``order``."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(window - 1), Window.currentRow)
    return metrics.withColumn(f"smoothed_{value}", F.avg(value).over(w))
