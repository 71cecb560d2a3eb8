"""Where jobs write their tables.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``;
each job run takes a fresh sub-folder, so nothing is overwritten or removed.
Only a local-mode session (a laptop or a test) without a checkpoint folder gets
one created on this machine; on a cluster the folder must be set, since a
machine-local folder is not visible to the executors and dies with the host.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor shares")
        root = tempfile.mkdtemp(prefix="tripcast-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tripcast/{job}/{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[f"`{c}`" for c in df.columns])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    Used for tables that several branches of one job read (dictionaries, count
    tables, the directed stay table of a feature job): the plan that follows
    scans the checkpoint instead of repeating the lineage, and a lost executor
    re-reads the files instead of recomputing from the raw loads.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def append_metrics(rows: DataFrame, job: str) -> DataFrame:
    """Add ``rows`` to the metrics table of ``job`` under a new ``run_id``; return them as stored.

    The table is the folder ``tripcast/<job>/metrics`` under the shared root. It
    keeps the rows of all earlier runs.
    """
    return write_and_reload(rows, f"{shared_root(rows.sparkSession)}/tripcast/{job}/metrics/run_id={uuid.uuid4().hex}")
