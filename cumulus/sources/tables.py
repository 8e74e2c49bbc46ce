"""Where result tables and checkpoints live, and how they are written.

Result tables are Parquet directories under one root folder.  The root comes
from the caller, else from the session setting ``spark.cumulus.output.dir``, else
from the session's warehouse folder: on a cluster both are shared storage,
never a machine-local temporary folder.  Checkpoints go to the folder the
cluster names in ``spark.checkpoint.dir``; only when that is unset is one
placed beside the result tables.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "spark.cumulus.output.dir"


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder that holds result tables."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "cumulus")


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Location of the result table ``name``."""
    return posixpath.join(output_root(spark, root), name)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set beside the result tables only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or posixpath.join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic_partitions: bool = False,
) -> None:
    """Write ``df`` as a Parquet table at ``path``.

    With ``dynamic_partitions`` an overwrite replaces only the partitions
    present in ``df`` and keeps the others, which is how batches upsert.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`, in ``columns`` order if given."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a committed Parquet table is readable at ``path``."""
    try:
        _ = spark.read.parquet(path).schema
    except Exception as exc:  # missing folder or no committed files
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
    return True


def unique_name(prefix: str) -> str:
    """A name no other run uses, for scratch tables and views."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
