"""Where lineage checkpoints and written tables go.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` into the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that setting
(a test or a laptop run) gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Input that a task of a large scan reads.
SPLIT_BYTES = 128 << 20


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tastemap-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder for a written table: under ``spark.tastemap.output.dir`` or ``spark.checkpoint.dir``.

    It is the same in every session with these settings, so later sessions find the table.

    With ``source`` (the data folder a job reads) the folder is kept apart per source,
    so persistent tables and stream progress of different landings never mix.
    """
    base = spark.conf.get("spark.tastemap.output.dir", None)
    if not base:
        # Spark gives each session a folder of its own inside the configured one
        base = os.path.join(os.path.dirname(checkpoint_dir(spark).rstrip("/")), "tastemap-tables")
    if source is not None:
        place = source.rstrip("/") if "://" in source else os.path.abspath(source)
        digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
        name = f"{name}-{digest}"
    return os.path.join(base, name)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage of iterative plans the way ``checkpoint()`` does, but the
    write runs through adaptive query execution and is computed once. Each call writes
    to a fresh folder, so concurrent and repeated runs never share files.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "tastemap-materialized", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the default parallelism when it is estimated to be small.

    CPU-heavy steps over a small or freshly written table would otherwise run in one or two
    tasks. The estimate comes from the plan, so nothing is executed; a larger table is
    returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(cores) if estimate < cores * SPLIT_BYTES else df
