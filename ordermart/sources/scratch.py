"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import checkpoint_root, warehouse_dir


def scratch_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or a folder of the warehouse where that is unset."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        return f"{warehouse_dir(spark)}/_scratch"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a new shared folder and return what reads it back.

    Cuts the lineage: what follows neither repeats the work nor depends on the
    executors that did it.
    """
    spark = frame.sparkSession
    path = f"{scratch_root(spark)}/{label}-{uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
