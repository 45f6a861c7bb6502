"""Streaming reads of the landed feeds and checkpoint locations."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.session import checkpoint_root


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream with a declared schema (never inferred).

    ``path`` is the folder new files arrive in; ``file_glob`` picks one feed's
    files, or folders of part files, when several feeds share a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{path}/{file_glob}" if file_glob else path)


def feed_stream(
    spark: SparkSession, source: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One feed of a source folder as a stream: ``NAME.parquet`` and all
    ``NAME-*.parquet``, each a file or a folder of part files. New ones such as
    ``raw_orders-20231002.parquet`` join the stream."""
    return stream_files(spark, source, schema, f"{name}{{.parquet,-*.parquet}}", max_files_per_trigger)


def checkpoint_location(spark: SparkSession, database: str, root: str, query: str) -> str:
    """Progress checkpoint of a streaming query, under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``).

    The path names the warehouse database and a digest of its location, so a
    checkpoint only ever describes the tables it was written with.
    """
    digest = hashlib.sha1(root.encode()).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/ordermart-streams/{database}-{digest}/{query}"
