"""Readers for the lookup seed formats: JSON lines, delimited text and
space-separated records, all with declared schemas.

Spark's text-based readers strip a leading byte-order mark, and the JSON
reader accepts bare-CR record separators as long as neither ``lineSep`` nor
``multiLine`` is set, so those options are deliberately left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.functions.text import split_fields, strict_cast, strip_trailing_spaces
from ordermart.operators.projections import conform


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON lines (flat or nested) with a declared schema.

    Quoted numeric ids should be declared as strings and cast afterwards:
    a quoted number read into an integer field becomes NULL.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = False
) -> DataFrame:
    """Delimited text without quoting; ``\\N`` is NULL and so is an empty field."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("quote", "")
        .option("nullValue", "\\N")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Space-separated lines into typed records.

    Trailing spaces are stripped, lines are split on single spaces, lines with
    the wrong number of fields are dropped, and fields are cast strictly (a
    non-numeric value in a numeric field fails the job).
    """
    lines = spark.read.text(path)
    fields = split_fields(strip_trailing_spaces(F.col("value")))
    parts = lines.select(fields.alias("_f")).where(F.size("_f") == len(schema.fields))
    typed = parts.select(
        *[
            strict_cast(F.col("_f").getItem(i), field.dataType.simpleString(), field.name).alias(field.name)
            for i, field in enumerate(schema.fields)
        ]
    )
    return conform(typed, schema)


def reload_table(
    spark: SparkSession, path: str, table: str, schema: StructType, sep: str = ",", header: bool = False
) -> DataFrame:
    """Replace a text-backed lookup table with a file's contents.

    The input file is read, not moved; the table is rewritten as delimited
    text with the same separator.
    """
    df = read_delimited(spark, path, schema, sep=sep, header=header)
    df.write.format("csv").option("sep", sep).mode("overwrite").saveAsTable(table)
    return spark.table(table)
