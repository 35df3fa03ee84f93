"""Lossless conversion of a table among CSV, JSON lines and Parquet under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV cannot tell a null from an empty string unless they are written differently:
# nulls are written as nothing and empty strings as a quoted "". Spark's reader turns an
# unquoted empty field into its ``nullValue`` and a quoted one into its ``emptyValue``, then
# nulls every field equal to ``nullValue``; reading with a NUL-character ``nullValue`` and an
# empty ``emptyValue`` therefore keeps the two apart. Timestamps are written with
# microseconds, doubles with every digit.
CSV_WRITE = {"nullValue": "", "emptyValue": '""'}
CSV_READ = {"nullValue": "\u0000", "emptyValue": ""}
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
    "encoding": "UTF-8",
}


def write_as(df: DataFrame, path: str, fmt: str) -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS, **CSV_WRITE).csv(path)
    elif fmt == "json":
        writer.options(**JSON_OPTIONS).json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_as(spark: SparkSession, path: str, fmt: str, schema: StructType | str) -> DataFrame:
    """Read a copy back under a declared schema; malformed records fail the read."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS, **CSV_READ).csv(path)
    if fmt == "json":
        return reader.options(**JSON_OPTIONS).json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported format {fmt!r}")


def convert_table(spark: SparkSession, src: str, dst: str, src_format: str, dst_format: str,
                  schema: StructType | str) -> DataFrame:
    """Read ``src`` in ``src_format`` under ``schema``, write it to ``dst`` in ``dst_format``."""
    df = read_as(spark, src, src_format, schema)
    write_as(df, dst, dst_format)
    return read_as(spark, dst, dst_format, schema)


def round_trip(df: DataFrame, folder: str, schema: StructType | str) -> DataFrame:
    """CSV with a header, then JSON lines, then Parquet as the final copy; each read back under ``schema``."""
    spark = df.sparkSession
    write_as(df, f"{folder}/csv", "csv")
    convert_table(spark, f"{folder}/csv", f"{folder}/json", "csv", "json", schema)
    return convert_table(spark, f"{folder}/json", f"{folder}/parquet", "json", "parquet", schema)
