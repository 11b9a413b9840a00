"""CSV reading and writing with exact round trips of text fields.

Reading binds fields by position to an all-text schema (header names are
ignored), keeps outer spaces, and tells NULL (an empty unquoted field) from
empty text (``""``).  Quoted fields may hold commas, doubled quotes, CR and
LF.  A file with such line breaks cannot be split, so each file is read by one
task and large drops are landed as many files; ``multiline`` off splits files
of which it is known that no field holds a line break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercato.schemas import TableSpec

# An unquoted empty field is NULL.  The reader needs some other text for NULL,
# or a quoted empty field would be NULL too; this character is never assigned.
NULL_MARKER = "\uffff"

_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    spec: TableSpec,
    extra: T.StructType | None = None,
    multiline: bool | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Source columns of ``spec`` as text, bound by position; ``extra`` adds partition columns."""
    schema = spec.text_schema()
    if extra is not None:
        schema = T.StructType(schema.fields + extra.fields)
    reader = spark.read
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    return (
        reader.schema(schema)
        .options(**_COMMON)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("nullValue", NULL_MARKER)
        .option("multiLine", spec.multiline if multiline is None else multiline)
        .csv(path)
    )


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    compression: str = "none",
):
    """Write text columns so that ``read_csv`` gives back the same values."""
    writer = df.write.mode(mode).options(**_COMMON).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
