"""Landing and reading the CSV drops of daily loads.

A drop is a folder of CSV files for one table and one load.  Drops are
landed under ``<landing>/<table>/loaded_at=<stamp>/``, so a loader can take
one day's drop or a whole backfill in one job: the stamp comes from the
folder, and fields bind by position.  ``RawStore`` loads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.schemas import LOADED_AT, TableSpec
from mercato.sources.csv import read_csv, write_csv
from mercato.sources.raw import typed_columns

STAMP_PARTITION = T.StructType([T.StructField(LOADED_AT, T.StringType(), True)])
LOAD_DATE = "load_date"


def stamp_folder(stamp) -> str:
    """Folder-safe text of a load stamp (``YYYY-MM-DD HH:MM:SS[.ffffff]``)."""
    return stamp.isoformat(sep=" ") if hasattr(stamp, "isoformat") else str(stamp)


def land_drops(raw: DataFrame, spec: TableSpec, landing: str, compression: str = "none") -> str:
    """Write rows as CSV drops, one folder per loaded_at, under ``<landing>/<table>``; ``gzip`` is read back as well."""
    path = f"{landing.rstrip('/')}/{spec.name}"
    out = raw.select(*spec.columns, F.col(LOADED_AT).cast("string").alias(LOADED_AT))
    write_csv(out.repartition(LOADED_AT), path, mode="append", partition_by=[LOADED_AT], compression=compression)
    return path


def read_drops(
    spark: SparkSession, spec: TableSpec, path: str | list[str], stamp=None, base_path: str | None = None
) -> DataFrame:
    """Text rows of the drops under ``path`` with their stamp and source file.

    ``path`` may name single files or a pattern over stamp folders; ``base_path``
    is then the table's landing folder, so the stamp is still read from the
    folder name.
    """
    if stamp is None:
        text = read_csv(spark, path, spec, extra=STAMP_PARTITION, base_path=base_path)
        stamped = F.col(LOADED_AT).cast("timestamp_ntz")
    else:
        text = read_csv(spark, path, spec)
        stamped = F.lit(stamp_folder(stamp)).cast("timestamp_ntz")
    return text.select(*spec.columns, stamped.alias(LOADED_AT), F.col("_metadata.file_path").alias("_file"))


def split_rejects(text_rows: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Typed accepted rows and raw-text rejected rows (with their file)."""
    cols, ok = typed_columns(text_rows, spec)
    flagged = text_rows.withColumn("_ok", ok)
    accepted = flagged.where(F.col("_ok")).select(*cols, LOADED_AT)
    rejected = flagged.where(~F.col("_ok")).drop("_ok")
    return accepted, rejected


def land_partitioned(df: DataFrame, spec: TableSpec, root: str, load_date=None) -> str:
    """Land batches as CSV under ``<root>/load_date=YYYY-MM-DD``; landing a day again replaces it.

    With ``load_date`` the whole frame is that day's batch; without it the
    frame carries a ``load_date`` column and every day present is landed (a
    backfill).  Dynamic partition overwrite replaces exactly the days written
    and leaves every other day untouched.
    """
    day = F.lit(str(load_date)).cast("date") if load_date is not None else F.col(LOAD_DATE)
    out = df.select(*spec.columns, day.alias(LOAD_DATE))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(
            header=True,
            quote='"',
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .partitionBy(LOAD_DATE)
        .csv(root)
    )
    return root


def read_landed(spark: SparkSession, spec: TableSpec, root: str) -> DataFrame:
    """The landed CSV folder read back as text, with load_date from the folder name."""
    extra = T.StructType([T.StructField(LOAD_DATE, T.DateType(), True)])
    return read_csv(spark, root, spec, extra=extra, multiline=True)
