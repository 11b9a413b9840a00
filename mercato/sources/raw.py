"""Scanning the raw tables and typing their fields.

Raw tables are stored one Parquet dataset per table under a root folder
(``<root>/<table>.parquet``); ``read_sources`` returns them by name.  Typing
is done with JVM-side expressions, one projection per table, so a typed scan
stays a single whole-stage-codegen span with filters pushed to Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.parsing import TARGET_TYPES, fits, parse_as
from mercato.schemas import ALL_TABLES, LOADED_AT, TableSpec, spec_for

REJECT_FLAG = "_fits"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table by name."""
    spec_for(name)
    return spark.read.parquet(table_path(root, name))


def read_sources(
    spark: SparkSession, root: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """The raw tables under ``root`` keyed by table name (all eight by default)."""
    wanted = list(names) if names is not None else [s.name for s in ALL_TABLES]
    return {name: read_raw(spark, root, name) for name in wanted}


def loaded_before(tables: Mapping[str, DataFrame], stamp: str) -> dict[str, DataFrame]:
    """Each table restricted to rows loaded strictly before ``stamp``."""
    limit = F.lit(stamp).cast("timestamp_ntz")
    return {name: df.where(F.col(LOADED_AT) < limit) for name, df in tables.items()}


def loaded_since(tables: Mapping[str, DataFrame], stamp: str) -> dict[str, DataFrame]:
    """Each table restricted to rows loaded on or after ``stamp``."""
    limit = F.lit(stamp).cast("timestamp_ntz")
    return {name: df.where(F.col(LOADED_AT) >= limit) for name, df in tables.items()}


def typed_columns(df: DataFrame, spec: TableSpec) -> tuple[list[Column], Column]:
    """Typed source columns (in table order) and a flag that every field fits."""
    out: list[Column] = []
    ok: Column = F.lit(True)
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in spec.columns:
        kind = spec.kind(name)
        # A value that has its type already fits; to test it would keep Spark
        # from seeing that raw and staged rows are the same.
        if kind is None or types.get(name) == TARGET_TYPES[kind]:
            out.append(F.col(name))
            continue
        parsed = parse_as(kind, F.col(name), types.get(name))
        out.append(parsed.alias(name))
        ok = ok & fits(F.col(name), parsed)
    return out, ok


def bad_fields(df: DataFrame, spec: TableSpec) -> Column:
    """Array of the typed columns whose non-NULL text fails to parse, in table order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    flags = [
        F.when(~fits(F.col(name), parse_as(spec.kind(name), F.col(name), types.get(name))), F.lit(name))
        for name in spec.columns
        if spec.kind(name) is not None
    ]
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def with_fit_flag(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed source columns plus loaded_at (when present) and a boolean fit flag."""
    cols, ok = typed_columns(df, spec)
    extra = [F.col(LOADED_AT)] if LOADED_AT in df.columns else []
    return df.select(*cols, *extra, ok.alias(REJECT_FLAG))


def typed_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose typed fields all parse, typed; load rejects are left out."""
    flagged = with_fit_flag(df, spec)
    return flagged.where(F.col(REJECT_FLAG)).drop(REJECT_FLAG)


def rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows with at least one non-NULL typed field that fails, as raw text."""
    flagged = df.select("*", typed_columns(df, spec)[1].alias(REJECT_FLAG))
    return flagged.where(~F.col(REJECT_FLAG)).drop(REJECT_FLAG)
