"""Type mappings between Spark and relational databases, and decimal narrowing."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_NARROWED = ("decimal(38,0)", "decimal(2,0)")


def narrow_decimals(df: DataFrame, types: Iterable[str] = DEFAULT_NARROWED,
                    on_overflow: str = "null") -> DataFrame:
    """Cast every column of the listed decimal types to int, keeping column order.

    ``on_overflow="null"`` turns values outside the int range into null;
    ``"error"`` fails the job on such a value (ANSI cast).
    """
    wanted = {t.replace(" ", "") for t in types}
    cols = []
    for name, dtype in df.dtypes:
        if dtype.replace(" ", "") in wanted:
            c = F.col(name).try_cast("int") if on_overflow == "null" else F.col(name).cast("int")
            cols.append(c.alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def narrowed_columns(df: DataFrame, types: Iterable[str] = DEFAULT_NARROWED) -> list[str]:
    wanted = {t.replace(" ", "") for t in types}
    return [n for n, d in df.dtypes if d.replace(" ", "") in wanted]


def database_write_type(dtype: T.DataType) -> str:
    """Target column type used when exporting to the operational database."""
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "VARCHAR2(255)"
    if isinstance(dtype, T.BooleanType):
        return "NUMBER(1)"
    if isinstance(dtype, T.ByteType):
        return "NUMBER(3)"
    if isinstance(dtype, T.ShortType):
        return "NUMBER(5)"
    if isinstance(dtype, T.IntegerType):
        return "NUMBER(10)"
    if isinstance(dtype, T.LongType):
        return "NUMBER(19)"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return "NUMBER(19,4)"
    if isinstance(dtype, T.BinaryType):
        return "BLOB"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "DATE"
    if isinstance(dtype, T.DecimalType):
        if dtype.precision == 38 and dtype.scale == 18:
            return "NUMBER(38,4)"
        return f"NUMBER({dtype.precision},{dtype.scale})"
    raise ValueError(f"no database type for {dtype.simpleString()}")


def database_write_types(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, database_write_type(f.dataType)) for f in schema.fields]


def ingest_type(db_type_name: str) -> str:
    """Warehouse type for a source database type name in text ingestion.

    Exactly ``number`` and ``number(9)`` become int; every other name string.
    """
    name = db_type_name.strip().lower().replace(" ", "")
    return "int" if name in ("number", "number(9)") else "string"
