"""Record-level jobs: merging subscriber records, field expansion, schema work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gantry.sinks.quarantine import divide

STB_FIELDS = ["user_id", "area_code", "create_date", "stb_id", "product_code", "user_type", "stb_type"]


def stb_fields(log: DataFrame, line_col: str = "line") -> DataFrame:
    """Split subscriber lines (minus a trailing CR) at ``|`` with empty fields kept."""
    line = F.regexp_replace(F.col(line_col), r"\r\z", "")
    return log.withColumn("_fields", F.split(line, r"\|", -1))


def stb_user_merge(log: DataFrame, seq_col: str = "seq", line_col: str = "line",
                   store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge subscriber lines into one record per user.

    * create_date and area_code come from the user's line with the smallest seq;
    * stb_id and stb_type from the line with the greatest stbType;
    * product_code and user_type from the line with the greatest userType.

    Both comparisons are on text (code point order, '' least); ties go to the
    smaller seq.  Lines with fewer than seven fields are returned as rejects (see :func:`divide` for ``store``).
    The merge is one aggregation with partial aggregation before the shuffle,
    so a user with very many lines is combined on each executor first.
    """
    f = stb_fields(log, line_col)
    complete, rejected = divide(f, F.size("_fields") >= 7, [seq_col, "_fields"], log.columns, store)
    rows = complete.select(
        F.col(seq_col).alias("seq"),
        *[F.get(F.col("_fields"), i).alias(n) for i, n in enumerate(STB_FIELDS)],
    )
    neg_seq = -F.col("seq")
    merged = rows.groupBy("user_id").agg(
        F.min_by(F.struct("create_date", "area_code"), F.col("seq")).alias("_first"),
        F.max_by(F.struct("stb_id", "stb_type"), F.struct("stb_type", neg_seq)).alias("_stb"),
        F.max_by(F.struct("product_code", "user_type"), F.struct("user_type", neg_seq)).alias("_user"),
    )
    out = merged.select(
        "user_id",
        F.col("_first.create_date").alias("create_date"),
        F.col("_stb.stb_id").alias("stb_id"),
        F.col("_first.area_code").alias("area_code"),
        F.col("_user.product_code").alias("product_code"),
        F.col("_user.user_type").alias("user_type"),
        F.col("_stb.stb_type").alias("stb_type"),
    )
    out = out.withColumn(
        "out_line",
        F.concat(F.col("user_id"), F.lit(" "),
                 F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in
                                    ["create_date", "stb_id", "area_code", "product_code", "user_type", "stb_type"]])),
    )
    return out, rejected


def _field_splitter():
    from pyspark.sql.functions import udtf

    @udtf(returnType="field_no: int, field: string", useArrow=True)
    class SplitFields:
        """User table function: one row per '|'-separated field of a line."""

        def eval(self, line: str | None):
            if line is None:
                return
            if line.endswith("\r"):
                line = line[:-1]
            for i, value in enumerate(line.split("|"), start=1):
                yield i, value

    return SplitFields


def stb_line_fields(spark: SparkSession, log: DataFrame, seq_col: str = "seq",
                    line_col: str = "line") -> DataFrame:
    """One row per field of every subscriber line, through a user table function.

    Returns ``seq, field_no, field``; lines of any field count are expanded.
    """
    splitter = _field_splitter()
    return log.lateralJoin(
        splitter(F.col(line_col).outer()).alias("f")
    ).select(F.col(seq_col).alias("seq"), F.col("f.field_no"), F.col("f.field"))


def stb_line_fields_native(log: DataFrame, seq_col: str = "seq", line_col: str = "line") -> DataFrame:
    """The same expansion with built-in expressions only."""
    return log.select(
        F.col(seq_col).alias("seq"),
        F.posexplode(F.split(F.regexp_replace(F.col(line_col), r"\r\z", ""), r"\|", -1)).alias("field_no", "field"),
    ).withColumn("field_no", (F.col("field_no") + 1).cast("int"))


def write_with_metrics(df: DataFrame, path: str, value_col: str, seed: int = 10,
                       fmt: str = "parquet", mode: str = "overwrite") -> dict:
    """Write ``df`` and gather count, seeded sum and mean in the same pass.

    The metrics are observed while the write runs, so no second scan happens.
    The seed is added to the sum but not the count, so it leaks into the mean.
    """
    obs = Observation("write_metrics")
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(value_col)).alias("sum"),
    )
    observed.write.mode(mode).format(fmt).save(path)
    m = obs.get
    n = m["n"]
    total = m["sum"]
    seeded = seed + (total if total is not None else 0)
    mean = (float(seeded) / n) if n else None
    return {"n": n, "seeded_sum": seeded, "mean": mean}


def annotate_columns(df: DataFrame, comments: DataFrame, owner: str, table_name: str,
                     fail_on_missing: bool = True) -> DataFrame:
    """Attach column comments (matched by name, ignoring ASCII case) as metadata.

    A null comment becomes ''.  A column without a comment entry is an error
    unless ``fail_on_missing`` is false.  Only the comments of one table reach
    the driver (one row per column).
    """
    rows = (
        comments.where((F.col("owner") == owner) & (F.col("table_name") == table_name))
        .select(F.upper("column_name").alias("c"), F.coalesce("comments", F.lit("")).alias("t"))
        .distinct()
        .collect()
    )
    by_name: dict[str, str] = {}
    for r in rows:
        by_name.setdefault(r["c"], r["t"])
    cols = []
    for name in df.columns:
        key = name.upper()
        if key not in by_name:
            if fail_on_missing:
                raise ValueError(f"column {name!r} of {owner}.{table_name} has no comment entry")
            cols.append(F.col(name))
            continue
        cols.append(F.col(name).alias(name, metadata={"comment": by_name[key]}))
    return df.select(*cols)


def schema_comments(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: position (from 1), column_name and comment."""
    rows = [(i + 1, f.name, f.metadata.get("comment")) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, comment string")


_WHOLE = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
#: Decimal digits that the largest number of each whole type has.
_DIGITS = [3, 5, 10, 19]


def widens(own: T.DataType, wanted: T.DataType) -> bool:
    """Whether every value of one type is also one of the other, without loss."""
    if own.simpleString() == wanted.simpleString():
        return True
    if type(own) in _WHOLE:
        place = _WHOLE.index(type(own))
        if isinstance(wanted, T.DecimalType):
            return wanted.precision - wanted.scale >= _DIGITS[place]
        return type(wanted) in _WHOLE[place:] or (isinstance(wanted, T.DoubleType) and place < 3)
    if isinstance(own, T.DecimalType) and isinstance(wanted, T.DecimalType):
        return wanted.scale >= own.scale and wanted.precision - wanted.scale >= own.precision - own.scale
    return (type(own), type(wanted)) in {(T.FloatType, T.DoubleType), (T.DateType, T.TimestampType)}


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Bind columns by name to a declared record type and drop the rest.

    Matching follows ``spark.sql.caseSensitive`` (case-insensitive by
    default).  A missing field or a type that cannot be widened safely is a
    ``ValueError``, before any row is read.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    exact = df.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    own = {field.name if exact else field.name.lower(): field.dataType for field in df.schema}
    for field in schema:
        found = own.get(field.name if exact else field.name.lower())
        if found is None:
            raise ValueError(f"no column for the declared field {field.name}")
        if not widens(found, field.dataType):
            raise ValueError(f"column {field.name} is {found.simpleString()}, which does not fit {field.dataType.simpleString()}")
    return df.to(schema)
