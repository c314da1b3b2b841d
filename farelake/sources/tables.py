"""Typed scans of the landed and cleansed tables.

A table is read with a fixed schema by column name: columns are pruned at the Parquet
scan, a column missing from some files reads as NULL there, and the stored types are the
ones the rest of the package expects. Paths are always arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake import schemas

RESPONSE_ROW = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("landed_ts", T.TimestampNTZType()),
        T.StructField("departure", T.StringType()),
        T.StructField("arrival", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        *schemas.RESPONSE.fields,
    ]
)


def _label_fields() -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in schemas.LABELS]


def table_schema(name: str) -> T.StructType | None:
    if name == "search_responses":
        return RESPONSE_ROW
    if name == "raw_payloads":
        return schemas.RAW_PAYLOADS
    if name in schemas.CLEANSED:
        return T.StructType(schemas.struct_of(schemas.CLEANSED[name]).fields + _label_fields())
    return None


def table_path(base: str, name: str) -> str:
    """Location of a table in a folder of tables, stored as ``<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``base`` with its fixed schema."""
    return read_path(spark, table_path(base, name), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a file or a partitioned folder holding table ``name`` with its fixed schema."""
    schema = table_schema(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_stored(
    spark: SparkSession, path: str, schema: T.StructType | str, kind: str = "parquet"
) -> DataFrame | None:
    """The files under ``path``, or None where nothing has been written yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.schema(schema).format(kind).load(path)


def conform(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Select ``columns`` by name with their types; an absent column becomes a typed NULL."""
    present = set(df.columns)
    out = []
    for name, dtype in columns:
        if name in present:
            out.append(F.col(name).cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def scan_external(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Typed read of a cleansed table folder under ``base`` (absent columns read as NULL)."""
    return read_path(spark, f"{base.rstrip('/')}/{table}", table)


def sink_table(
    df: DataFrame, path: str, columns: list[tuple[str, T.DataType]], mode: str = "append",
    defaults: dict[str, object] | None = None,
) -> None:
    """Write ``df`` conformed to ``columns``; absent columns take ``defaults`` (else NULL)."""
    defaults = defaults or {}
    present = set(df.columns)
    filled = df.withColumns(
        {name: F.lit(value) for name, value in defaults.items() if name not in present}
    )
    conform(filled, columns).write.mode(mode).parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType | str) -> None:
    """Make ``path`` a readable (possibly empty) Parquet table by appending no rows to it."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
