"""Routing changes of every captured source table into a lake table of its own.

Columns are typed as the source database declares them. The lake keeps the schema of each table, and a column
whose declared type changes gets the narrowest type that holds all values of both. Files written before keep their
type: they lie in the folder of an earlier schema version, and ``read_routed`` casts them to the newest one.
"""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.convert import text_to_type
from kestrel.functions.times import epoch_millis_to_instant
from kestrel.operators import cdc
from kestrel.session import path_exists

SCHEMA_ROWS = "db_name STRING, table_name STRING, column_name STRING, column_type STRING, version BIGINT"
_INTEGERS = {T.ByteType(): 3, T.ShortType(): 5, T.IntegerType(): 10, T.LongType(): 19}
_DECLARED = {"tinyint": T.ByteType(), "smallint": T.ShortType(), "mediumint": T.IntegerType(), "int": T.IntegerType(), "integer": T.IntegerType(),
             "bigint": T.LongType(), "datetime": T.TimestampNTZType(), "timestamp": T.TimestampNTZType(), "date": T.DateType()}


def declared_type(mysql_type: str | None) -> T.DataType:
    """The type that holds a declared MySQL type; text for all that has no exact counterpart."""
    name, *sizes = re.findall(r"\w+", (mysql_type or "").lower()) or [""]
    if "unsigned" in sizes and name in _DECLARED:
        return T.DecimalType(20, 0) if name == "bigint" else T.LongType()
    if name in ("decimal", "numeric"):
        precision, scale = (int(sizes[0]), int(sizes[1]) if sizes[1:] and sizes[1].isdigit() else 0) if sizes and sizes[0].isdigit() else (10, 0)
        return T.DecimalType(precision, scale) if precision <= 38 else T.StringType()
    return _DECLARED.get(name, T.StringType())


def wider(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type that holds the values of both, at last text."""
    if a == b:
        return a
    if a in _INTEGERS and b in _INTEGERS:
        return max(a, b, key=_INTEGERS.get)
    if {a, b} == {T.DateType(), T.TimestampNTZType()}:
        return T.TimestampNTZType()
    sizes = [(_INTEGERS[t], 0) if t in _INTEGERS else (t.precision - t.scale, t.scale) for t in (a, b) if t in _INTEGERS or isinstance(t, T.DecimalType)]
    if len(sizes) == 2:
        whole, scale = (max(s) for s in zip(*sizes))
        if whole + scale <= 38:
            return T.DecimalType(whole + scale, scale)
    return T.StringType()


def _schemas(spark: SparkSession, lake_path: str, before: int | None = None) -> dict[tuple, tuple[int, dict[str, T.DataType]]]:
    """Of each (database, table) the newest schema version and its columns, as of a batch."""
    root = f"{lake_path}/schemas"
    if not path_exists(spark, root):
        return {}
    rows = spark.read.schema(f"{SCHEMA_ROWS}, epoch BIGINT").parquet(root)
    if before is not None:
        rows = rows.where(F.col("epoch") < before)
    newest: dict[tuple, dict[int, dict]] = {}
    for r in rows.collect():  # a row for each column of each schema, not of the data
        newest.setdefault((r.db_name, r.table_name), {}).setdefault(r.epoch, {})[r.column_name] = (r.version, r.column_type)
    return {key: (next(iter(last.values()))[0], {c: T.DataType.fromDDL(t) for c, (_, t) in last.items()})
            for key, epochs in newest.items() for last in [epochs[max(epochs)]]}


def _folder(lake_path: str, db_name: str | None, table_name: str | None) -> str:
    part = lambda kind, name: f"no_{kind}" if name is None else f"{kind}={quote(name, safe='')}"
    return f"{lake_path}/tables/{part('database', db_name)}/{part('table', table_name)}"


def route_batch(lake_path: str):
    """foreachBatch function: the changes of each source table go to that table's folder.

    Only table, column and type names are collected. Columns without a declared type are text, and rows
    without a table name have a folder of their own. A replayed batch replaces what it wrote before.
    """
    def process(df: DataFrame, epoch_id: int) -> None:
        spark, df = df.sparkSession, df.persist()
        try:
            rows = cdc.row_images(df)
            names = ["db_name", "table_name"]
            held = rows.select(*names, F.explode(F.map_keys("row_image")).alias("column"), F.lit(None).cast("string").alias("type"))
            declared = cdc.readable(df).where(F.size("env.data") > 0).select(
                F.col("env.database").alias("db_name"), F.col("env.table").alias("table_name"), F.explode("env.mysqlType").alias("column", "type"))
            known, found = _schemas(spark, lake_path, epoch_id), {}
            for r in sorted(held.unionAll(declared).distinct().collect(), key=lambda r: r.type is None):
                columns = found.setdefault((r.db_name, r.table_name), dict(known.get((r.db_name, r.table_name), (0, {}))[1]))
                if r.type is not None:
                    columns[r.column] = wider(columns.get(r.column, declared_type(r.type)), declared_type(r.type))
                columns.setdefault(r.column, T.StringType())
            changed = []
            for (db_name, table_name), columns in found.items():
                version, before = known.get((db_name, table_name), (epoch_id, {}))
                if any(columns[c] != t for c, t in before.items()):
                    version = epoch_id
                if columns != before:
                    changed += [(db_name, table_name, c, t.simpleString(), version) for c, t in columns.items()]
                typed = [text_to_type(F.try_element_at("row_image", F.lit(c)), t).alias(c) for c, t in sorted(columns.items())]
                (rows.where(F.col("db_name").eqNullSafe(db_name) & F.col("table_name").eqNullSafe(table_name))
                 .select(*cdc.ROW_KEY, "change_type", epoch_millis_to_instant(F.col("es")).alias("event_time"), F.struct(*typed).alias("row"))
                 .write.mode("overwrite").parquet(f"{_folder(lake_path, db_name, table_name)}/version={version}/epoch={epoch_id}"))
            spark.createDataFrame(changed, SCHEMA_ROWS).coalesce(1).write.mode("overwrite").parquet(f"{lake_path}/schemas/epoch={epoch_id}")
        finally:
            df.unpersist()
    return process


def read_routed(spark: SparkSession, lake_path: str, db_name: str | None, table_name: str | None) -> DataFrame:
    """All changes of a source table, with the columns and types of its newest schema."""
    _, columns = _schemas(spark, lake_path)[db_name, table_name]
    path = _folder(lake_path, db_name, table_name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    versions = [f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    parts = []
    for version in versions:
        part = spark.read.option("mergeSchema", "true").parquet(f"{path}/{version}")
        held = part.schema["row"].dataType.names
        parts.append(part.select(*cdc.ROW_KEY, "change_type", "event_time",
                                 *((F.col("row")[c] if c in held else F.lit(None)).cast(t).alias(c) for c, t in sorted(columns.items()))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out
