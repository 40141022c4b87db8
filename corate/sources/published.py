"""Tables that readers find by name while jobs replace them as a whole.

A job writes the new rows to a folder of their own and then tells the catalog
that the table, or one of its partitions, lies there.  That is one step: whoever
reads the name gets all of the old rows or all of the new ones, and a job that
stops before it leaves the old ones in place.  No file is changed or deleted, so
queries that are still reading the old rows finish, and earlier contents stay
where they were until someone clears them away.

The tables are external Parquet tables: any Spark session with the same catalog
reads them with ``spark.table`` or SQL.  If two jobs replace the same table at
once, the one that finishes last wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corate.sources import stages


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def _quoted(table: str) -> str:
    return ".".join(f"`{part}`" for part in table.split("."))


def _literal(value: object) -> str:
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def _check(spark: SparkSession, table: str, schema: StructType) -> None:
    """Refuse a table whose files belong to the catalog, or that has other columns."""
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} is not an external table")
    known = _shape(spark.table(_quoted(table)).schema)
    if known != _shape(schema):
        raise ValueError(f"{table} has the columns {known}")


def replace_table(df: DataFrame, table: str, root: str) -> DataFrame:
    """Make ``table`` consist of the rows of ``df``, stored below ``root``; gives the table.

    The table is created if there is none of that name.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(table)
    if exists:
        _check(spark, table, df.schema)
    stored = stages.write_attempt(df, root)
    if exists:
        spark.sql(f"ALTER TABLE {_quoted(table)} SET LOCATION {_literal(stored)}")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=stored, source="parquet", schema=df.schema)
    return spark.table(_quoted(table))


def _point(spark: SparkSession, table: str, column: str, value: object, stored: str) -> None:
    """Tell the catalog in which folder a partition lies."""
    part = f"PARTITION (`{column}` = {_literal(value)})"
    spark.sql(f"ALTER TABLE {_quoted(table)} ADD IF NOT EXISTS {part} LOCATION {_literal(stored)}")
    spark.sql(f"ALTER TABLE {_quoted(table)} {part} SET LOCATION {_literal(stored)}")
    spark.catalog.refreshTable(table)


def _partitioned(spark: SparkSession, table: str, root: str, schema: StructType, column: str) -> None:
    """Create the table if there is none of that name."""
    if spark.catalog.tableExists(table):
        _check(spark, table, schema)
        return
    columns = ", ".join(f"`{name}` {kind}" for name, kind in _shape(schema))
    spark.sql(f"CREATE TABLE {_quoted(table)} ({columns}) USING parquet PARTITIONED BY (`{column}`) LOCATION {_literal(root)}")


def replace_partition(df: DataFrame, table: str, root: str, column: str, value: object) -> DataFrame:
    """Make the rows of ``df`` all that ``table`` has for one ``value`` of its partition column.

    ``df`` has the other columns; ``column`` comes last in the table and has the
    type of ``value``, a whole number, a date or a text.  Other partitions are not
    touched.  Gives the table.
    """
    spark = df.sparkSession
    typed = spark.createDataFrame([(value,)], [column]).schema[column]
    _partitioned(spark, table, root, StructType([*df.schema.fields, typed]), column)
    _point(spark, table, column, value, stages.write_attempt(df, f"{root.rstrip('/')}/{column}={value}"))
    return spark.table(_quoted(table))


def restore_partitions(spark: SparkSession, table: str, root: str, schema: StructType) -> DataFrame:
    """Tell the catalog about all partitions stored below ``root``; gives the table.

    For a catalog that doesn't outlive its session, or that missed a step.  The
    last column of ``schema`` is the partition column; of each value the newest
    complete copy counts.  Running it again changes nothing.
    """
    column = schema.fields[-1].name
    _partitioned(spark, table, root, schema, column)
    for name, folder in stages.child_folders(spark, root):
        stored = stages.latest_attempt(spark, folder) if name.startswith(f"{column}=") else None
        if stored is not None:
            _point(spark, table, column, name.split("=", 1)[1], stored)
    return spark.table(_quoted(table))
