"""Register partitioned tables in the Spark catalog so they can be queried by name."""

from pyspark.sql.types import StructType

from deedmill.sources.folders import HadoopPath
from deedmill.sources.partitioned import PartitionedTable


def _location(table: PartitionedTable, table_name: str) -> str | None:
    """Return the location of ``table_name`` according to the catalog, or None for a view."""
    details_df = table.spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table_name}
    )
    row = details_df.filter("col_name = 'Location'").first()
    return row and HadoopPath(table.spark, row["data_type"]).uri


def publish(table: PartitionedTable, table_name: str) -> None:
    """Register ``table`` as ``table_name`` if needed, add any new columns and sync partitions.

    The table is registered as external, so the catalog does not manage its data files.
    """
    spark, args = table.spark, {"name": table_name}
    if not table.folder.has():
        table.append(table.read())
    if not spark.catalog.tableExists(table_name):
        location = table.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({table.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(table.partition_by)}) LOCATION '{location}'",
            args,
        )
    elif _location(table, table_name) != table.path:
        raise ValueError(
            f"the name {table_name} is taken by a table outside {table.path}"
        )
    elif new_columns := set(table.schema.names) - set(spark.table(table_name).columns):
        new_fields = StructType(
            [field for field in table.schema if field.name in new_columns]
        )
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_fields.toDDL()})", args
        )
    spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args)
