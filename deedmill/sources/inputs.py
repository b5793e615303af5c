"""Readers for the input tables, stored as named Parquet datasets in a single directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedmill import schemas
from deedmill.operators.versions import get_latest_uploads
from deedmill.session import apply_tuning_conf

SCHEMAS = {
    "regions": schemas.REGIONS_SCHEMA,
    "job_runs": schemas.RUNS_SCHEMA,
    "api_pages": schemas.REQUESTS_SCHEMA,
    "raw_documents": schemas.UPLOADS_SCHEMA,
    "raw_items": schemas.ITEMS_SCHEMA,
    "curated_trades": schemas.CURATED_SCHEMA,
}


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    apply_tuning_conf(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def _repartition_for_parsing(
    source_df: DataFrame, df: DataFrame, *keys: str
) -> DataFrame:
    """Repartition ``df`` across all cores, unless ``source_df`` has more partitions than cores.

    Bodies compress very well, so a few input splits can hold a large amount of parsing work.
    """
    num_cores = source_df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if source_df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, *keys)
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``api_pages`` for parsing, spreading even duplicate requests across partitions."""
    requests_df = read_input(spark, data_dir, "api_pages")
    return _repartition_for_parsing(
        requests_df, requests_df, "request_id", "_metadata.row_index"
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_documents``, partitioned for parsing."""
    uploads_df = read_input(spark, data_dir, "raw_documents")
    return _repartition_for_parsing(uploads_df, uploads_df, "upload_id")


def read_latest_uploads(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Read the latest upload per region-month for parsing, optionally filtered to one month."""
    uploads_df = read_input(spark, data_dir, "raw_documents")
    filtered_df = (
        uploads_df if month is None else uploads_df.filter(col("deal_ymd") == month)
    )
    return _repartition_for_parsing(
        uploads_df, get_latest_uploads(filtered_df), "upload_id"
    )
