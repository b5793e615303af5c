"""Schema evolution: add complex code and cancellation columns to the published curated table."""

from pyspark.sql import DataFrame

from deedmill.lake import SCHEMA_EVOLVED_MARKER, Lake
from deedmill.operators.cleaning import ADDED_COLUMNS_SPEC, accepted, build_spec_columns
from deedmill.operators.versions import get_latest_snapshots
from deedmill.schemas import CURATED_COLUMNS
from deedmill.sources.catalog import publish


def evolve_schema(lake: Lake, items: DataFrame, table_name: str) -> None:
    """Add the new columns to the catalog table and backfill the months in ``items``.

    Files in other partitions are not rewritten and read as null in the new columns. The columns
    are declared before any file contains them, so the job is safe to interrupt and rerun.
    Subsequent loads of raw documents also populate them.
    """
    publish(lake.trades, table_name)
    lake.trades.folder.mark(SCHEMA_EVOLVED_MARKER)
    publish(lake.trades, table_name)
    backfill_df = accepted(get_latest_snapshots(items)).select(
        *CURATED_COLUMNS, *build_spec_columns(ADDED_COLUMNS_SPEC)
    )
    lake.trades.replace(backfill_df.distinct())
    publish(lake.trades, table_name)
