"""Working copies of a dataset's stored tables, for catalog jobs that modify them."""

from pyspark.sql import SparkSession

from viewmart.schemas import Fields
from viewmart.sinks.warehouse import FolderWarehouse
from viewmart.sources.datasets import STORED_NAMES, table_path
from viewmart.workspace import new_output_path


def create_empty_warehouse(
    spark: SparkSession, added_fields: Fields | None = None
) -> FolderWarehouse:
    """Create an empty warehouse in the Spark session's shared directory."""
    return FolderWarehouse(spark, new_output_path(spark, "warehouse"), added_fields)


def clone_stored_warehouse(
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    added_fields: Fields | None = None
) -> FolderWarehouse:
    """Shallow clone the named stored tables (all five by default) into a new warehouse.

    The clone is copy-on-write, so creating it copies no data regardless of table size.
    """
    warehouse = create_empty_warehouse(spark, added_fields)
    for name in table_names or STORED_NAMES:
        warehouse.tables[name].adopt(table_path(data_dir, STORED_NAMES[name]))
    return warehouse
