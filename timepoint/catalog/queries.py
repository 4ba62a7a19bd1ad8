"""Catalog report queries over the tables of an extract."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.catalog import audit, feeds
from timepoint.sources.extract import Extract
from timepoint.sources.inventory import read_inventory


def agency_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List the agencies and named systems in the JSON inventory, with feed counts and coverage."""
    return feeds.list_agencies(
        read_inventory(spark, Extract(spark, folder).as_inventory_json())
    )


def current_feed_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current feed for each agency, system and feed type."""
    return feeds.get_current_feeds(Extract(spark, folder).inventory)


def latest_feed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten latest partition dates in the archive for each feed."""
    return audit.get_latest_dates(Extract(spark, folder).feeds)


def feed_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each feed partition key in the archive and inventory matches its encoded URL."""
    extract = Extract(spark, folder)
    return audit.audit_feed_keys(extract.feeds, extract.inventory)


def inventory_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each feed's actual date range and row count with the inventory."""
    extract = Extract(spark, folder)
    return audit.reconcile_inventory(extract.feeds, extract.inventory)


def archive_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return date ranges that are listed in the inventory but missing from the archive."""
    extract = Extract(spark, folder)
    return audit.find_coverage_gaps(extract.feeds, extract.inventory)
