"""Discover releases on the publisher's site and reconcile them with the stored archives."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratebook.loader import discover
from ratebook.operators import discovery
from ratebook.publisher import FEE_SCHEDULE, Publisher
from ratebook.schemas import DOWNLOADS
from ratebook.sources.inputs import Inputs
from ratebook.sources.run_log import logged_run
from ratebook.sources.warehouse import Replace, Warehouse


def page_links(spark: SparkSession, source: str) -> DataFrame:
    """Return all links on each crawled page, numbered in document order."""
    links = discovery.extract_links(Inputs(spark, source).pages)
    return links.select("page_id", "url", "pos", "href")


def release_catalog(
    spark: SparkSession, source: str, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return each published release with its current link."""
    return discovery.release_catalog(Inputs(spark, source).pages, publisher)


def release_link_warnings(
    spark: SparkSession, source: str, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return release-like links with no parseable date, so none is silently skipped."""
    return discovery.release_link_warnings(Inputs(spark, source).pages, publisher)


def download_list(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    publisher: Publisher = FEE_SCHEDULE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write and return the ordered list of pending archive downloads for the fetcher.

    Excludes releases that are already loaded in the target or have a retained archive. Logs an
    error for each release with no archive URL.
    """
    warehouse = Warehouse(spark, target)
    with logged_run(warehouse, "download_list", "discover") as log:
        inputs = Inputs(spark, source, warehouse.root, as_of)
        downloads = discovery.assign_load_order(discover(log, inputs, publisher))
        missing_url_errors = downloads.filter("status <> 'ok'").selectExpr(
            "release_name",
            "status AS reason",
            "concat('no archive link was found at ', detail_url) AS detail",
        )
        log.commit(
            Replace(DOWNLOADS, downloads), log.errors("discover", missing_url_errors)
        )
    return warehouse.read(DOWNLOADS)


def catalog_counts(
    spark: SparkSession, source: str, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Count published releases, retained archives and pending releases."""
    inputs = Inputs(spark, source)
    return discovery.compute_catalog_counts(
        discovery.release_catalog(inputs.pages, publisher),
        discovery.list_retained_archives(inputs.held_files, publisher),
    )


def release_inventory(
    spark: SparkSession, source: str, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Reconcile published, landed and retained releases: backlog, withdrawals, duplicate files."""
    inputs = Inputs(spark, source)
    return discovery.build_release_inventory(
        discovery.release_catalog(inputs.pages, publisher),
        discovery.list_retained_archives(inputs.held_files, publisher),
        discovery.filter_archive_files(inputs.landed_files, publisher),
    )


def changed_archive_links(
    spark: SparkSession, source: str, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return archive links that changed between crawls, which name-based discovery would miss."""
    return discovery.find_changed_archive_links(Inputs(spark, source).pages, publisher)


def crawl_depths(
    spark: SparkSession, source: str, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return each page's link depth from the first listing page, or null if it is unreachable."""
    return discovery.compute_crawl_depths(Inputs(spark, source).pages, publisher)
