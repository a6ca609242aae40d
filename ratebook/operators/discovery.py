"""Discover releases that still need downloading from crawled pages and directory listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    octet_length,
    posexplode,
    struct,
    substring_index,
    try_element_at,
)

from ratebook.functions.markup import link_targets
from ratebook.functions.text import (
    contains_ignore_case,
    extract_first_number,
    extract_release_name,
)
from ratebook.operators import graphs
from ratebook.operators.skew import join_lookup
from ratebook.operators.windows import OrderedGroups, previous
from ratebook.publisher import FEE_SCHEDULE, Publisher
from ratebook.sources.scratch import materialize


def extract_links(pages: DataFrame) -> DataFrame:
    """Explode each page's ``html`` into one row per link, with a 0-based ``pos`` and ``href``."""
    return pages.select(
        "*", posexplode(link_targets("html")).alias("pos", "href")
    ).drop("html")


def extract_release_links(
    pages: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return index page links to releases after the cutoff, with their ``release_name``."""
    # Cast to double: it handles numbers of any length precisely enough for the cutoff comparison.
    is_recent = (
        f"reason IS NULL AND try_cast(number AS double) > {publisher.release_cutoff}"
    )
    return (
        _find_candidate_releases(pages, publisher)
        .filter(is_recent)
        .drop("number", "reason")
    )


def release_link_warnings(
    pages: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Report index links that look like releases but have no integer to compare to the cutoff."""
    return (
        _find_candidate_releases(pages, publisher)
        .filter("reason IS NOT NULL")
        .groupBy("href", "reason")
        .agg(count("*").alias("n_links"), F.max("page_id").alias("last_page_id"))
    )


def release_catalog(pages: DataFrame, publisher: Publisher = FEE_SCHEDULE) -> DataFrame:
    """Return one row per available release, with its most recently crawled link."""
    return (
        extract_release_links(pages, publisher)
        .groupBy("release_name")
        .agg(expr("max(struct(page_id, pos, href)) AS latest"))
        .select("release_name", "latest.href", "latest.page_id")
    )


def filter_archive_files(
    files: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Keep files whose name contains the archive marker, and add their ``release_name``."""
    file_name = col("file_name")
    archives = files.filter(file_name.contains(publisher.archive_marker))
    return archives.withColumn("release_name", extract_release_name(file_name))


def list_retained_archives(
    retained_files: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return the archives in the directory listing of files retained by previous loads."""
    return filter_archive_files(retained_files.filter("is_file"), publisher)


def pending_releases(releases: DataFrame, completed: DataFrame) -> DataFrame:
    """Return rows whose ``release_name`` is not in ``completed``."""
    completed_names = completed.select("release_name").distinct()
    return join_lookup(releases, completed_names, ["release_name"], "left_anti")


def completed_releases(
    releases: DataFrame, retained: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Return rows whose ``release_name`` is in ``retained`` or ``loaded``."""
    completed_names = (
        retained.select("release_name").union(loaded.select("release_name")).distinct()
    )
    return join_lookup(releases, completed_names, ["release_name"], "left_semi")


def pending_files(files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return rows whose ``file_name`` does not match a loaded ledger entry.

    Entries normally match by file name. Entries created from staged rows have no file name and
    match every file in their release.
    """
    loaded_files = loaded.select("file_name").filter("file_name IS NOT NULL")
    loaded_releases = loaded.filter("file_name IS NULL").selectExpr(
        "release_name AS own_release"
    )
    return (
        files.withColumn("own_release", extract_release_name(col("file_name")))
        .transform(join_lookup, loaded_files, ["file_name"], "left_anti")
        .transform(join_lookup, loaded_releases, ["own_release"], "left_anti")
        .drop("own_release")
    )


def unmerged_downloads(queue: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return queued downloads whose file has not been merged by another load type.

    Other load types track files by file name, which may differ from the release name on the site.
    """
    return pending_files(queue, loaded.filter("load_seq IS NULL"))


def pending_downloads(
    pages: DataFrame,
    retained_files: DataFrame,
    loaded: DataFrame,
    publisher: Publisher = FEE_SCHEDULE,
) -> DataFrame:
    """Return available releases not yet retained or loaded, with their detail and archive URLs.

    ``status`` is ``no_page`` if the detail page was never fetched and ``no_link`` if its latest
    fetch has no archive link. A URL is never carried over from another release. Only the latest
    fetch of each pending release's detail page is parsed.
    """
    retained = list_retained_archives(retained_files, publisher).select("release_name")
    completed = retained.union(loaded.select("release_name"))
    latest_fetches = (
        pages.filter("html IS NOT NULL")
        .groupBy("url")
        .agg(F.max("page_id").alias("page_id"))
    )
    pending = materialize(
        pending_releases(release_catalog(pages, publisher), completed)
        .select("release_name", _page_url("href", publisher).alias("url"))
        .join(latest_fetches, "url", "left")
        .withColumnRenamed("url", "detail_url")
    )
    archive_url = concat(lit(publisher.site_url), _last_archive_link(publisher))
    fetched = (
        pending.join(pages, "page_id")
        .select("release_name", "detail_url", archive_url.alias("archive_url"))
        .withColumn("status", expr("IF(archive_url IS NULL, 'no_link', 'ok')"))
    )
    unfetched = pending.filter("page_id IS NULL")
    return fetched.union(
        unfetched.selectExpr("release_name", "detail_url", "NULL", "'no_page'")
    )


def with_landed_file(downloads: DataFrame, archives: DataFrame) -> DataFrame:
    """Add the ``file_name`` downloaded from each archive URL, using the max if there are several."""
    landed = (
        archives.groupBy("url").agg(F.max("file_name")).toDF("archive_url", "file_name")
    )
    return join_lookup(downloads, landed, ["archive_url"])


def missing_archives(queue: DataFrame) -> DataFrame:
    """Return a failure row for each download that ``with_landed_file`` matched to no file."""
    return queue.filter("file_name IS NULL").selectExpr(
        "release_name",
        "'fetch' AS stage",
        "IF(status = 'ok', 'not_landed', status) AS reason",
        "concat('no archive came from ', coalesce(archive_url, detail_url)) AS detail",
    )


def assign_load_order(releases: DataFrame) -> DataFrame:
    """Materialize the releases (one row each) and add a 1-based ``load_seq`` ordered by name."""
    queue = materialize(releases.withColumn("queue", lit(0)))
    window = OrderedGroups.of(queue, ["queue"], ["release_name"])
    return window.number(queue, "load_seq").drop("queue")


def compute_catalog_counts(catalog: DataFrame, retained: DataFrame) -> DataFrame:
    """Return a single row counting available releases, retained archives and pending releases."""
    return _aggregate_by_release(catalog, retained).selectExpr(
        "count_if(offered) AS n_available",
        "zeroifnull(sum(n_held)) AS n_held",
        "count_if(offered AND n_held = 0) AS n_pending",
    )


def build_release_inventory(
    catalog: DataFrame, retained: DataFrame, landed: DataFrame
) -> DataFrame:
    """Return availability and archive statistics per available, retained or landed release."""
    landing_stats = landed.groupBy("release_name").agg(
        count("*").alias("n_landed"),
        F.sum(octet_length("file_bytes")).alias("landed_bytes"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return (
        _aggregate_by_release(catalog, retained)
        .join(landing_stats, "release_name", "full")
        .fillna(0)
        .fillna(False)
    )


def find_changed_archive_links(
    pages: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return detail page fetches whose archive link changed since the previous fetch."""
    fetches = materialize(
        pages.filter("page_kind = 'detail' AND html IS NOT NULL").select(
            "page_id", "url", "fetched_at", _last_archive_link(publisher).alias("href")
        )
    )
    return (
        OrderedGroups.of(fetches, ["url"], ["page_id"])
        .scan(fetches, before=previous("struct(href)"))
        .filter("before IS NOT NULL AND before.href IS DISTINCT FROM href")
        .selectExpr(
            "page_id",
            "url",
            "fetched_at",
            "before.href AS old_href",
            "href AS new_href",
        )
    )


def compute_crawl_depths(
    pages: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Compute each page's shortest link distance from a root index page, or null if unreachable."""
    hrefs = array_distinct(link_targets("html")).alias("hrefs")
    latest_fetches = materialize(_get_latest_fetches(pages, "page_kind", hrefs))
    is_root = (col("page_kind") == "index") & col("url").endswith(
        publisher.first_page_suffix
    )
    # Index pages form a pagination chain, roughly in the order they were first crawled.
    links = latest_fetches.withColumn("href", explode("hrefs")).select(
        col("page_id").alias("source"),
        _page_url("href", publisher).alias("url"),
        expr("IF(page_kind = 'index', first_page_id, NULL) AS position"),
    )
    edges = join_lookup(
        links, latest_fetches.selectExpr("url", "page_id AS target"), ["url"], "inner"
    )
    nodes = latest_fetches.select(
        col("page_id").alias("node"), is_root.alias("is_root")
    )
    depths = graphs.compute_shortest_depths(nodes, edges.drop("url"))
    return latest_fetches.join(depths, expr("page_id = node")).select(
        "url", "page_kind", "depth"
    )


def _find_candidate_releases(pages: DataFrame, publisher: Publisher) -> DataFrame:
    """Return index links containing the release token, with a ``reason`` for invalid numbers."""
    reason = (
        "IF(number = '', 'no_number', IF(number LIKE '%.%', 'decimal_number', NULL))"
    )
    return (
        extract_links(pages.filter("page_kind = 'index'"))
        .filter(contains_ignore_case(col("href"), publisher.release_token))
        .withColumn("release_name", substring_index("href", "/", -1))
        .withColumn("number", extract_first_number(col("release_name")))
        .withColumn("reason", expr(reason))
    )


def _aggregate_by_release(catalog: DataFrame, retained: DataFrame) -> DataFrame:
    return (
        catalog.selectExpr("release_name", "true AS offered")
        .unionByName(retained.selectExpr("release_name", "false AS offered"))
        .groupBy("release_name")
        .agg(
            expr("bool_or(offered) AS offered"), expr("count_if(NOT offered) AS n_held")
        )
    )


def _get_latest_fetches(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from each URL's latest successful fetch without shuffling the HTML."""
    return (
        pages.filter("html IS NOT NULL")
        .select("url", "page_id", struct("page_id", *columns).alias("facts"))
        .groupBy("url")
        .agg(F.min("page_id").alias("first_page_id"), F.max("facts").alias("facts"))
        .select("url", "first_page_id", "facts.*")
    )


def _last_archive_link(publisher: Publisher) -> Column:
    links = F.filter(
        link_targets("html"), lambda href: href.contains(publisher.archive_marker)
    )
    return try_element_at(links, lit(-1))


def _page_url(href_col: str, publisher: Publisher) -> Column:
    # Match the crawler's stored URLs: it adds a slash even if the link already starts with one.
    return concat(lit(f"{publisher.site_url}/"), href_col)
