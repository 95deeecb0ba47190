"""Jobs that process the sharing service's response log. Each publishes its result with an error report."""

from pyspark.sql import DataFrame

from herdpool.operators import catalog, manifests
from herdpool.storage.scratch import materialize
from herdpool.storage.versions import publish_tables


def list_shares(responses: DataFrame, output: str) -> dict[str, DataFrame]:
    """Publish the ``shares`` listed in each pull, and the ``unreadable_pages``."""
    pages = materialize(catalog.parse_listing_pages(responses, catalog.SHARE_LISTING))
    tables = {
        "shares": catalog.extract_catalog_shares(pages),
        "unreadable_pages": catalog.unreadable_pages(pages),
    }
    return publish_tables(tables, output)


def list_tables(responses: DataFrame, output: str) -> dict[str, DataFrame]:
    """Publish the ``tables`` listed in each pull, and the ``unreadable_pages``."""
    pages = materialize(catalog.parse_listing_pages(responses, catalog.TABLE_LISTING))
    tables = {
        "tables": catalog.extract_catalog_tables(pages),
        "unreadable_pages": catalog.unreadable_pages(pages),
    }
    return publish_tables(tables, output)


def list_files(responses: DataFrame, output: str) -> dict[str, DataFrame]:
    """Publish the ``files`` listed in valid manifests, and the ``faulty_manifests`` with their error and body."""
    parsed = materialize(manifests.logged_manifests(responses))
    invalid = manifests.faulty_manifests(parsed).join(
        responses.select("response_id", "body"), "response_id"
    )
    return publish_tables(
        {"files": manifests.manifest_files(parsed), "faulty_manifests": invalid}, output
    )


def plan_downloads(responses: DataFrame, output: str) -> dict[str, DataFrame]:
    """Publish the ``download_plan`` for every pull, and the ``empty_pulls`` that list no tables."""
    listed_tables = materialize(
        catalog.get_distinct_tables(
            catalog.parse_listing_pages(responses, catalog.TABLE_LISTING)
        )
    )
    tables = {
        "download_plan": manifests.download_plan(
            listed_tables, manifests.logged_manifests(responses)
        ),
        "empty_pulls": catalog.empty_pulls(catalog.get_pulls(responses), listed_tables),
    }
    return publish_tables(tables, output)
