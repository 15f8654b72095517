"""Stage raw REST API responses.

A *fetch* is the set of responses with the same resource and fetch number: the pages of one full snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, format_string, isnull, min_by, when

from tierhouse.operators.numbering import add_row_numbers
from tierhouse.plans.batches import Batch
from tierhouse.plans.staging import next_batch_number, stage_snapshots
from tierhouse.sources.rest import RESOURCES, parse_page_records, parse_pages
from tierhouse.storage.scratch import materialize
from tierhouse.storage.warehouse import Warehouse

FAILED_FETCHES = "reports/failed_fetches"

# State key for the fetch number currently staged for each resource.
STAGED_FETCHES = "staged_fetches"


def validate_fetches(responses: DataFrame) -> DataFrame:
    """Return ``resource, fetch_no, pages, problem``, where ``problem`` is the first invalid page's error or null."""
    error = (
        when(~col("resource").isin(*RESOURCES), "unknown resource")
        .when(col("status_code") != 200, format_string("status %d", "status_code"))
        .when(isnull("elements"), "not a complete JSON array")
    )
    pages = parse_pages(responses).withColumn("problem", error)
    first_error = min_by(
        "problem", when(col("problem").isNotNull(), col("response_no"))
    )
    return pages.groupBy("resource", "fetch_no").agg(
        count("*").alias("pages"), first_error.alias("problem")
    )


def stage_responses(
    warehouse: Warehouse, responses: DataFrame, loaded_at: datetime
) -> None:
    """Overwrite staging tables with successful fetches in order, unless the same or a later fetch is already staged.

    Failed fetches and unknown resources are reported but not staged.
    """
    fetches = materialize(validate_fetches(responses))
    with warehouse.publishing() as txn:
        txn.replace(FAILED_FETCHES, fetches.dropna(subset=["problem"]))
    # Record numbers encode page and position. Response numbers can use all 64 bits, so number the pages by rank.
    page_ranks = add_row_numbers(
        responses.select("response_no").dropna().distinct(), ["response_no"], "page"
    )
    for fetch_no, resource in sorted(
        fetches.where(isnull("problem")).select("fetch_no", "resource").collect()
    ):
        with warehouse.publishing() as txn:
            staged_fetches = txn.state(STAGED_FETCHES)
            if resource in staged_fetches and staged_fetches[resource] >= fetch_no:
                continue
            pages = responses.where(
                (col("resource") == resource) & (col("fetch_no") == fetch_no)
            )
            # Repartition to parallelize parsing, since a fetch's pages tend to be concentrated in a few files.
            pages = (
                pages.select("response_no", "body")
                .repartition("response_no")
                .join(page_ranks, "response_no", "left")
            )
            records = materialize(parse_page_records(pages, resource, fetch_no))
            batch = Batch(next_batch_number(txn), loaded_at, full=True)
            stage_snapshots(txn, {RESOURCES[resource][0]: records}, batch)
            staged_fetches[resource] = fetch_no
