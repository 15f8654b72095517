"""Read the delivery service's REST resources. Each is a full snapshot served as JSON arrays of flat objects."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    posexplode,
    raise_error,
    transform,
    transform_values,
    try_element_at,
    when,
)

from tierhouse.functions.json_values import (
    variant_to_array,
    variant_to_map,
    exact_text,
    quote_json_numbers,
)
from tierhouse.functions.pay import parse_money
from tierhouse.operators.frames import project, create_literal_df
from tierhouse.operators.parsing import with_parsed_json
from tierhouse.sources.file_order import file_position, with_file_rank
from tierhouse.sources.schemas import get_raw_schema
from tierhouse.storage.scratch import materialize

# Raw table and ID column for each resource.
RESOURCES = {
    "delivery": ("api_delivery", "delivery_id"),
    "deliveryman": ("api_deliveryman", "deliveryman_id"),
}
# JSON key that holds the ID in each resource's response.
ID_KEYS = {"delivery": "delivery_id", "deliveryman": "_id"}

# Bits reserved for a record's position in its page. A page is a single string, too small to overflow them.
RECORD_BITS = 30


class UnknownResourceError(LookupError):
    """Raised when the service has no resource with the requested name."""


def resource_urls(endpoint: str, resource: str, pages: int | None = None) -> list[str]:
    """Build a resource's request URLs: one per page, or a single URL if it is not paginated."""
    page_params = (
        [{}] if pages is None else [{"page": page} for page in range(1, pages + 1)]
    )
    return [
        f"{endpoint}?{urlencode({'table_name': resource, **params})}"
        for params in page_params
    ]


def fetch_pages(
    spark: SparkSession, urls: Sequence[str], connections: int = 8, timeout: float = 60
) -> DataFrame:
    """Fetch the URLs on the executors as ``page, body`` rows. An HTTP error fails the task, which Spark retries."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                with urlopen(request["url"], timeout=timeout) as response:
                    yield pa.record_batch(
                        {"page": [request["page"]], "body": [response.read().decode()]}
                    )

    requests = create_literal_df(spark, enumerate(urls), "page bigint, url string")
    partitioned_df = requests.repartitionByRange(min(connections, len(urls)), "page")
    return partitioned_df.mapInArrow(fetch_partition, "page bigint, body string")


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved response files as ``page, body`` rows. Pages are numbered in natural sort order of file name."""
    raw_df = spark.read.text(folder, wholetext=True)
    ranked_df = with_file_rank(
        raw_df.select("value", file_position()), raw_df.inputFiles(), "page"
    )
    return ranked_df.select("page", col("value").alias("body"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``body`` into an ``elements`` column, which is null unless the body is a single valid JSON array."""
    return with_parsed_json(pages, "elements", "body").withColumn(
        "elements", variant_to_array(col("elements"))
    )


def parse_page_records(pages: DataFrame, resource: str, load_no: int) -> DataFrame:
    """Parse a resource's pages into the columns of its raw table as strings, matching fields by name.

    A bad value never invalidates its record: numbers keep full precision, and arrays and objects become compact
    JSON. Records are numbered by page and position. A record without an ID also retains its raw ``element``, which
    need not be an object. A body that is not a JSON array, such as an error message, fails the job that reads it.
    """
    table, id_column = _get_resource_config(resource)
    error = raise_error(
        concat(lit(f"{resource} did not answer with a JSON array on page "), "page")
    )
    object_flags = transform(
        coalesce("elements", error), lambda element: variant_to_map(element).isNotNull()
    )
    zipped_elements = arrays_zip(
        object_flags.alias("is_object"),
        from_json(quote_json_numbers("body"), "array<string>").alias("text"),
    )
    elements = parse_pages(pages).select(
        "page", posexplode(zipped_elements).alias("pos", "element")
    )
    field_map = when(
        col("element.is_object"), from_json("element.text", "map<string,string>")
    )
    records = elements.withColumn(
        "members", transform_values(field_map, lambda _, value: exact_text(value))
    )

    fields = {
        name: try_element_at("members", lit(name))
        for name in get_raw_schema(table).names
    }
    fields[id_column] = try_element_at("members", lit(ID_KEYS[resource]))
    fields["element"] = when(
        fields[id_column].isNull(), exact_text(col("element.text"))
    )
    record_no = col("page") * (1 << RECORD_BITS) + col("pos")
    return project(records, fields | {"record_no": record_no, "load_no": lit(load_no)})


def read_resource(
    spark: SparkSession,
    service: str,
    resource: str,
    load_no: int = 1,
    pages: int | None = None,
) -> DataFrame:
    """Read a snapshot of a resource. ``service`` is an HTTP endpoint, or a folder with a subfolder per resource.

    Records are materialized eagerly, so a bad response fails here, and downstream jobs and their retries all see
    the same snapshot without calling the service again. Tips in whole cents are normalized to two decimal places.
    """
    _get_resource_config(resource)
    if service.startswith(("http://", "https://")):
        responses = fetch_pages(spark, resource_urls(service, resource, pages))
    else:
        responses = read_saved_pages(spark, f"{service}/{resource}")
    records = parse_page_records(responses, resource, load_no)
    if "tips" in records.columns:
        normalized_tips = when(
            col("tips").rlike(r"^-?\d+(\.\d\d?)?\z"), parse_money("tips").cast("string")
        )
        records = records.withColumn("tips", coalesce(normalized_tips, "tips"))
    return materialize(records)


def read_service(
    spark: SparkSession, service: str, load_no: int = 1, pages: int | None = None
) -> dict[str, DataFrame]:
    """Read all resources, keyed by raw table name."""
    return {
        table: read_resource(spark, service, name, load_no, pages)
        for name, (table, _) in RESOURCES.items()
    }


def _get_resource_config(resource: str) -> tuple[str, str]:
    if resource not in RESOURCES:
        raise UnknownResourceError(
            f"unknown resource {resource!r}; there are {', '.join(RESOURCES)}"
        )
    return RESOURCES[resource]
