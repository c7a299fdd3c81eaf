"""Fetch GeoJSON layers from remote feature services, page by page, on executors.

Requests are rows of a DataFrame (URL plus query parameters), so pages are
fetched in parallel by tasks and no response passes through the driver.
A failed request (an HTTP error status) fails its task and so the job.
The fetch function can be replaced, for example by one reading local files.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geointake.session import new_work_dir

Fetcher = Callable[[str, dict], str]

PAGE_SIZE = 1000
MAX_WAVE = 1024


class Service(NamedTuple):
    """A feature service: its address, fixed query parameters and the names of its paging parameters."""

    url: str
    params: dict
    offset_param: str
    limit_param: str


def footprint_service(url: str) -> Service:
    """Asks for a fixed order, so that no feature repeats or is lost between responses."""
    return Service(url, {"$order": ":id"}, "$offset", "$limit")


def district_service(url: str) -> Service:
    """Asks for every row and field, with geometry, as GeoJSON and in a fixed order."""
    params = {"where": "1=1", "orderByFields": "OBJECTID", "outFields": "*", "f": "geojson", "returnGeometry": "true"}
    return Service(url, params, "resultOffset", "resultRecordCount")


def http_get(url: str, params: dict, timeout: float = 300.0) -> str:
    """GET ``url`` with ``params``; raise on an HTTP error status."""
    scheme = urllib.parse.urlparse(url).scheme
    full = url
    if params and scheme in ("http", "https"):
        full = f"{url}{'&' if '?' in url else '?'}{urllib.parse.urlencode(params)}"
    with urllib.request.urlopen(full, timeout=timeout) as response:
        status = getattr(response, "status", 200) or 200
        if status >= 400:
            raise RuntimeError(f"request to {url} failed with status {status}")
        return response.read().decode("utf-8")


def page_requests(spark: SparkSession, service: Service, first: int, last: int, page_size: int) -> DataFrame:
    """One request row per response from ``first`` up to ``last`` (from 1): url, parameters and number."""
    fields = [F.lit(v).alias(k) for k, v in service.params.items()]
    fields += [((F.col("id") - 1) * page_size).alias(service.offset_param),
               F.lit(page_size).alias(service.limit_param)]
    return spark.range(first, last).select(
        F.lit(service.url).alias("url"), F.to_json(F.struct(*fields)).alias("params"),
        F.col("id").cast("int").alias("response"))


def download_layer(
    spark: SparkSession,
    service: Service,
    properties: T.StructType,
    fetch: Fetcher | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Every feature of a service, with the number of the ``response`` that brought it.

    Responses are fetched in waves that double in size, until one holds fewer
    than ``page_size`` features, so no total has to be known beforehand.  A
    failed request fails the job, and so does a response without features: services also answer
    errors with status 200.
    """
    folder = new_work_dir(spark, "download_layer")
    first, wave = 1, 1
    while True:
        requests = page_requests(spark, service, first, first + wave, page_size)
        fetch_pages(requests, fetch).write.mode("append").parquet(folder)
        pages = spark.read.parquet(folder)
        features = F.from_json("body", "features array<string>")["features"]
        new = pages.where(F.col("response") >= first)
        wrong = new.where(features.isNull()).select(F.substring("body", 1, 200)).first()
        if wrong:
            raise RuntimeError(f"{service.url} answered without features: {wrong[0]}")
        if not new.where(F.size(features) < page_size).isEmpty():
            return features_from_pages(pages, properties, keep=("response",))
        first, wave = first + wave, min(2 * wave, MAX_WAVE)


def file_requests(spark: SparkSession, urls: list[str]) -> DataFrame:
    """Request rows for already-paged documents, one URL each, no parameters."""
    return spark.createDataFrame([(u, "{}") for u in urls], "url string, params string")


def fetch_pages(requests: DataFrame, fetch: Fetcher | None = None) -> DataFrame:
    """Fetch every request row on the executors and add the response's ``body``."""
    fetcher = fetch or http_get

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            # One response at a time, so that a task never holds many.
            for i in range(len(pdf)):
                row = pdf.iloc[i:i + 1]
                yield row.assign(body=fetcher(row["url"].iloc[0], json.loads(row["params"].iloc[0] or "{}")))

    partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = T.StructType([*requests.schema.fields, T.StructField("body", T.StringType())])
    return requests.repartition(partitions).mapInPandas(run, schema)


def features_from_pages(pages: DataFrame, properties: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each page body as a FeatureCollection: properties as columns plus geometry text.

    ``keep`` names columns of ``pages`` to repeat on each feature.
    """
    feature = T.StructType(
        [
            T.StructField("type", T.StringType()),
            T.StructField("properties", properties),
            T.StructField("geometry", T.StringType()),
        ]
    )
    collection = T.StructType([T.StructField("features", T.ArrayType(feature))])
    parsed = pages.select(*keep, F.from_json("body", collection, {"mode": "FAILFAST"}).alias("doc"))
    features = parsed.select(*keep, F.inline("doc.features"))
    return features.select(*keep, *[F.col(f"properties.{f.name}").alias(f.name) for f in properties.fields], "geometry")
