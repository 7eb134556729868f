"""Fetch search-result pages from a paged REST server on executors.

``PagedSearchDataSource`` (format ``paged_search``) plans one input
partition per (resource, time slice).  Each task requests its slice's first
page with the search parameters, then follows the ``next`` links of the
pages it receives, emitting one row per page as it arrives.  Parallelism
comes from disjoint ``_lastUpdated`` slices, because a chain of links is
inherently sequential.

A fetch error (HTTP failure, invalid JSON or a non-Bundle body) is emitted
as a row with ``error`` set, and the slice stops there; the caller records
the run as failed and keeps the previous bound.

The transport is replaceable: ``http`` (the default) uses the standard
library, and ``files`` answers each URL from a folder of saved pages, so the
source can be exercised without network access.
"""

from __future__ import annotations

import hashlib
import json
import os
import urllib.parse
import urllib.request
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

PAGE_SCHEMA = ("resource string, slice_id bigint, page_number bigint, url string, request_params string, "
               "fetched_at timestamp, body string, error string")


def url_key(url: str) -> str:
    """File name under which the ``files`` transport stores the answer to ``url``."""
    return hashlib.sha256(url.encode("utf-8")).hexdigest() + ".json"


def full_url(url: str, params: dict | None) -> str:
    if not params:
        return url
    return f"{url}?{urllib.parse.urlencode(params, doseq=True)}"


class HttpTransport:
    def __init__(self, timeout: float):
        self.timeout = timeout

    def get(self, url: str) -> str:
        req = urllib.request.Request(url, headers={"Accept": "application/fhir+json"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return resp.read().decode("utf-8")


class FileTransport:
    def __init__(self, folder: str):
        self.folder = folder

    def get(self, url: str) -> str:
        path = os.path.join(self.folder, url_key(url))
        if not os.path.exists(path):
            raise FileNotFoundError(f"no saved answer for {url}")
        with open(path, encoding="utf-8") as fh:
            return fh.read()


def make_transport(options: dict):
    kind = options.get("transport", "http")
    if kind == "files":
        return FileTransport(options["folder"])
    return HttpTransport(float(options.get("timeout", "30")))


def next_url(page: dict) -> str | None:
    for link in page.get("link") or []:
        if isinstance(link, dict) and link.get("relation") == "next":
            return link.get("url")
    return None


class SliceFetch(InputPartition):
    """One resource's chain of pages for one ``_lastUpdated`` window."""

    def __init__(self, resource: str, slice_id: int, params: dict):
        super().__init__((resource, slice_id))
        self.resource = resource
        self.slice_id = slice_id
        self.params = params


class PagedSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        slices = json.loads(self.options["slices"])
        return [SliceFetch(s["resource"], int(s["slice_id"]), s["params"]) for s in slices]

    def read(self, partition: SliceFetch):
        return follow_chain(self.options, partition)


def follow_chain(options: dict, partition: SliceFetch):
    """Pages of one slice, from its first request along the next links.

    The chain ends with the page that has no next link, or one that was
    requested before: some servers link a last page to itself.
    """
    transport = make_transport(options)
    max_pages = int(options.get("max_pages", "0")) or None
    url = full_url(f"{options['base_url'].rstrip('/')}/{partition.resource}", partition.params)
    params_text: str | None = json.dumps(partition.params)
    requested: set[str] = set()
    while url and url not in requested and (max_pages is None or len(requested) < max_pages):
        requested.add(url)
        fetched_at = datetime.now(timezone.utc)
        body = error = page = None
        try:
            body = transport.get(url)
            page = json.loads(body)
            if not isinstance(page, dict) or page.get("resourceType") != "Bundle":
                raise ValueError("not a Bundle")
        except Exception as err:
            error = f"{type(err).__name__}: {err}"
        yield (partition.resource, partition.slice_id, len(requested), url, params_text, fetched_at, body, error)
        if error:
            return
        params_text = None
        url = next_url(page)


class ChangeStreamReader(DataSourceStreamReader):
    """The same searches as a stream of changes.

    An offset is the ``_lastUpdated`` instant up to which all changes were asked
    for, so Spark's checkpoint holds the whole state.  A batch asks for what changed
    after the offset before it.  A request that fails stops the stream before its
    offset is committed; the restarted stream asks for the same window again.
    """

    def __init__(self, options: dict):
        self.options = options

    def initialOffset(self) -> dict:
        return {"updated_until": ""}

    def latestOffset(self) -> dict:
        return {"updated_until": self.options.get("until") or datetime.now(timezone.utc).isoformat()}

    def partitions(self, start: dict, end: dict):
        upper = datetime.fromisoformat(end["updated_until"])
        initial = datetime.fromisoformat(self.options["initial"])
        lower = datetime.fromisoformat(start["updated_until"]) if start["updated_until"] else None
        if lower and upper < lower:
            raise ValueError(f"changes up to {lower.isoformat()} are stored; the stream can't end at {upper.isoformat()}")
        if lower:  # changes can reach the server's index late; asking for some again finds them
            lower = max(initial, lower - timedelta(seconds=float(self.options.get("overlap_seconds", "0"))))
        slices = plan_slices({r: lower for r in self.options["resources"].split(",")}, upper, initial,
                             int(self.options.get("slices_per_resource", "1")), int(self.options.get("page_size", "500")))
        return [SliceFetch(s["resource"], s["slice_id"], s["params"]) for s in slices]

    def read(self, partition: SliceFetch):
        for row in follow_chain(self.options, partition):
            if row[-1]:
                raise RuntimeError(f"request {row[3]} failed: {row[-1]}")
            yield row


class PagedSearchDataSource(DataSource):
    """Spark data source ``paged_search``: pages of paged FHIR searches, fetched on executors."""

    @classmethod
    def name(cls) -> str:
        return "paged_search"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedSearchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return ChangeStreamReader(self.options)


def slice_params(lower: datetime | None, upper: datetime, initial: datetime, page_size: int) -> dict:
    """Search parameters of one slice: ``ge`` the initial date on a first load, ``gt`` the bound later."""
    lo = f"ge{initial.date().isoformat()}" if lower is None else f"gt{lower.isoformat()}"
    return {"_count": page_size, "_lastUpdated": [lo, f"le{upper.isoformat()}"]}


def plan_slices(bounds: dict[str, datetime | None], run_ts: datetime, initial: datetime,
                slices_per_resource: int = 1, page_size: int = 500) -> list[dict]:
    """Cut each resource's window (bound, run_ts] into disjoint time slices.

    The first slice of a first load is closed below (``ge``), every other
    slice is open below (``gt``) and closed above (``le``), so each record
    falls in exactly one slice.
    """
    out = []
    for resource, lower in bounds.items():
        start = lower or initial
        step = (run_ts - start) / slices_per_resource
        for i in range(slices_per_resource):
            lo = None if (lower is None and i == 0) else start + step * i
            hi = run_ts if i == slices_per_resource - 1 else start + step * (i + 1)
            params = slice_params(lo, hi, initial, page_size)
            out.append({"resource": resource, "slice_id": i, "params": params})
    return out


def plan_even_slices(bounds: dict[str, datetime | None], run_ts: datetime, initial: datetime,
                     count: Callable[[str, dict], int], most: int = 5000, page_size: int = 500) -> list[dict]:
    """Like :func:`plan_slices`, but each window is halved until ``count`` finds at most ``most`` records in it.

    ``count`` gets a resource and the search parameters of a window.  Windows end
    at whole seconds, except for the last, and are not cut below one second.
    """
    out = []
    for resource, lower in bounds.items():
        todo, number = [(lower, run_ts)], 0
        while todo:  # the earliest window is on top
            low, high = todo.pop()
            begin = low or initial
            params = slice_params(low, high, initial, page_size)
            middle = (begin + (high - begin) / 2).replace(microsecond=0)
            if high - begin > timedelta(seconds=1) and begin < middle and count(resource, params) > most:
                todo += [(middle, high), (low, middle)]
                continue
            out.append({"resource": resource, "slice_id": number, "params": params})
            number += 1
    return out


def count_on_server(base_url: str, options: dict) -> Callable[[str, dict], int]:
    """Asks the server how many records a search has, without fetching them."""
    transport = make_transport(options)

    def count(resource: str, params: dict) -> int:
        window = {"_summary": "count", "_lastUpdated": params["_lastUpdated"]}
        return int(json.loads(transport.get(full_url(f"{base_url.rstrip('/')}/{resource}", window))).get("total", 0))

    return count


def stream_changes(spark: SparkSession, base_url: str, resources: tuple[str, ...], initial: datetime, transport: str = "http",
                   **options) -> DataFrame:
    """Pages with everything that changes on the server, as a stream; see :class:`ChangeStreamReader` for ``options``."""
    spark.dataSource.register(PagedSearchDataSource)
    reader = (spark.readStream.format("paged_search").option("base_url", base_url).option("transport", transport)
              .option("resources", ",".join(resources)).option("initial", initial.isoformat()))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def read_pages(spark: SparkSession, base_url: str, slices: list[dict], transport: str = "http",
               **options) -> DataFrame:
    """Pages of every planned slice, fetched in parallel by executors."""
    spark.dataSource.register(PagedSearchDataSource)
    reader = (spark.read.format("paged_search").option("base_url", base_url)
              .option("slices", json.dumps(slices, default=str)).option("transport", transport))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
