"""The paged download as a Spark data source: one partition per pathogen, paging on executors.

``spark.read.format("amr_paged")`` asks the records service for every record
of each configured taxon, following the cursor chain from ``*`` with the same
stop rules as the recorded-page walk (:func:`amrlake.sources.pages.stop_reason`).
A chain is sequential, so parallelism is the number of taxa; each partition
streams its pages and never holds more than one page in memory.

Options:

* ``taxa``: comma-separated taxon ids (one partition each);
* ``transport``: ``module:factory`` naming a function that takes the options
  and returns the page transport, or leave it out and give ``base_url`` for
  the public HTTP API;
* ``page_size`` (default 25000), ``timeout`` (default 120 s), ``retries`` (default 3),
  ``pause`` (seconds between pages, default 0.5);
* ``on_error``: ``fail`` (default) fails the task after the retries, ``skip``
  ends that taxon's chain at the failed page, as the original download did.

A transport has ``fetch_page(taxon_id, cursor, page_size) -> (status, next_cursor, body)``.
"""

from __future__ import annotations

import http.client
import importlib
import json
import re
import time
from datetime import datetime, timezone
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from amrlake import schemas
from amrlake.sources.pages import MARKED_NUMBER, NUMBER_MARK, START_CURSOR, stop_reason

FORMAT = "amr_paged"

SCHEMA = (
    "requested_taxon bigint, cursor string, position int, "
    + ", ".join(f"{f} string" for f in schemas.RAW_FIELDS)
    + ", record string, fetched_at timestamp"
)


class HttpPageTransport:
    """GET ``eq(taxon_id,T)&limit(N)&cursor(C)&sort(+genome_id)``; the next cursor is the X-Cursor-Mark header."""

    def __init__(self, base_url: str, timeout: float = 120.0):
        self.base_url = base_url
        self.timeout = timeout

    def fetch_page(self, taxon_id: int, cursor: str, page_size: int):
        query = f"eq(taxon_id,{taxon_id})&limit({page_size})&cursor({cursor})&sort(+genome_id)"
        request = urllib.request.Request(
            f"{self.base_url}?{urllib.parse.quote(query, safe='(),&=*+')}",
            headers={"accept": "application/json", "content-type": "application/rqlquery+x-www-form-urlencoded"},
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.headers.get("X-Cursor-Mark"), response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, None, err.read().decode("utf-8", "replace")


def _records(body: str) -> list:
    """The records of a page body; an error when the body is cut off or reports a failure.

    Numbers are marked strings, so that they can be written as they were sent.
    """
    marked = lambda number: NUMBER_MARK + number
    data = json.loads(body, parse_float=marked, parse_int=marked)
    if isinstance(data, dict):
        data = data.get("data", [] if not data else None)
    if not isinstance(data, list):
        raise ValueError("the page holds no list of records")
    return data


def _text(value):
    if value is None:
        return None
    text = value if isinstance(value, str) else _json(value)
    return re.sub(MARKED_NUMBER, r"\1", text)


def _json(value) -> str:
    """Compact JSON text with its numbers as they were sent."""
    return re.sub(MARKED_NUMBER, r"\1", json.dumps(value, separators=(",", ":"), ensure_ascii=False))


def _transport(options: dict):
    spec = options.get("transport")
    if spec:
        module, _, factory = spec.partition(":")
        return getattr(importlib.import_module(module), factory)(options)
    return HttpPageTransport(options["base_url"], float(options.get("timeout", 120)))


class _TaxonPartition(InputPartition):
    def __init__(self, taxon_id: int):
        super().__init__(taxon_id)
        self.taxon_id = taxon_id


class PagedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        taxa = [t.strip() for t in self.options.get("taxa", "").split(",") if t.strip()]
        return [_TaxonPartition(int(t)) for t in taxa]

    def read(self, partition) -> Iterator[tuple]:
        transport = _transport(self.options)
        page_size = int(self.options.get("page_size", 25000))
        retries = int(self.options.get("retries", 3))
        pause = float(self.options.get("pause", 0.5))
        on_error = self.options.get("on_error", "fail")
        taxon = partition.taxon_id
        cursor, previous, taken = START_CURSOR, None, set()
        while True:
            status, next_cursor, records, problem = None, None, None, None
            fetched_at = None
            for attempt in range(retries):
                fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
                try:
                    status, next_cursor, body = transport.fetch_page(taxon, cursor, page_size)
                    if status == 200:
                        records = _records(body)
                        break
                    problem = f"status {status}"
                except (OSError, ValueError, http.client.HTTPException) as err:
                    problem = repr(err)
                time.sleep(pause * (2**attempt))
            if records is None:
                if on_error == "skip":
                    return
                raise RuntimeError(f"taxon {taxon}: page at cursor {cursor!r} failed: {problem}")
            if records:
                taken.add(cursor)
            for position, record in enumerate(records):
                fields = record if isinstance(record, dict) else {}
                yield (
                    taxon,
                    cursor,
                    position,
                    *[_text(fields.get(f)) for f in schemas.RAW_FIELDS],
                    _json(record),
                    fetched_at,
                )
            if stop_reason(cursor, status, len(records), next_cursor, previous, taken) is not None:
                return
            previous, cursor = cursor, next_cursor
            time.sleep(pause)


class PagedSource(DataSource):
    """Records of each configured taxon, downloaded page by page."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.read.format("amr_paged")`` available in this session."""
    spark.dataSource.register(PagedSource)


def download(spark, taxa, **options):
    """All records of the given taxa from the paged service, every field as text."""
    register(spark)
    reader = spark.read.format(FORMAT).option("taxa", ",".join(str(t) for t in taxa))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
