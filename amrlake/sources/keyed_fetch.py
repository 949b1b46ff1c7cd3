"""Fetching isolate metadata from a remote service, in id batches, on executors.

The distinct ids never reach the driver: they are spread over partitions and
each task sends its ids in batches of at most ``batch`` per request.  The
transport is any picklable object with ``fetch(ids, fields) -> list[dict]``;
:class:`HttpTransport` speaks the public genome API's query language.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from amrlake import schemas


class HttpTransport:
    """GET requests of the form ``in(genome_id,(a,b))&select(f1,f2)&limit(n+10)``."""

    def __init__(self, base_url: str, timeout: float = 60.0, retries: int = 3, pause: float = 0.3):
        self.base_url = base_url
        self.timeout = timeout
        self.retries = retries
        self.pause = pause

    def fetch(self, ids: Sequence[str], fields: Sequence[str]) -> list[dict]:
        """All rows of the ids.  An answer as long as its limit may be cut, so it is asked for again
        in two halves, or with a higher limit for a single id."""
        limit = len(ids) + 10
        rows = self._request(ids, fields, limit)
        while len(rows) >= limit:
            if len(ids) > 1:
                half = len(ids) // 2
                return self.fetch(ids[:half], fields) + self.fetch(ids[half:], fields)
            limit *= 10
            rows = self._request(ids, fields, limit)
        return rows

    def _request(self, ids: Sequence[str], fields: Sequence[str], limit: int) -> list[dict]:
        query = f"in(genome_id,({','.join(ids)}))&select({','.join(fields)})&limit({limit})"
        url = f"{self.base_url}?{urllib.parse.quote(query, safe='(),&=*')}"
        request = urllib.request.Request(url, headers={"accept": "application/json"})
        last_error: Exception | None = None
        for attempt in range(self.retries):
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    data = json.loads(response.read().decode("utf-8"))
                time.sleep(self.pause)
                rows = data.get("data") if isinstance(data, dict) else data
                if not isinstance(rows, list):
                    raise ValueError("the answer holds no list of rows")
                return rows
            except (OSError, ValueError, http.client.HTTPException) as err:
                last_error = err
                time.sleep(self.pause * (2**attempt))
        raise RuntimeError(f"metadata request failed after {self.retries} attempts") from last_error


FETCHED_SCHEMA = T.StructType(list(schemas.METADATA.fields) + [T.StructField("fetched_at", T.TimestampType())])


def _fetch_partition(transport, fields: Sequence[str], batch: int, on_error: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = [i for i in frame["genome_id"].tolist() if i is not None]
            for start in range(0, len(ids), batch):
                chunk = ids[start : start + batch]
                try:
                    rows = transport.fetch(chunk, list(fields))
                except Exception:
                    if on_error == "skip":
                        continue
                    raise
                out = pd.DataFrame(rows)
                for name in schemas.METADATA_FIELDS:
                    if name not in out.columns:
                        out[name] = None
                out = out[list(schemas.METADATA_FIELDS)].astype(object)
                out = out.where(out.notna(), None)
                for name in schemas.METADATA_FIELDS:
                    out[name] = out[name].map(lambda v: None if v is None else str(v))
                out["fetched_at"] = pd.Timestamp(datetime.now(timezone.utc)).tz_localize(None)
                yield out

    return run


def fetch_by_keys(
    keys: DataFrame,
    transport,
    fields: Sequence[str] = schemas.METADATA_FIELDS,
    batch: int = 200,
    partitions: int | None = None,
    on_error: str = "fail",
) -> DataFrame:
    """Metadata rows for the distinct ``genome_id`` values of ``keys``, fetched in batches.

    ``partitions`` bounds the number of concurrent requesters (and so the load
    on the service).  A failed request fails the task, which Spark retries;
    ``on_error="skip"`` drops the batch instead.  Absent fields come back NULL.
    """
    ids = keys.select("genome_id").filter("genome_id IS NOT NULL").distinct()
    if partitions:
        ids = ids.repartition(partitions)
    return ids.mapInPandas(_fetch_partition(transport, fields, batch, on_error), FETCHED_SCHEMA)
