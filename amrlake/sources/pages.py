"""Recorded paged downloads: unwrapping bodies and following cursor chains.

A download of one pathogen is a *crawl*: it starts with cursor ``*`` and each
response names the next cursor in a header.  Responses carry the records as a
JSON array, or as the array under ``data`` of an object.

Walking a chain is inherently sequential, so it is the one step here that runs
Python: ``applyInPandas`` per crawl over the page *headers* only (cursor, next
cursor, status, record count; roughly a hundred bytes per page), never over the
bodies.  A crawl of ``N`` records has ``N / page size`` headers, so even a
download of a billion records at 25,000 per page gives a 40,000-row group.
Bodies are counted and exploded in parallel, one page per row, by JVM JSON
functions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amrlake import schemas

# Why a walk stopped, in the order the rules are checked.
STOP_REASONS = (
    "failed",
    "empty",
    "no_header",
    "same_cursor",
    "previous_cursor",
    "revisit",
    "unknown_cursor",
)

START_CURSOR = "*"

WALK_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("taxon_id", T.LongType()),
        T.StructField("cursor", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("visited", T.BooleanType()),
        T.StructField("taken", T.BooleanType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("pages_recorded", T.LongType()),
        T.StructField("stop_reason", T.StringType()),
    ]
)


def _is_array_body(body: Column) -> Column:
    return F.ltrim(body).startswith("[")


# Spark's JSON functions write numbers anew when they become text (0.50 as 0.5).  Numbers are
# therefore parsed as strings that start with a character which no text may contain.
NUMBER_MARK = "\ufdd0"
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][-+.0-9eE]*+)'
MARKED_NUMBER = f'"?{NUMBER_MARK}([-+.0-9eE]*)"?'


def mark_numbers(json: Column) -> Column:
    """JSON text with every number as a marked string; :func:`unmark_numbers` undoes it."""
    # A string leaves both control characters side by side, a number leaves them around itself.
    found = F.regexp_replace(json, _STRING_OR_NUMBER, "$1\x01$2\x02")
    outside = F.replace(found, F.lit("\x01\x02"), F.lit(""))
    opened = F.replace(outside, F.lit("\x01"), F.lit(f'"{NUMBER_MARK}'))
    return F.replace(opened, F.lit("\x02"), F.lit('"'))


def unmark_numbers(text: Column) -> Column:
    """Text taken from marked JSON, with its numbers as they were sent."""
    return F.when(F.contains(text, F.lit(NUMBER_MARK)), F.regexp_replace(text, MARKED_NUMBER, "$1")).otherwise(text)


def record_fields(record: Column, schema: T.StructType = schemas.RAW_RECORD) -> Column:
    """A parsed record struct with the numbers in its text fields as they were sent."""
    fields = F.struct(*(unmark_numbers(record.getField(name)).alias(name) for name in schema.fieldNames()))
    return F.when(record.isNotNull(), fields)


def record_texts(body: Column) -> Column:
    """The records of a body as an array of their compact JSON texts, numbers as they were sent.

    A JSON array gives its elements, an object gives the elements under
    ``data``; an object without ``data`` or any other body gives none.
    """
    marked = mark_numbers(body)
    as_array = F.from_json(marked, T.ArrayType(T.StringType()))
    wrapped = F.from_json(marked, T.StructType([T.StructField("data", T.ArrayType(T.StringType()))]))
    records = F.coalesce(
        F.when(_is_array_body(body), as_array).otherwise(wrapped.getField("data")),
        F.array().cast(T.ArrayType(T.StringType())),
    )
    return F.transform(records, unmark_numbers)


def record_structs(body: Column, schema: T.StructType = schemas.RAW_RECORD) -> Column:
    """The records of a body parsed to ``schema`` with every field as text.

    Strings come without quotes, numbers as they were sent (``573.0``, ``0.50``);
    booleans and lists keep their compact JSON text (``[101,102]``); a missing key
    or JSON null is NULL; keys outside the schema are dropped.
    """
    marked = mark_numbers(body)
    as_array = F.from_json(marked, T.ArrayType(schema))
    wrapped = F.from_json(marked, T.StructType([T.StructField("data", T.ArrayType(schema))]))
    records = F.coalesce(
        F.when(_is_array_body(body), as_array).otherwise(wrapped.getField("data")),
        F.array().cast(T.ArrayType(schema)),
    )
    return F.transform(records, lambda record: record_fields(record, schema))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (crawl, cursor); recorded repeats are identical copies."""
    return pages.dropDuplicates(["crawl_id", "cursor"])


def page_headers(pages: DataFrame) -> DataFrame:
    """The small per-page facts a walk needs.

    Records are counted before repeated pages are removed, so no body is shuffled.
    """
    body = F.col("body")
    n = F.when(_is_array_body(body), F.json_array_length(body)).otherwise(
        F.json_array_length(F.get_json_object(body, "$.data"))
    )
    headers = pages.select(
        "crawl_id",
        "taxon_id",
        "cursor",
        "status",
        "next_cursor",
        F.coalesce(n, F.lit(0)).cast("long").alias("n_records"),
    )
    return distinct_pages(headers)


def stop_reason(
    cursor: str,
    status: int,
    n_records: int,
    next_cursor: str | None,
    previous: str | None,
    taken: set[str],
    known=None,
) -> str | None:
    """Why a walk stops at this page, or None to go on with ``next_cursor``.

    The rules, in order: a status other than 200 (``failed``), no records
    (``empty``), no next cursor (``no_header``), the page's own cursor
    (``same_cursor``), the previous cursor (``previous_cursor``), a page already
    taken (``revisit``), and, when ``known`` is given, a cursor with no page
    (``unknown_cursor``).  ``taken`` includes the current page.
    """
    if status != 200:
        return "failed"
    if n_records <= 0:
        return "empty"
    if next_cursor is None or (isinstance(next_cursor, float) and pd.isna(next_cursor)):
        return "no_header"
    if next_cursor == cursor:
        return "same_cursor"
    if next_cursor == previous:
        return "previous_cursor"
    if next_cursor in taken:
        return "revisit"
    if known is not None and next_cursor not in known:
        return "unknown_cursor"
    return None


def walk_chain(headers: pd.DataFrame) -> pd.DataFrame:
    """Follow one crawl's cursor chain from ``*``; one output row per visited page.

    A page with a status other than 200 ends the walk and its records are not
    taken.  An empty page ends it too.  After a page with records the walk stops
    when the next cursor is missing, equals the page's own or the previous
    cursor, names a page already taken, or names no recorded page.
    """
    crawl_id = int(headers["crawl_id"].iloc[0])
    by_cursor = {row.cursor: row for row in headers.itertuples(index=False)}
    start = by_cursor.get(START_CURSOR)
    taxon = start.taxon_id if start is not None else headers["taxon_id"].iloc[0]
    taxon = None if pd.isna(taxon) else int(taxon)
    recorded = len(by_cursor)
    rows = []
    taken: set[str] = set()
    cursor, previous = START_CURSOR, None
    reason = None
    step = 0
    while True:
        page = by_cursor.get(cursor)
        if page is None:
            reason = "unknown_cursor"
            break
        has_records = page.status == 200 and page.n_records > 0
        rows.append([crawl_id, taxon, cursor, step, True, bool(has_records), int(page.n_records), recorded, None])
        if has_records:
            taken.add(cursor)
        reason = stop_reason(cursor, page.status, page.n_records, page.next_cursor, previous, taken, by_cursor)
        if reason is not None:
            break
        previous, cursor = cursor, page.next_cursor
        step += 1
    if rows:
        rows[-1][-1] = reason
    else:
        rows.append([crawl_id, taxon, None, None, False, False, 0, recorded, reason])
    return pd.DataFrame(rows, columns=WALK_SCHEMA.fieldNames())


def walk_pages(pages: DataFrame) -> DataFrame:
    """Walk every crawl; one row per visited page (``taken`` when its records count).

    A crawl with no ``*`` page yields one unvisited row carrying its stop reason.
    The last row of each crawl carries ``stop_reason``.
    """
    return page_headers(pages).groupBy("crawl_id").applyInPandas(walk_chain, WALK_SCHEMA)


def taken_pages(pages: DataFrame, walk: DataFrame | None = None) -> DataFrame:
    """The distinct pages whose records a walk takes, bodies included."""
    walk = walk_pages(pages) if walk is None else walk
    taken = walk.filter(F.col("taken")).select("crawl_id", "cursor", "step")
    return distinct_pages(pages.join(taken, ["crawl_id", "cursor"], "inner"))


def configured_crawls(df: DataFrame, pathogens: DataFrame) -> DataFrame:
    """Rows of crawls whose taxon is a configured pathogen."""
    return df.join(pathogens.select("taxon_id"), "taxon_id", "left_semi")


def paged_scan(pages: DataFrame, pathogens: DataFrame) -> DataFrame:
    """The raw records that following each configured pathogen's chain yields.

    One row per record object of a taken page: crawl, cursor, 0-based position
    in the page's array and the thirteen source fields as text.
    """
    taken = configured_crawls(taken_pages(pages), pathogens)
    exploded = taken.select(
        "crawl_id", "cursor", F.posexplode(record_structs(F.col("body"))).alias("position", "r")
    )
    return exploded.select(
        "crawl_id", "cursor", F.col("position").cast("int").alias("position"), *[F.col(f"r.{c}").alias(c) for c in schemas.RAW_FIELDS]
    )


UNWRAPPED_FIELDS = (
    "id",
    "genome_id",
    "taxon_id",
    "antibiotic",
    "measurement_value",
    "evidence",
    "pmid",
    "date_inserted",
)


def unwrap_pages(pages: DataFrame) -> DataFrame:
    """Every distinct successful page's records, without following cursors."""
    ok = pages.dropDuplicates().filter(F.col("status") == 200)
    exploded = ok.select("page_id", F.posexplode(record_structs(F.col("body"))).alias("position", "r"))
    return exploded.select(
        "page_id", F.col("position").cast("int").alias("position"), *[F.col(f"r.{c}").alias(c) for c in UNWRAPPED_FIELDS]
    )


def crawl_page_audit(pages: DataFrame) -> DataFrame:
    """Per crawl: pages recorded, pages the walk reached (a failed one included), stop reason."""
    return (
        walk_pages(pages)
        .groupBy("crawl_id")
        .agg(
            F.max("pages_recorded").alias("pages_recorded"),
            F.count_if(F.col("visited")).alias("pages_visited"),
            F.max("stop_reason").alias("stop_reason"),
        )
    )


def crawl_summary(pages: DataFrame, pathogens: DataFrame, walk: DataFrame | None = None) -> DataFrame:
    """Per configured crawl: pages and records taken, and whether a failed page ended it."""
    walk = walk_pages(pages) if walk is None else walk
    per_crawl = walk.groupBy("crawl_id", "taxon_id").agg(
        F.count_if(F.col("taken")).alias("pages"),
        F.coalesce(F.sum(F.when(F.col("taken"), F.col("n_records"))), F.lit(0)).cast("long").alias("records"),
        F.max(F.coalesce(F.col("stop_reason") == "failed", F.lit(False))).alias("failed"),
    )
    names = pathogens.select("taxon_id", F.col("name").alias("organism"))
    return per_crawl.join(names, "taxon_id", "inner").select(
        "crawl_id", "taxon_id", "organism", "pages", "records", "failed"
    )
