"""The HTTP transports build the expected requests and read the responses (no network used)."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.parse
import urllib.request

from amrlake.sources.keyed_fetch import HttpTransport
from amrlake.sources.paged_api import HttpPageTransport


class FakeResponse(io.BytesIO):
    """A made-up HTTP response with a status and headers."""

    def __init__(self, body: str, status: int = 200, headers: dict | None = None):
        super().__init__(body.encode("utf-8"))
        self.status = status
        self.headers = headers or {}

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_metadata_request_and_both_body_shapes(monkeypatch):
    seen = []

    def fake_urlopen(request, timeout):
        seen.append(request)
        body = [{"genome_id": "573.1"}] if len(seen) == 1 else {"data": [{"genome_id": "573.2"}]}
        return FakeResponse(json.dumps(body))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("https://example.invalid/api/genome/", pause=0)
    assert transport.fetch(["573.1", "573.10"], ["genome_id", "isolation_country"]) == [{"genome_id": "573.1"}]
    assert transport.fetch(["573.2"], ["genome_id"]) == [{"genome_id": "573.2"}]
    url = seen[0].full_url
    assert "in(genome_id,(573.1,573.10))" in url and "select(genome_id,isolation_country)" in url and "limit(12)" in url
    assert seen[0].get_header("Accept") == "application/json"


def test_metadata_request_retries_then_fails(monkeypatch):
    calls = []

    def failing(request, timeout):
        calls.append(1)
        raise urllib.error.URLError("made-up outage")

    monkeypatch.setattr(urllib.request, "urlopen", failing)
    transport = HttpTransport("https://example.invalid/api/genome/", retries=2, pause=0)
    try:
        transport.fetch(["573.1"], ["genome_id"])
    except RuntimeError:
        pass
    else:
        raise AssertionError("expected a failure after the retries")
    assert len(calls) == 2


def test_page_request_and_cursor_header(monkeypatch):
    seen = []

    def fake_urlopen(request, timeout):
        seen.append(request)
        return FakeResponse("[]", headers={"X-Cursor-Mark": "AoE-next"})

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    status, cursor, body = HttpPageTransport("https://example.invalid/api/genome_amr/").fetch_page(573, "*", 25000)
    assert (status, cursor, body) == (200, "AoE-next", "[]")
    url = seen[0].full_url
    assert "eq(taxon_id,573)" in url and "limit(25000)" in url and "cursor(*)" in url and "sort(+genome_id)" in url


def test_full_metadata_answer_is_asked_for_again_in_parts(monkeypatch):
    """A made-up service that has 30 rows for each isolate and cuts answers at the limit."""

    def fake_urlopen(request, timeout):
        query = urllib.parse.unquote(request.full_url)
        ids = query.partition("(genome_id,(")[2].partition(")")[0].split(",")
        limit = int(query.partition("limit(")[2].partition(")")[0])
        return FakeResponse(json.dumps([{"genome_id": i, "n": n} for i in ids for n in range(30)][:limit]))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    rows = HttpTransport("https://example.invalid/api/genome/", pause=0).fetch(["a", "b", "c"], ["genome_id"])
    assert len(rows) == 90 and {r["genome_id"] for r in rows} == {"a", "b", "c"}


def test_page_that_is_cut_off_or_times_out_is_read_again(monkeypatch):
    from amrlake.sources import paged_api

    # Made-up answers: a timeout, a body cut off in the middle, then the whole page.
    answers = [TimeoutError("made-up timeout"), '[{"id": "1"}, {"id"', '[{"id": "1"}, {"id": "2"}]']

    class Unsteady:
        def fetch_page(self, taxon_id, cursor, page_size):
            answer = answers.pop(0)
            if isinstance(answer, Exception):
                raise answer
            return 200, None, answer

    monkeypatch.setattr(paged_api, "_transport", lambda options: Unsteady())
    reader = paged_api.PagedReader({"taxa": "573", "pause": "0"})
    assert len(list(reader.read(reader.partitions()[0]))) == 2
    answers.extend(['[{"id"'] * 3)
    try:
        list(reader.read(reader.partitions()[0]))
    except RuntimeError:
        pass
    else:
        raise AssertionError("expected a failure for a page that stays cut off")
