"""A page transport that answers from recorded pages, for tests of the paged data source.

The recorded pages are made up by the tests; they are handed over as a JSON file named
in the ``recorded_pages`` option, because the transport is built on executors.
"""

from __future__ import annotations

import json


class RecordedTransport:
    def __init__(self, pages: dict):
        self.pages = pages

    def fetch_page(self, taxon_id, cursor, page_size):
        page = self.pages.get(f"{taxon_id}|{cursor}")
        if page is None:
            return 404, None, "{}"
        return page["status"], page["next_cursor"], page["body"]


def make(options: dict) -> RecordedTransport:
    with open(options["recorded_pages"], encoding="utf-8") as handle:
        return RecordedTransport(json.load(handle))
