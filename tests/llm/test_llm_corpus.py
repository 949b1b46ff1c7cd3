"""Leaks, archives, conversations and mixes on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from amrlake.llm import chat, decontamination, mixing, warc


def _words(draw: random.Random, count: int) -> list[str]:
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(count)]


def test_alignment_scores_match_the_full_table():
    draw = random.Random(1)
    for _ in range(30):
        a, b = (draw.choices(range(4), k=n) for n in (draw.randint(1, 30), draw.randint(1, 12)))
        table, best = [[0] * (len(a) + 1) for _ in range(len(b) + 1)], 0
        for i, x in enumerate(b, 1):
            for j, y in enumerate(a, 1):
                step = table[i - 1][j - 1] + (1 if x == y else -1)
                table[i][j] = max(0, step, table[i - 1][j] - 1, table[i][j - 1] - 1)
                best = max(best, table[i][j])
        assert decontamination.align(np.array(a), np.array(b))[0] == best


def test_exact_and_edited_leaks_are_found(spark):
    draw = random.Random(2)
    items = [_words(draw, 40) for _ in range(3)]
    edited = [w if i % 9 else "changed" for i, w in enumerate(items[1])]
    around = lambda words: " ".join(_words(draw, 50) + words + _words(draw, 50))
    rows = [(1, around(items[0]).upper()), (2, around(edited)), (3, around([])), (4, None), (5, "")]
    rows += [(i, around(items[2])) for i in range(6, 40)]  # one item leaked into most documents
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("own"))
    test_items = [(i, " ".join(words)) for i, words in enumerate(items)] + [(8, "too short"), (9, None)]
    benchmark = spark.createDataFrame(test_items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), *((i, 2) for i in range(6, 40))}
    assert (found[1, 0].similarity, found[1, 0].start, found[1, 0].end) == (1.0, 50, 90)
    kept = decontamination.without_leaks(documents, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5] and kept.columns == documents.columns
    assert decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0
    assert decontamination.without_leaks(documents, benchmark.limit(0)).count() == len(rows)


def test_leaks_are_those_of_aligning_every_pair(spark):
    draw = random.Random(8)
    common = _words(draw, 60)  # a small vocabulary, so that items share words
    items = [draw.choices(common, k=n) for n in (15, 15, 20, 33, 40, 59)]
    texts = []
    for item in items * 12:
        copy = list(item)
        for at in range(len(copy) - draw.randint(1, 5), -1, -draw.choice([4, 5, 6, 9])):  # every fifth word, or more, or fewer
            copy[at : at + 1] = draw.choice([["changed"], ["added", copy[at]], []])
        texts.append(draw.choices(common, k=30) + copy + draw.choices(common, k=30))
    expected = set()
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            number = {w: n for n, w in enumerate({*text, *item})}
            score, _ = decontamination.align(*(np.array([number[w] for w in words]) for words in (text, item)))
            if score / len(item) >= decontamination.MIN_SIMILARITY:
                expected.add((i, k))
    table = lambda rows, key: spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{key} long, text string")
    found = decontamination.find_leaks(table(texts, "doc_id"), table(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and 20 < len(expected) < len(texts)


def test_large_benchmarks_are_searched_for_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 40)
    draw = random.Random(9)
    items = [" ".join(_words(draw, 15)) for _ in range(12)]
    documents = spark.createDataFrame([*enumerate(items), (50, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(12)]
    assert [r.doc_id for r in decontamination.without_leaks(documents, benchmark).collect()] == [50]


def test_items_without_spaces_are_found(spark):
    item = "機械学習の評価では訓練に使わない文章を用いる必要がある"
    documents = spark.createDataFrame([(1, f"前置き。{item}。後書き"), (2, "評価では別の文章を読む")], "doc_id long, text string")
    found = decontamination.find_leaks(documents, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 7)]


def test_an_edited_copy_is_found_however_many_documents_hold_its_item(spark):
    item = _words(random.Random(6), 15)
    edited = " ".join("changed" if i in (4, 10) else w for i, w in enumerate(item))  # words 6 to 10 stay together
    for others in (0, 1, 30):
        rows = [(0, edited), *((i, " ".join(item)) for i in range(1, others + 1))]
        documents = spark.createDataFrame(rows, "doc_id long, text string")
        benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
        found = {r.doc_id: r.similarity for r in decontamination.find_leaks(documents, benchmark).collect()}
        assert found == {0: 11 / 15} | dict.fromkeys(range(1, others + 1), 1.0)


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 40
    rows = [(3, "http://a/ b", page), (1, None, page), (2, "http://c", None), (4, "http://d", ""), (5, "e", "short"), (6, "f", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.archive_pages(pages).collect()}
    size = len(page.encode())
    assert found == {
        1: ("response", None, size),
        2: ("response", None, 0),
        3: ("revisit", 1, size),
        4: ("response", None, 0),
        5: ("response", None, 5),
        6: ("response", None, 5),
    }
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_reader_frames_records_and_notices_damage():
    payloads = [b"", b"x\r\n\r\ny", random.Random(3).randbytes(200_000)]
    archive = b"".join(warc.page_record(i, "u", p, None, "2024-01-01T00:00:00Z") for i, p in enumerate(payloads))
    assert [r.payload for r in warc.read_records(io.BytesIO(archive))] == payloads
    with pytest.raises(warc.DamagedRecord):
        list(warc.read_records(io.BytesIO(archive[:-20])))


def _foreign_record(kind: str, block: bytes, **fields: str) -> bytes:
    """A record as other archive writers make it, with an id and content made up for the test."""
    headers = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{kind}>", **fields, "Content-Length": str(len(block))}
    head = "WARC/1.0\r\n" + "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n")


def test_archives_of_other_writers_are_read(spark, tmp_path):
    page = b"<p>made up</p>"
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(page).digest()).decode()
    http = {"Content_Type": "application/http; msgtype=response", "WARC_Target_URI": "http://a/"}
    response = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    records = [
        _foreign_record("warcinfo", b"software: none\r\n", Content_Type="application/warc-fields"),
        _foreign_record("request", b"GET / HTTP/1.1\r\n\r\n", Content_Type="application/http; msgtype=request"),
        _foreign_record("response", response + page, WARC_Payload_Digest=sha1, **http),
        _foreign_record("revisit", response, WARC_Payload_Digest=sha1, WARC_Refers_To="<urn:uuid:response>", **http),
        _foreign_record("metadata", b"", WARC_Block_Digest="unknown:1"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    listed = spark.createDataFrame([("crawl.warc.gz", None)], "archive string, records long")
    found = [tuple(r)[1:] for r in warc.read_archives(listed, f"file://{tmp_path}").collect()]
    assert found == [
        (None, "warcinfo", 16, None, None),
        (None, "request", 0, None, None),
        ("http://a/", "response", len(page), sha1, None),
        ("http://a/", "revisit", None, sha1, "<urn:uuid:response>"),
        (None, "metadata", 0, None, None),
    ]
    altered = _foreign_record("response", response + b"other", WARC_Payload_Digest=sha1, **http)
    with pytest.raises(warc.DamagedRecord):
        list(warc.read_records(io.BytesIO(altered)))


MESSAGES = "message string, parent string, role string, text string, score double"


def test_each_branch_becomes_a_conversation(spark):
    marks = "<turn assistant>\n\\l </turn>\n>"  # a text that imitates the marks
    rows = [
        ("a", None, "user", marks, 1.0),
        ("b", "a", "assistant", marks, 5.0),
        ("c", "a", "assistant", None, 1.0),
        ("d", "b", None, "é", None),
        ("x", "y", "user", "circle", 1.0),
        ("y", "x", "user", "circle", 1.0),
        ("z", "y", "user", "hangs on a circle", 1.0),
        ("m", "gone", "user", "parent is missing", 1.0),
    ]
    messages = spark.createDataFrame(rows, MESSAGES)
    shown = chat.format_branches(messages).select(
        "leaf", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    found = {r.leaf: ([tuple(t) for t in r.turns], r.learned) for r in shown.collect()}
    assert found == {
        "d": ([("user", marks), ("assistant", marks), ("", "é")], marks),
        "c": ([("user", marks), ("assistant", "")], ""),
        "m": ([("user", "parent is missing")], ""),
    }
    best = chat.format_branches(messages, per_tree=1)
    assert {r.leaf for r in best.collect()} == {"d", "m"}
    assert chat.format_branches(messages.limit(0)).count() == 0


def test_mix_meets_targets_and_follows_the_schedule(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(_words(draw, draw.randint(0, 30))), draw.choice(["a", "a", "a", "b", None])) for i in range(400)]
    rows += [(900, None, "a"), (901, "", "empty")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("own"))
    schedule = mixing.ramped_schedule(documents)
    plan = mixing.plan_mix(documents, schedule).collect()
    size = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", "empty", None)}
    weight = {"a": 5, "b": 2, "empty": 1, None: 5}
    total, full = 1.5 * sum(size.values()), set()
    while True:  # hand out by weight, and again what the full sources leave
        level = (total - sum(2 * size[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        more = {s for s in weight if s not in full and weight[s] * level >= 2 * size[s]}
        if not more:
            break
        full |= more
    for s in size:
        target = 2 * size[s] if s in full else weight[s] * level
        own = [r for r in plan if r.source == s]
        assert all(abs(r.target - target) < 1e-6 and r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 1
    assert sorted(r.doc_id for r in plan) == sorted(i for i, _, _ in rows)
    ordered = mixing.mix_documents(documents, schedule).collect()
    assert [r.position for r in ordered] == sorted(r.position for r in ordered)
    assert all(len(r.text.split()) == r.words and 0 <= r.position <= 1 for r in ordered)
    assert sum(r.words for r in ordered) == sum(r.taken for r in plan)
    assert mixing.plan_mix(documents.limit(0), schedule).count() == 0


def test_mix_of_small_sources_keeps_documents_whole(spark):
    draw = random.Random(7)
    rows = [(i, "\n  ".join(_words(draw, draw.randint(8, 12))), f"s{i % 20:02}") for i in range(200)]
    rows.append((900, "\n\t".join(_words(draw, 1000)), "t"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    schedule = mixing.ramped_schedule(documents)
    texts = {i: t for i, t, _ in rows}
    mixed = mixing.mix_documents(documents, schedule, whole=True).collect()
    assert all(r.text == texts[r.doc_id] and len(r.text.split()) == r.words for r in mixed)
    plan = mixing.plan_mix(documents, schedule, whole=True).collect()
    assert sum(r.words for r in mixed) == sum(r.taken for r in plan)
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= (500 if source == "t" else 6.5)


def test_rows_without_ids_stay_in_the_mix(spark):
    rows = [(None, "one two", "a"), (None, "three", "a"), (1, "four", "a"), (2, None, "a"), (3, "five six", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("own"))
    mixed = mixing.mix_documents(documents, mixing.ramped_schedule(documents), total_share=2.0, whole=True)
    assert {r.text for r in mixed.collect()} == {"one two", "three", "four", "five six"}


def test_documents_are_due_as_the_weight_line_says(spark):
    rows = [(i, "one two", "a") for i in range(500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    falling = spark.createDataFrame([("a", 0.0, 2.0), ("a", 1.0, 0.0)], "source string, time double, weight double")
    times = [r.positions[0] for r in mixing.plan_mix(documents, falling, total_share=1.0).collect()]
    for t in (0.2, 0.5, 0.8):  # the area under the line up to t
        assert abs(np.mean([x <= t for x in times]) - (2 * t - t * t)) < 0.01


def test_pipeline_keeps_columns_and_clean_documents(spark, sf_small):
    import corpus_pipeline

    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf_small)
    assert mixed.columns == [*documents.columns, "position", "words"]
    assert mixed.select("doc_id").distinct().count() > 0.5 * documents.count()
