"""Learned operators: held-out accuracy, probabilities that add up, odd rows."""

import io
import math
import os
import random
import zlib

import numpy as np
import pytest

from shoplens.llm import  mixing, rules, warc


def corpus(spark, n=600):
    """Made-up documents: every fifth is junk full of symbols, and labelled so."""
    rng = random.Random(3)
    words = ["the", "river", "runs", "past", "old", "houses", "and", "green", "fields"]
    rows = [(i, " ".join(rng.choice(words) + ("$$#" if i % 5 == 0 else "") for _ in range(80)),
             "en", f"s{i % 3}") for i in range(n)]
    docs = spark.createDataFrame([*rows, (None, None, None, None), (n, "", "xx", "s0")],
                                 "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(n // 2)],
                                   "doc_id bigint, quality int, toxic int")
    return docs, labels


@pytest.mark.parametrize("text,want", [
    (b"", (0, 0, 0, 0, 0)), (b"a b c", (3, 3, 0, 0, 0)), (b"a a a a", (4, 4, 0, 0, 4)),
    (b"x #\n\nx #\n y", (5, 5, 2, 1, 0)), ("é é é é".encode(), (4, 4, 0, 0, 4)),
    (b"a b c d a b c", (7, 7, 0, 0, 6))])
def test_text_counts(text, want):
    assert rules.text_counts(text)[:5] == want


def test_mix_stays_within_a_block_of_the_targets(spark):
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "repeat('x', 10) as text", "'keep' as slot",
        "element_at(array('a', 'b', 'c'), cast(id % 3 + 1 as int)) as source")
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 2.0)],
                                    "source string, weight double")
    placed = mixing.schedule(docs, weights, block=10, period=10)
    order = [r.source for r in placed.orderBy("slot", "start").collect()]
    assert len(order) == 3000
    for share, source in ((.5, "a"), (.3, "b"), (.2, "c")):
        served = np.cumsum([s == source for s in order[:1900]])
        assert np.abs(served - share * np.arange(1, 1901)).max() < 1
    mixed = mixing.mix(docs, weights, block=10)
    assert mixed.columns == docs.columns and mixed.count() == 3000
    odd = spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "", "a")],
                                "doc_id bigint, text string, source string")
    assert mixing.mix(odd).count() == 3 and mixing.mix(odd.limit(0)).count() == 0


def test_archive_keeps_one_copy(spark, tmp_path):
    long, short = "<p>é</p>" * 200, "<p>short</p>"
    pages = spark.createDataFrame(
        [(1, "http://a/1", long), (5, None, long), (3, "http://a/3", long), (4, "u", short),
         (6, "u", short), (7, "u", None)], "page_id bigint, url string, html string")
    path = str(tmp_path / "archive")
    warc.write_archive(pages, path)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes)
           for r in warc.read_pages(spark, path).collect()}
    size = len(long.encode())
    assert got == {1: ("revisit", 5, size), 3: ("revisit", 5, size), 5: ("response", None, size),
                   4: ("response", None, 12), 6: ("response", None, 12), 7: ("response", None, 0)}
    records = spark.read.format("warc").load(path)
    one = records.where("record_type = 'response' AND target_uri = 'http://a/1'")
    assert one.count() == 0 and records.where("target_uri = 'http://a/1'").count() == 1


def test_archive_without_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_archive(none, str(tmp_path / "archive"))
    assert warc.read_pages(spark, str(tmp_path / "archive")).count() == 0


def test_unwanted_payloads_are_passed_over(spark):
    # Two made-up records; the first one's payload is not read as HTTP.
    record = (b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Type: application/http\r\n"
              b"Content-Length: 25\r\n\r\nHTTP/1.1 200 OK\r\n\r\npayload\r\n\r\n")
    record = record.replace(b"25", b"26")
    stream = io.BytesIO(record % b"request" + record % b"response")
    lines, readline = [], stream.readline
    reader = type("Lines", (), {"read": stream.read, "readline": lambda self: (
        lines.append(readline()) or lines[-1])})()
    found = list(warc.records(reader, {"record_type": {"response"}}, True))
    assert [(row[0], row[-1]) for row in found] == [("response", b"payload")]
    assert lines.count(b"HTTP/1.1 200 OK\r\n") == 1
