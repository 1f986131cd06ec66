"""Long texts made up to be costly: each ends in time proportional to its length. Also short
excerpts and rare encodings, all invented."""

import base64
import gzip
import time

import numpy as np
import pytest

from candlewick.llm import decontamination, html_text, secret_scan

MEGABYTE = 1_000_000
SECRET = "password=abcdefghijklmn"       # made up
STORY = "The story is told at some length. " * 9


@pytest.mark.parametrize("text", [
    "%" + "25" * (MEGABYTE // 2) + "70assword%3Dabcdefghijklmn", "\\x5c" + "x5c" * (MEGABYTE // 3) + " " + SECRET,
    "\\x26" + "#92;x26" * (MEGABYTE // 7) + "#112;assword=abcdefghijklmn", "%" + "25" * 1100 + " " + SECRET])
def test_secret_behind_very_many_escapes(text):
    start = time.monotonic()
    assert ("assign", len(text)) in {(kind, end) for kind, _, end in secret_scan.find_secrets(text)[1]}
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("part", ["H4sI", "eJw", "aB1/", "%", "\\", "&#", "token ", base64.b64encode(gzip.compress(b"")).decode()])
def test_repeated_beginnings_of_secrets(part):
    start = time.monotonic()
    assert secret_scan.find_secrets(part * (MEGABYTE // len(part)))[1] == []
    assert time.monotonic() - start < 30


def test_secret_in_wide_characters_and_double_escapes():
    for encoding in ("utf-16", "utf-16-le", "utf-16-be"):
        text = "see " + base64.b64encode(f"xx {SECRET} end of it".encode(encoding)).decode()
        (kind, start, end), = secret_scan.find_secrets(text)[1]
        assert kind == "assign" and abs((end - start) * 3 / 8 - len(SECRET)) < 2
    assert secret_scan.find_secrets("p%252561ssword%25253Dabcdefghijklmn")[1] == [("assign", 0, 35)]


@pytest.mark.parametrize("part", ["<", "<a", '<a "', "<a '\"", "<svg>", "<div>", "<!--", "<script x", "</select ", "<p>x", "&#", "<p class='site-"])
def test_repeated_beginnings_of_markup(part):
    start = time.monotonic()
    html_text.main_text(part * (MEGABYTE // len(part)))
    html_text.main_text("<div>" * 100_000 + "</p>" * 100_000)
    html_text.main_text("<" + "a" * MEGABYTE)
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("name, aside", [
    ("user-comments", True), ("reader-comments", True), ("commentList", True), ("responses", True), ("ad-slot", True), ("promo-card", True),
    ("alert", True), ("has-sidebar", False), ("comments-open", False), ("social-science", False), ("share-price", False)])
def test_names_of_side_text(name, aside):
    page = f"<p>{STORY}</p><div class='{name}'>Something else stands here.</div><p>{STORY}</p>"
    assert ("Something" not in html_text.main_text(page)) == aside


def test_excerpts_of_47_letters_are_found():
    draw = np.random.default_rng(2)
    item, noise = draw.integers(97, 123, 400).astype(np.uint32), draw.integers(97, 123, 60).astype(np.uint32)
    index = decontamination.build_index([(1, item)], 0.075)
    for start in range(400 - 47):
        text = np.concatenate([noise, item[start:start + 47], noise])
        assert decontamination.search(index, text, np.array([0, len(text)]), 0.075), start
    assert not decontamination.search(index, np.tile(noise, 20), np.array([0, 1200]), 0.075)


def test_repetitive_texts_and_items(spark):
    words = "a clear question about the weather in spring and the best time to plant"
    benchmark = spark.createDataFrame([(1, words), (2, "a" * 400), (3, "short"), (4, None), (5, words + " " + "a" * 400)], "item_id long, text string")
    assert decontamination.unsearched_items(benchmark) == [2, 3, 4]
    docs = spark.createDataFrame([(1, "a" * MEGABYTE), (2, "x " + words)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(docs, benchmark).collect()} == {(2, 1), (2, 5)}
    assert decontamination.find_benchmark_passages(docs.limit(0), benchmark).count() == 0
