"""Small documents made up for these tests, with every result checked by brute force."""

import base64
import gzip
import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm import (decontamination, exact_dedup, html_text, language_model, near_dedup,
                            personal_data, quality, repeated_passages, secret_scan)

LONG = " ".join(f"word{i * 7919 % 1000} and{i * 104729 % 997}" for i in range(120))
# Made-up texts: copies, near copies, blank and missing ones. The card and token are invented.
TEXTS = [None, "", "  \n", "one", LONG, LONG, LONG.replace("word7 ", "other "), "x " + LONG[:700] + " y",
         "mail a.b@example.com or +1 (555) 010-9999, host 10.0.0.1, card 4111 1111 1111 1111",
         'token = "abcdefghijkl01234567"', "A b c d e f g", "a B c d e f g"]
SCHEMA = "doc_id long, text string, source string, row string, node long, size long, target string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(TEXTS)] + [(None, "no id here", None), (3, "one", "s0")]
    return spark.createDataFrame([(*r, "r", 1, 2, "t") for r in rows], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_exact_copies(docs):
    rows = exact_dedup.exact_copies(docs).collect()
    assert len(rows) == docs.count()
    blank = [r for r in rows if r.doc_id in (0, 1, 2)]
    assert {(r.keep_id, r.group_size) for r in blank} == {(2, 3)}      # the longest original stays
    assert sum(r.kept for r in rows) == len({r.text_sha256 for r in rows})
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)


def test_near_duplicates(docs):
    sets = {i: {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
            for i, w in ((i, _words(t)) for i, t in enumerate(TEXTS))}
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.permutations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                label[a] = min(label[a], label[b])
    found = near_dedup.near_duplicates(docs, near_dedup.Rule(4, 85)).where("doc_id IS NOT NULL").collect()
    assert {(r.doc_id, r.component_id, r.n_shingles) for r in found} == {(i, label[i], len(sets[i])) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicate_keys_do_not_depend_on_other_texts(percent):
    rule, draw = near_dedup.Rule(5, percent), np.random.default_rng(5)

    def keys(sets, above):
        sizes = np.array([len(s) for s in sets])
        found, text = near_dedup.fragment_keys(rule, np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), sizes,
                                               np.zeros(sizes.sum(), bool), above)
        return set(found[text == 0].tolist())

    large = draw.integers(0, 1 << 63, 900).astype(np.uint64)
    for size in range(1, 120):
        own = draw.integers(0, 1 << 63, size).astype(np.uint64)
        for above in (False, True):
            assert keys([own], above) == keys([own, large], above)


def test_repeated_passages(docs):
    data = [(t or "").encode() for t in [*TEXTS, "no id here", "one"]]
    starts: dict = {}
    for t in data:
        for p in range(len(t) - 399):
            starts[t[p:p + 400]] = starts.get(t[p:p + 400], 0) + 1
    want = []
    for t in data:
        gone = {q for p in range(len(t) - 399) if starts[t[p:p + 400]] > 1 for q in range(p, p + 400)}
        want.append((len(t), hashlib.sha256(bytes(c for q, c in enumerate(t) if q not in gone)).hexdigest()))
    got = [(r.n_bytes, r.kept_sha256) for r in repeated_passages.repeated_passages(docs).collect()]
    assert sorted(got) == sorted(want)


def test_benchmark_passages(spark, docs):
    item = LONG[100:400]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "one")], "item_id long, text string")
    found = {r.doc_id for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert found == {4, 5, 6, 7}
    edited = spark.createDataFrame([(1, item.upper().replace("WORD", "WORD!", 3)), (2, item[::-1])], "doc_id long, text string")
    assert [r.doc_id for r in decontamination.find_benchmark_passages(edited, benchmark).collect()] == [1]
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_personal_data_and_secrets(docs):
    spans = {r.doc_id: [s.kind for s in r.base] for r in personal_data.find_personal_data(docs).collect()}
    assert sorted(spans[8]) == ["card", "email", "ip", "phone"] and not spans[4] and not spans[0]
    spans = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.scan_secrets(docs).collect()}
    assert spans[9] == ["assign"] and not spans[0]
    # A made-up key in URL escapes.
    assert secret_scan.find_secrets("see api_key%3Dabcdefghij0123456 end") == ([], [("assign", 4, 31)])


def test_secrets_in_wrapped_and_glued_base64():
    # The keys and everything around them are made up.
    secret = "api_key=abcdefghij0123456"
    filler = "".join(chr(0x4E00 + i * 7919 % 9999) for i in range(15))
    for content in (f"{filler}{secret}{filler}", f"no\u00a0break\u200b {secret} {filler}\x00"):
        for pad in range(4):
            wrapped = base64.encodebytes((" " * pad + content).encode()).decode()
            run = wrapped.replace("\n", "")
            for text in (wrapped, f"mail:\n\n{wrapped}\nbye", f"https://x.example/a/b-{run}", f"id_{run} end", wrapped.replace("\n", "\\n")):
                (kind, start, end), = secret_scan.find_secrets(text)[1]
                inside = re.sub(r"\\n|\n", "", text[start:end])
                assert kind == "assign" and inside in run and len(secret) * 4 // 3 <= len(inside) <= len(secret) * 4 // 3 + 3
    noise = " ".join(hashlib.md5(bytes([i])).hexdigest()[:15] for i in range(50))
    packed = base64.encodebytes(gzip.compress(f"{noise} {secret}".encode(), mtime=0)).decode()
    assert [s[0] for s in secret_scan.find_secrets(f"file/{packed}")[1]] == ["assign"]


def test_main_text():
    page = ("<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>First<br>line</p>"
            "<div class='comments'>me too</div><p>Last.</article><footer>c</footer>")
    assert html_text.main_text(page) == "A & B First line Last."
    assert html_text.main_text("") == "" and html_text.main_text("<p>cut <b") == "cut <b"


def test_main_text_beside_teaser_articles():
    story = "The story stands in a plain element and is told at some length."
    page = f"<article><a href=x>Teaser</a></article><article><a href=y>Other</a></article><div><p>{story}<p>{story}</div>"
    assert html_text.main_text(page) == f"{story} {story}"


def test_main_text_under_names_that_only_mention_side_elements():
    story = "The story is told at some length. " * 9
    for page in ("<body class='has-sidebar'><p>{}", "<div class='no-comments'>{}</div>", "<form id=f><p>{}</form>",
                 "<article class='comments-open'>{}</article>", "<div class='widget'><h1>{}</h1></div><p>Bye."):
        assert story.strip() in html_text.main_text(page.format(story))
    advert = "<div class='site-ad'><p>Buy<p>this<p>now</div>"
    assert html_text.main_text(f"<p>{story}{advert}<p>The end.") == f"{story}The end."


def test_language_model(docs):
    rows = language_model.score_texts(docs).collect()
    assert len(rows) == docs.count() and all(r.score < 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (0, 1, 2)} == {1}


def test_word_probabilities_add_up():
    """Over all frequent words, and all words and the unseen ones of each class."""
    draw = np.random.default_rng(5)
    share, members = draw.integers(1, 50, 6) + 0.5, draw.integers(1, 50, (4, 3)) + 0.5     # 4 classes of 3 words
    noise = np.append(share, members.sum(axis=1) + 0.5)
    net = language_model.new_network(np.arange(6, dtype=np.uint64), noise / noise.sum())
    for p in net.parts():
        p += draw.normal(0, 1, p.shape).astype(np.float32)
    normaliser = language_model.normalisers(net)
    for near, far in itertools.product(range(11), repeat=2):
        output = np.exp((net.near[near] + net.far[far]) @ net.out.T + net.bias - normaliser[near, far])
        words = output[6:, None] * np.hstack([members, np.full((4, 1), 0.5)]) / noise[6:, None]
        assert abs(output[:6].sum() + words.sum() - 1) < 1e-4
    assert net.outputs(np.array([3, 99], np.uint64), np.array([1, 5])).tolist() == [3, 6 + 5 % 4]


def test_language_model_learns_from_context(spark, sf_mid):
    rows = language_model.document_scores(spark, sf_mid).where("held_out").selectExpr("sum(score) AS own", "sum(base_score) AS base").first()
    assert rows.own > 0.97 * rows.base


def test_quality_on_held_out_rows(spark, sf_mid):
    rows = quality.document_quality(spark, sf_mid).where("held_out") \
        .join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)


def test_linked_small_sets_always_share_a_key():
    """Also where all shingles of a set fall into few fragments (small hashes come first in the order)."""
    draw, rule = np.random.default_rng(8), near_dedup.Rule()
    for _ in range(500):
        size, spread = int(draw.integers(4, 30)), int(draw.integers(1, 5))
        larger = np.unique(draw.integers(1, 2**32, size, dtype=np.uint64) | (draw.integers(0, spread, size, dtype=np.uint64) << np.uint64(60)))
        smaller = np.sort(draw.permutation(larger)[:max(1, -(-len(larger) * 4 // 5))])
        keys = []
        for members in (smaller, larger):
            own = [near_dedup.fragment_keys(rule, members, np.zeros(len(members), np.int64), np.array([len(members)]),
                                            np.zeros(len(members), bool), above)[0].tolist() for above in (False, True)]
            keys.append(set(own[0] + own[1]))
        assert keys[0] & keys[1]


def test_texts_that_share_a_key_meet_before_they_leave_the_task():
    draw = np.random.default_rng(3)
    keys, nodes = draw.integers(0, 40, 3000).astype(np.uint64), draw.integers(-500, 500, 3000)
    key, node, first = near_dedup.first_meetings(keys, nodes)
    own = node == first
    assert dict(zip(key[own].tolist(), node[own].tolist())) == {k: min(nodes[keys == k]) for k in set(keys.tolist())}
    pairs = {(int(n), int(min(nodes[keys == k]))) for k, n in zip(keys, nodes)}
    assert sorted(zip(node[~own].tolist(), first[~own].tolist())) == sorted(p for p in pairs if p[0] != p[1])
    assert all(len(x) == 0 for x in near_dedup.first_meetings(keys[:0], nodes[:0]))


@pytest.mark.parametrize("length", [129, 200, 400])
def test_repeated_strings_of_any_length_in_small_batches(length, monkeypatch):
    """Edited copies, a text that repeats a short line, and zero bytes, against every string of the length."""
    monkeypatch.setattr(repeated_passages.T, "SLICE_BYTES", 3000)
    draw = np.random.default_rng(length)
    story = draw.integers(0, 4, 1500).astype(np.uint8)
    texts = [bytes([97] * 900), b"a line\n" * 150, b"start " + b"a line\n" * 100]
    for _ in range(12):
        copy = story[draw.integers(0, 600):draw.integers(800, 1500)].copy()
        copy[draw.integers(0, len(copy), 3)] = 99
        texts.append(copy.tobytes())
    times: dict = {}
    for t in texts:
        for p in range(len(t) - length + 1):
            times[t[p:p + length]] = times.get(t[p:p + length], 0) + 1
    want = {(k, q) for k, t in enumerate(texts) for p in range(len(t) - length + 1) if times[t[p:p + length]] > 1
            for q in range(p, p + length)}

    rows = []
    for k, t in enumerate(texts):
        data = np.frombuffer(t, np.uint8)
        text, anchor, *_ = repeated_passages.anchors(data, np.array([0, len(data)]), length)
        rows.append({"row": k, "text": t, "places": anchor.tolist(), "times": [2] * len(anchor)})
    schema = pa.schema([("row", pa.int64()), ("text", pa.binary()), ("places", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])
    chosen = pa.RecordBatch.from_pylist(rows, schema)
    found = repeated_passages._match(length)(repeated_passages._stretches(length)(iter([chosen.select(["row", "text", "places", "times"])])))
    got = {(m["row"], q) for batch in found for m in batch.to_pylist() for q in range(m["start"], m["end"])}
    assert got == want
