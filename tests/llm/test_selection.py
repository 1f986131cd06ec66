"""Importance resampling, hard negatives and languages against brute force on small made-up rows."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlewick.llm import hard_negatives, language_id, resampling

PROSE = "The quick brown fox jumps over the lazy dog near Zürich in 1999 while nobody is watching it run home again"
TEXTS = [None, "", " \t\n", "one", PROSE, PROSE, PROSE.upper(), f"{PROSE} {'x' * 300}", "ß漢字 " * 30, "a-b_c " * 40, PROSE[::-1]]
SCHEMA = "doc_id long, text string, weight string, n_words string, _key string, _bucket string, language string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(TEXTS), (4, PROSE), (None, PROSE + " end")]
    return spark.createDataFrame([(*r, "w", "n", "k", "b", "l") for r in rows], SCHEMA)


def _features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def test_checksums():
    values = [b"", b"a", b"b", b"abc", b"\xff\x00", b"y" * 64, b"z" * 65, b"q" * 5000]
    assert resampling.checksums(pa.array(values)).tolist() == [zlib.crc32(v) for v in values]
    assert resampling.checksums(pa.array([], pa.binary())).tolist() == []


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_scores(spark, docs, longest):
    target = spark.createDataFrame([(PROSE.lower()[:60],), (None,), ("漢字 one",)], "text string")
    buckets, rows = 50, docs.select("doc_id", "text").collect()

    def counts(texts):
        return collections.Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in _features(t, longest))
    s, t = counts(r.text for r in rows), counts(r.text for r in target.collect())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    want = []
    for r in rows:
        found = _features(r.text, longest)
        h = int(hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found)
        want.append((len(_features(r.text, 1)), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), r.doc_id))
    ranked = sorted((w for w in want if w[0] >= 20), key=lambda w: (-w[3], w[4] is None, w[4]))
    drawn = {k + 1: w for k, w in enumerate(ranked[:len(ranked) * 60 // 100])}
    got = resampling.importance_scores(docs, target, 60, 20, longest, buckets, 7).collect()
    assert collections.Counter((r.n_words, r.n_features, r.weight, r.score, r.doc_id) for r in got) == collections.Counter(want)
    assert {r["rank"]: (r.n_words, r.n_features, r.weight, r.score, r.doc_id) for r in got if r["rank"]} == drawn


def test_drawn_documents_keep_their_columns(spark, docs):
    drawn = resampling.resembling(docs, docs.select("text"), percent=100, least_words=20)
    assert drawn.columns == docs.columns
    want = docs.where(F.regexp_count(F.lower("text"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")) >= 20)
    assert collections.Counter(drawn.collect()) == collections.Counter(want.collect())
    assert resampling.resembling(docs.limit(0), docs).count() == 0
    assert resampling.importance_scores(docs, docs.limit(0)).count() == docs.count()


def _mined(rows, positives, negatives, least):
    rows = [(i, label, np.floor(256 * np.array([*v, 0.0][:4] + [0.0] * (3 - len(v)), dtype=float))) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for a, label, x in rows:
        if a % 4:
            continue
        scored = sorted((-int(x @ y), i, own) for i, own, y in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and least * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            yield from ((a, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(fits))


@pytest.mark.parametrize("at_once", [3, 1000])
def test_hard_negatives(spark, at_once):
    draw = np.random.default_rng(3)
    rows = [(i, np.round(draw.normal(0.2, 0.3, 4), 1).tolist(), int(draw.integers(3))) for i in range(90)]      # many ties
    rows += [(i + 90, rows[i][1], 1) for i in range(20)] + [rows[5], rows[6]]
    rows += [(None, [0.1] * 4, 1), (200, None, 1), (204, [0.5] * 4, None), (208, [0.5, None, 0.5, 0.5], 1), (212, [float("nan")] * 4, 0),
             (216, [float("inf")] * 4, 2), (220, [0.9, 0.9], 0), (224, [], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    found = hard_negatives.mine_hard_negatives(table.withColumn("query", F.lit("q")), F.col("vec_id") % 4 == 0, 3, 4, 70, anchors_at_once=at_once)
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(_mined(rows, 3, 4, 70))
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 4 == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0


def test_segment_bounds_never_lose_a_pair():
    draw = np.random.default_rng(4)
    left, right = (np.floor(draw.normal(0, 60, (40, 32)) * draw.integers(0, 2, (40, 1))) for _ in range(2))
    exact = left @ right.T
    sides = [{"id": np.arange(40), "vector": v, "levels": hard_negatives.summaries(v)} for v in (left, right)]
    low, high = np.quantile(exact, 0.7, axis=1), np.quantile(exact, 0.9, axis=1)
    a, r, score = hard_negatives.close_pairs(*sides, np.ones((40, 40), bool), low, high)
    assert (score == exact[a, r]).all()
    inside = {(i, j) for i, j in np.argwhere((exact >= low[:, None]) & (exact <= high[:, None]))}
    assert inside <= set(zip(a, r)) and len(a) < 1600


def test_languages(spark, docs):
    labelled = spark.createDataFrame([("the house and the garden", "en"), ("das Haus und der Garten", "de"), ("la maison et le jardin", "fr"),
                                      (None, "de"), ("123", "xx"), ("no language given", None)], "text string, lang string")
    model = language_id.fit_languages(labelled)
    texts = ["the garden", "DER GARTEN", "le jardin", None, "", "12 :-) \U0001F600", "the " * 3000]
    asked = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, language string")
    rows = sorted(language_id.with_language(asked, model).collect())
    assert [r.language for r in rows] == ["en", "de", "fr", "und", "und", "und", "en"]
    assert all(0 <= r.language_probability <= 1 for r in rows)
    none = language_id.fit_languages(labelled.limit(0))
    assert {r.language for r in language_id.with_language(docs, none).collect()} == {"und"}
    assert language_id.with_language(docs.limit(0), model).count() == 0


def test_language_runs_in_pieces(monkeypatch):
    data = np.frombuffer("Ein Satz mit Wörtern, dann noch einer.Ende".encode(), np.uint8)
    letters, owner = language_id.letters_of(data, np.array([0, 39, len(data)]))
    whole = sorted(zip(*map(np.ndarray.tolist, map(np.concatenate, zip(*language_id.runs(letters, owner))))))
    monkeypatch.setattr(language_id, "PIECE", 7)
    assert sorted(zip(*map(np.ndarray.tolist, map(np.concatenate, zip(*language_id.runs(letters, owner)))))) == whole
    text = "".join(map(chr, letters[owner == 0]))
    assert text == " ein satz mit wörtern dann noch einer " and len(whole) > 4 * len(text)


def test_languages_of_held_out_documents(spark, sf_mid):
    rows = language_id.document_languages(spark, sf_mid).where("held_out").join(
        spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) > 100 and sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows)
