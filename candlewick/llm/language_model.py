"""Log-probabilities of texts under a log-bilinear neural language model.

Every word has an output of the network: the most frequent ones their own, all others that of
their class, which is set by their last letters. The words of a class share its probability by
their smoothed counts, so probabilities over all words add up to one. Both kinds of outputs grow
with the vocabulary, up to a limit that keeps the model small enough to send to every task.

The score of an output is the product of its vector with the sum of two context vectors: that of
the previous word and that of the latest frequent word before it. Training contrasts each word
with noise words (noise-contrastive estimation): every task of a round improves the current
model on its own documents, and the results are averaged on the cluster, group by group. A matrix
product over all context pairs then gives the exact normalisers.

Word counts come from all training documents. Counts of frequent words are sent to every task;
rarer words meet theirs in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import textbytes as T
from candlewick.llm.common import by_batches, documents, stored

END = 0             # stands for the end of a text among the word hashes
LETTERS = 3         # bytes at the end of a word that set its class
GROUPS = 64         # tasks whose changes to the model are added up before all are
CHUNKS = 16
_LN10 = float(np.log(10))


@dataclass
class Network:
    """Outputs are the frequent words in the order of ``words``, then the classes of all others.
    Contexts are the outputs plus one for the start of a text."""
    words: np.ndarray           # sorted hashes
    noise: np.ndarray           # probability of each output by counts
    near: np.ndarray            # context vectors of the previous word
    far: np.ndarray             # context vectors of the latest frequent word before it
    out: np.ndarray             # output vectors
    bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.near, self.far, self.out, self.bias]

    def outputs(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The output of each word."""
        frequent = len(self.words)
        return find(self.words, words, frequent + endings % (len(self.noise) - frequent))


def new_network(words: np.ndarray, noise: np.ndarray, size: int = 24) -> Network:
    draw = np.random.default_rng(11)
    vectors = [draw.normal(0, 0.1, (n, size)).astype(np.float32) for n in (len(noise) + 1, len(noise) + 1, len(noise))]
    return Network(words, noise, *vectors, np.log(noise).astype(np.float32))


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with ``END`` after each text, hashes of the words' last letters in 15 bits, and
    the text of each."""
    low, texts = T.lower(data), len(offsets) - 1
    starts, ends, first = T.word_bounds(low, offsets)
    counts = np.diff(first)
    owner = np.repeat(np.arange(texts), counts + 1)
    words, endings = np.full(len(owner), END, dtype=np.uint64), np.zeros(len(owner), dtype=np.int64)
    at = np.arange(len(starts)) + np.repeat(np.arange(texts), counts)
    words[at] = T.span_hashes(low, starts, ends)
    endings[at] = T.span_hashes(low, np.maximum(starts, ends - LETTERS), ends) >> np.uint64(49)
    return words, endings, owner


def find(known: np.ndarray, words: np.ndarray, missing: int | np.ndarray) -> np.ndarray:
    """The place of each word in the sorted array ``known``, or ``missing``."""
    if not len(known):
        return np.full(len(words), missing, dtype=np.int64)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, missing)


def contexts(output: np.ndarray, owner: np.ndarray, frequent: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """(previous output, latest frequent word before that one) at every token, or ``start``."""
    n = len(output)
    at = np.arange(n)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    begin = np.repeat(first, np.diff(first, append=n))
    near = np.where(at > begin, np.roll(output, 1), start)
    latest = np.maximum.accumulate(np.where(output < frequent, at, -1))
    latest = np.where(at - 2 >= begin, latest[np.maximum(at - 2, 0)], -1)
    return near, np.where(latest >= begin, output[np.maximum(latest, 0)], start)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their last letters and counts, added up over stretches of bounded length."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def total() -> pa.RecordBatch:
        all_words, endings, counts = (np.concatenate(x) for x in zip(*held))
        words, first, place = np.unique(all_words, return_index=True, return_inverse=True)
        times = np.bincount(place, weights=counts).astype(np.int64)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings[first]), pa.array(times)],
                                          ["word", "ending", "times"])

    for batch in batches:
        for _, data, offsets in T.slices(batch.column(0)):
            words, endings, _ = tokens(data, offsets)
            words, first, times = np.unique(words, return_index=True, return_counts=True)
            held.append((words, endings[first], times))
            if sum(len(w) for w, _, _ in held) > 1 << 21:
                yield total()
    if held:
        yield total()


def improve(net: Network, output: np.ndarray, near: np.ndarray, far: np.ndarray, seen: list[np.ndarray],
            draw: np.random.Generator, batch: int = 512, noises: int = 64, ratio: float = 25.0,
            rate: float = 0.1) -> None:
    """One pass of noise-contrastive training over the tokens, in place. ``seen`` holds the sums
    of squared gradients that set each parameter's step."""
    cumulated, known = np.cumsum(net.noise), np.log(net.noise * ratio).astype(np.float32)

    def step(k: int, rows: np.ndarray, gradient: np.ndarray) -> None:
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        at = np.flatnonzero(np.diff(rows[order], prepend=-1))
        used, g = rows[order][at], np.add.reduceat(gradient[order], at, axis=0)
        seen[k][used] += g * g
        net.parts()[k][used] -= rate * g / np.sqrt(seen[k][used])

    order = draw.permutation(len(output))
    for start in range(0, len(order), batch):
        rows = order[start:start + batch]
        w, a, b = output[rows], near[rows], far[rows]
        noise = np.minimum(np.searchsorted(cumulated, draw.random(noises)), len(net.noise) - 1)
        hidden, vectors = net.near[a] + net.far[b], net.out[noise]
        good = (hidden * net.out[w]).sum(axis=1) + net.bias[w] - known[w]
        bad = hidden @ vectors.T + (net.bias - known)[noise]
        up = -1 / (1 + np.exp(np.minimum(good, 60))) / len(rows)
        down = ratio / noises / (1 + np.exp(-np.maximum(bad, -60))) / len(rows)
        slope = up[:, None] * net.out[w] + down @ vectors
        both = np.concatenate([w, noise])
        step(2, both, np.concatenate([up[:, None] * hidden, down.T @ hidden]))
        step(3, both, np.concatenate([up, down.sum(axis=0)]))
        step(0, a, slope)
        step(1, b, slope)


def _train(shared):
    """The change a task makes to the model, weighted by its tokens, in ``CHUNKS`` pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        net = Network(start.words, start.noise, *(p.copy() for p in start.parts()))
        seen, draw, size = [np.full(p.shape, 1e-6, np.float32) for p in net.parts()], np.random.default_rng(3), 0
        for batch in batches:
            for _, data, offsets in T.slices(batch.column(0)):
                words, endings, owner = tokens(data, offsets)
                output = net.outputs(words, endings)
                improve(net, output, *contexts(output, owner, len(net.words), len(net.noise)), seen, draw)
                size += len(words)
        if size:
            change = np.concatenate([(new - old).ravel() for new, old in zip(net.parts(), start.parts())])
            yield _pieces(range(CHUNKS), [float(size)] * CHUNKS, np.array_split(change * np.float32(size), CHUNKS))
    return run


def _pieces(chunks, sizes: list[float], changes: list[np.ndarray]) -> pa.RecordBatch:
    cuts = np.cumsum([0, *map(len, changes)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(chunks, pa.int32()), pa.array(sizes, pa.float64()),
         pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate([*changes, np.empty(0)]).astype(np.float32)))],
        ["chunk", "size", "change"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the pieces that meet in one task."""
    sums: dict[int, list] = {}
    for batch in batches:
        for chunk, size, change in zip(*(batch.column(k) for k in range(3))):
            have = sums.setdefault(chunk.as_py(), [0.0, 0.0])
            have[0] += size.as_py()
            have[1] = have[1] + change.values.to_numpy().astype(np.float64)
    yield _pieces(list(sums), [s for s, _ in sums.values()], [c for _, c in sums.values()])


def fit_network(texts: DataFrame, net: Network, rounds: int = 4) -> Network:
    """Train on every row of ``texts`` (column text), a share of the rows in each round."""
    schema = "chunk int, size double, change array<float>"
    context = texts.sparkSession.sparkContext
    for k in range(rounds):
        part = texts.where(F.pmod(F.xxhash64(F.lit(29), "text"), F.lit(rounds)) == k)
        shared = context.broadcast(net)
        changes = by_batches(part, _train(shared), schema).withColumn("group", F.spark_partition_id() % GROUPS)
        sums = by_batches(changes.repartition("chunk", "group").select("chunk", "size", "change"), _add_up, schema)
        sums = by_batches(sums.repartition(CHUNKS, "chunk"), _add_up, schema)
        found = sorted(sums.toArrow().to_pylist(), key=lambda r: r["chunk"])
        if found:
            change = np.concatenate([np.array(r["change"]) / r["size"] for r in found])
            cuts = np.cumsum([p.size for p in net.parts()])[:-1]
            net = Network(net.words, net.noise, *((p + c.reshape(p.shape)).astype(np.float32)
                                                  for p, c in zip(net.parts(), np.split(change, cuts))))
    return net


@dataclass
class Scorer:
    """What turns (previous, earlier, word) into a log10 probability, and word counts."""
    net: Network
    normaliser: np.ndarray      # context x context
    members: np.ndarray         # log10 of the total smoothed count of each class; 0 for frequent words
    all: float                  # log10 of the total smoothed count
    known: np.ndarray           # sorted hashes of words whose counts are at hand
    times: np.ndarray


def normalisers(net: Network) -> np.ndarray:
    """The log of the summed exponentials of all outputs, for every pair of contexts."""
    near = net.near.astype(np.float64) @ net.out.T + net.bias
    far = net.far.astype(np.float64) @ net.out.T
    tops = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
    sums = np.exp(near - tops[0]) @ np.exp(far - tops[1]).T
    return (np.log(sums) + tops[0] + tops[1].T).astype(np.float32)


def _score(shared):
    """Sums per text over the words whose counts are at hand, and the list of the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = shared.value
        logs = np.log10(s.times + 0.5)
        frequent = len(s.net.words)
        for batch in batches:
            for row, data, offsets in T.slices(batch.column(1)):
                words, endings, owner = tokens(data, offsets)
                texts = len(offsets) - 1
                output = s.net.outputs(words, endings)
                near, far = contexts(output, owner, frequent, len(s.net.noise))
                fit = np.einsum("ij,ij->i", s.net.near[near] + s.net.far[far], s.net.out[output]) + s.net.bias[output]
                score = np.bincount(owner, weights=(fit - s.normaliser[near, far]) / _LN10 - s.members[output], minlength=texts)
                unique, text, times = T.distinct_per_text(words, owner, texts)
                at = find(s.known, unique, -1)
                have = at >= 0
                log = np.bincount(text[have], weights=times[have] * logs[at[have]], minlength=texts)
                known = np.bincount(text[have], weights=times[have], minlength=texts)
                # Words of a class share its probability by count.
                both = (find(s.net.words, unique, -1) < 0) & have
                score += np.bincount(text[both], weights=times[both] * logs[at[both]], minlength=texts)
                left = np.flatnonzero(~have)
                cuts = pa.array(np.concatenate([[0], np.cumsum(np.bincount(text[left], minlength=texts))]).astype(np.int32))
                size = np.bincount(owner, minlength=texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:row + texts], pa.array(size), pa.array(known.astype(np.int64)),
                     pa.array(log - size * s.all), pa.array(score),
                     pa.ListArray.from_arrays(cuts, pa.array(unique[left].view(np.int64))),
                     pa.ListArray.from_arrays(cuts, pa.array(times[left].astype(np.int32)))],
                    ["doc", "n_tokens", "n_known", "base_score", "score", "words", "times"])
    return run


def score_texts(docs: DataFrame, held_out_fold: int = 1, most_outputs: int = 2048, at_hand: int = 200_000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored): doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score.

    Rows whose crc32 of the id modulo 5 is ``held_out_fold`` teach nothing. Each text ends with
    one end token, so null and empty texts have one token. ``score`` is the log10 probability of
    the text under the model, ``base_score`` under smoothed word counts. The network has as many
    frequent words as classes, each about the root of the number of distinct words, and no more than
    ``most_outputs`` together; ``at_hand`` bounds the counts sent to every task, the rest are joined.
    Rows without an id are scored and teach nothing.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == held_out_fold, F.lit(True))
    train = docs.where(~held_out).select("text")
    counts = stored(by_batches(train, _counts, "word bigint, ending bigint, times bigint").groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("times").alias("times")), "word-counts")
    n, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("times"), "word").limit(at_hand).toArrow()
    known, times = top["word"].to_numpy().astype(np.int64).view(np.uint64), top["times"].to_numpy().astype(np.int64)
    total = n + 0.5 * (distinct + 1)
    classes = max(1, min(most_outputs // 2, math.isqrt(distinct)))
    by_count = np.lexsort((known, -times))[:classes]
    by_count = by_count[np.argsort(known[by_count])]
    share = times[by_count] + 0.5
    # Half a count in each class stands for the words that were never seen.
    members = np.full(classes, 0.5)
    for r in counts.groupBy((F.col("ending") % classes).alias("class")).agg(F.sum(F.col("times") + 0.5).alias("n")).collect():
        members[r["class"]] += r["n"]
    np.subtract.at(members, top["ending"].to_numpy()[by_count] % classes, share)
    noise = np.concatenate([share, members])
    net = fit_network(train, new_network(known[by_count], noise / noise.sum()))
    order = np.argsort(known)
    shared = spark.sparkContext.broadcast(Scorer(
        net, normalisers(net), np.concatenate([np.zeros(len(share)), np.log10(members)]), float(np.log10(total)),
        known[order], times[order]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row"), held_out.alias("held_out")).alias("doc"), "text")
    scored = stored(by_batches(
        rows, _score(shared), f"doc struct<doc_id:{kind},row:bigint,held_out:boolean>, n_tokens bigint, n_known bigint, "
        "base_score double, score double, words array<bigint>, times array<int>"), "scored-texts")
    rare = scored.select("doc.row", F.explode(F.arrays_zip("words", "times")).alias("w")) \
        .select("row", F.col("w.words").alias("word"), F.col("w.times").alias("here"))
    rare = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("times") > 0, F.col("here")).otherwise(0)).alias("more_known"),
        F.sum(F.col("here") * F.log10(F.coalesce("times", F.lit(0)) + 0.5)).alias("log"))
    return scored.drop("words", "times").withColumn("row", F.col("doc.row")).join(rare, "row", "left").select(
        "doc.doc_id", "doc.held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("log", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("log", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability."""
    return score_texts(documents(spark, data_dir))
