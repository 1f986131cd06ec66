"""Near duplicates: an exact similarity join on word shingles, with no pair lost.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a bound. The
global order of all shingles is cut into fragments:

1. Texts with the same set are one node from here on, however many copies there are.
2. Two linked sets differ in a limited number of shingles, so of more fragments than that, one
   at least has the same content in both. Each set sends hashes of just enough fragments to be
   sure of a meeting. Shingles found to be frequent come last in the order, so passages that
   many texts share bring no strangers together. Sets that meet form families.
3. Families are first split by outline: how many shingles fall into each of a few hundred cells.
   Two sets differ in at least as many shingles as their outlines do, so a difference too large
   for a link rules the pair out for certain, at a small part of the cost of its shingles.
4. Inside what is left of a family, overlaps are counted fragment by fragment and summed per
   pair. Families are cut into blocks of bounded size, and every pair of blocks is a task of its
   own. Only the links that hold a component together leave the task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm import textbytes as T
from candlewick.llm.common import by_batches, documents, drop_rows, pick_rows, stored, text_key
from candlewick.llm.components import components

FRAGMENTS = 4
BLOCK = 512
CELLS = 256
_SECOND = np.uint64(0xA0761D6478BD642F)


@dataclass(frozen=True)
class Rule:
    """Shingles of ``words`` words; a link takes ``percent`` percent similarity."""
    words: int = 5
    percent: int = 80

    def bounds(self, largest: int) -> np.ndarray:
        """Lower ends of the size classes, two beyond the largest set. Linked sets lie in one class
        or in neighbouring ones. The ends are the same whatever the largest set, so texts that are
        read apart from each other still get keys of the same classes."""
        ends, ratio = [1], max(1.4, 105 / self.percent)
        while len(ends) < 3 or ends[-3] <= largest:
            ends.append(max(ends[-1] + 1, int(np.ceil(ends[-1] * ratio))))
        return np.array(ends)

    def differences(self, size: np.ndarray, largest: np.ndarray) -> np.ndarray:
        """The most shingles in which a set of this size differs from a linked one of at most ``largest``."""
        other = np.minimum(largest, 100 * size // self.percent)
        return (100 - self.percent) * (size + other) // (100 + self.percent)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles (in rising order), their text, and the set size of each text."""
    low, texts = T.lower(data), len(offsets) - 1
    starts, ends, first = T.word_bounds(low, offsets)
    hashes, owner, _ = T.distinct_per_text(
        *T.shingle_hashes(T.span_hashes(low, starts, ends), first, words), texts)
    return hashes, owner, np.bincount(owner, minlength=texts)


def set_nodes(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set that depends on its members only."""
    nodes = np.zeros(len(sizes), dtype=np.uint64)
    some = sizes > 0
    if some.any():
        nodes[some] = np.add.reduceat(T.mix(hashes ^ _SECOND), (np.cumsum(sizes) - sizes)[some])
    return nodes.view(np.int64)


def outlines(hashes: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """For each text, how many of its shingles fall into each cell (255 for more), one byte each."""
    cell = owner * CELLS + (hashes % np.uint64(CELLS)).astype(np.int64)
    counts = np.minimum(np.bincount(cell, minlength=texts * CELLS), 255).astype(np.uint8)
    ends = np.arange(texts + 1, dtype=np.int32) * CELLS
    return pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer(ends), pa.py_buffer(counts)])


class _Frequent:
    """Shingles seen in several texts of one task, counted over stretches of bounded length."""

    def __init__(self, least: int = 2, stretch: int = 1 << 21):
        self.least, self.stretch, self.parts, self.size = least, stretch, [], 0
        self.found: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, hashes: np.ndarray) -> None:
        self.parts.append(hashes)
        self.size += len(hashes)
        if self.size >= self.stretch:
            self.close()

    def close(self) -> None:
        if self.parts:
            unique, times = np.unique(np.concatenate(self.parts), return_counts=True)
            self.found.append((unique[times >= self.least], times[times >= self.least]))
            self.parts, self.size = [], 0


def _measure(rule: Rule):
    """Sizes, nodes and outlines of all texts, then the frequent shingles of the task (kind 1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "size", "node", "kind", "outline"]
        frequent, row_type = _Frequent(), None
        for batch in batches:
            row_type = batch.column(0).type
            for row, data, offsets in T.slices(batch.column(1)):
                hashes, owner, sizes = shingle_sets(data, offsets, rule.words)
                frequent.add(hashes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:row + len(sizes)], pa.array(sizes),
                     pa.array(set_nodes(hashes, owner, sizes)), pa.array(np.zeros(len(sizes), np.int8)),
                     outlines(hashes, owner, len(sizes))], names)
        frequent.close()
        for hashes, times in frequent.found:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(hashes), row_type), pa.array(times.astype(np.int64)),
                 pa.array(hashes.view(np.int64)), pa.array(np.ones(len(hashes), np.int8)),
                 pa.nulls(len(hashes), pa.binary())], names)
    return run


def fragment_keys(rule: Rule, hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray, late: np.ndarray,
                  above: bool) -> tuple[np.ndarray, np.ndarray]:
    """(hash of a fragment's content, text) for enough fragments of every set.

    ``late`` marks frequent shingles. ``above`` gives the keys a set needs to meet larger ones of
    the next size class. With h possible differences the first h + 1 non-empty fragments are
    enough: before the first one without a difference, each non-empty one holds a difference. So a
    set counts h by its own size and the largest it can be linked with, not by the whole class.
    A set whose shingles fall into h fragments or fewer, which only happens to small ones, also
    sends each shingle on its own: its linked sets then do so too, and share one at least.
    """
    ends = rule.bounds(int(sizes.max(initial=1)))
    size_class = np.searchsorted(ends, np.maximum(sizes, 1), side="right") - 1 + above
    if above:
        keep = (100 * sizes >= rule.percent * ends[size_class])[owner]
        hashes, owner, late = hashes[keep], owner[keep], late[keep]
    if not len(hashes):
        return hashes, owner
    largest = ends[size_class + 1] - 1
    most, in_class = rule.differences(sizes, largest), rule.differences(largest, largest)
    cells = (in_class + 13 + np.ceil(3 * np.sqrt(in_class + 1))).astype(np.int64)
    cell = ((hashes >> np.uint64(32)).astype(np.int64) * cells[owner] >> 32) + late * cells[owner]
    place = owner * (2 * int(cells.max()) + 2) + cell
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    at = np.flatnonzero(np.diff(place, prepend=-1))
    content = np.add.reduceat(T.mix(hashes[order] ^ np.uint64(0x2545F4914F6CDD1D)), at)
    text, cell = owner[at], cell[order][at]
    first = np.flatnonzero(np.diff(text, prepend=-1))
    number = np.arange(len(text)) - np.repeat(first, np.diff(first, append=len(text)))
    enough = number <= most[text]
    kind = (size_class[text] * 2_000_003 + cell).astype(np.uint64)
    few = (np.bincount(text, minlength=len(sizes)) <= most)[owner]
    return (np.concatenate([T.mix(content + T.mix(kind))[enough], T.mix(hashes[order][few] ^ _SECOND)]),
            np.concatenate([text[enough], owner[few]]))


def first_meetings(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, node, first) such that each key is left with one node, the smallest, which is its own
    ``first``. The other nodes of the key have met that one: they come once per pair, under a key of the pair."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    at = np.flatnonzero(np.diff(keys, prepend=keys[:1] - np.uint64(1)))
    least = np.repeat(nodes[at], np.diff(at, append=len(keys)))
    apart = nodes != least
    pairs = np.unique(np.stack([nodes[apart], least[apart]], axis=1), axis=0)
    names = T.mix(pairs[:, 0].view(np.uint64) + T.mix(pairs[:, 1].view(np.uint64)))
    return (np.concatenate([keys[at], names]), np.concatenate([nodes[at], pairs[:, 0]]),
            np.concatenate([nodes[at], pairs[:, 1]]))


def _send_keys(rule: Rule, frequent, stretch: int = 1 << 20):
    """The keys of each text, combined over ``stretch`` keys at a time, so a key that many texts
    share leaves the task a few times only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sent = frequent.value, set()
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def combined() -> pa.RecordBatch:
            key, node, first = first_meetings(*map(np.concatenate, zip(*held)))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(node), pa.array(first)],
                                              ["key", "node", "first"])

        for batch in batches:
            for _, data, offsets in T.slices(batch.column(0)):
                hashes, owner, sizes = shingle_sets(data, offsets, rule.words)
                nodes = set_nodes(hashes, owner, sizes)
                # Copies within a task send their keys once, so a text with many copies fills no key.
                own = np.zeros(len(sizes), dtype=bool)
                for k, node in enumerate(nodes.tolist()):
                    if node not in sent:
                        own[k] = True
                        sent.add(node)
                hashes, owner = hashes[own[owner]], owner[own[owner]]
                late = np.zeros(len(hashes), dtype=bool)
                if len(known) and len(hashes):
                    late = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
                for above in (False, True):
                    keys, text = fragment_keys(rule, hashes, owner, sizes, late, above)
                    held.append((keys, nodes[text]))
                if sum(len(keys) for keys, _ in held) >= stretch:
                    yield combined()
        if held:
            yield combined()
    return run


def lowest_reachable(near: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each node, the smallest one it is connected to by the pairs marked in ``near``."""
    label, none = nodes.copy(), np.iinfo(np.int64).max
    while True:
        new = np.minimum(label, np.where(near, label[None], none).min(axis=1, initial=none))
        if (new == label).all():
            return label
        label = new


def _alike(rule: Rule):
    """Connections between the texts of a pair of blocks whose outlines allow a link."""
    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        node, size, block = (group[c].to_numpy() for c in ("node", "size", "block"))
        outline = np.frombuffer(b"".join(group["outline"].to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16)
        near = np.zeros((len(node),) * 2, dtype=bool)
        ends = np.searchsorted(size, size * 100 // rule.percent, side="right")
        for k, end in enumerate(ends):      # larger texts cannot be linked with this one
            others = np.arange(k + 1, end)
            if key[1] != key[2]:            # pairs inside a block belong to the block's own task
                others = others[block[others] != block[k]]
            least = np.abs(outline[others] - outline[k]).sum(axis=1, dtype=np.int64)
            near[k, others] = least * (100 + rule.percent) <= (100 - rule.percent) * (size[others] + size[k])
        near |= near.T
        return pa.table({"a": node, "b": lowest_reachable(near, node)}).filter(pa.array(near.any(axis=1)))
    return run


def _fragments(rule: Rule):
    """The shingles of each text, one row per fragment of the global order, with its node and family."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, component, blocks = (batch.column(c).to_numpy() for c in ("node", "component", "blocks"))
            for row, data, offsets in T.slices(batch.column("text")):
                hashes, owner, sizes = shingle_sets(data, offsets, rule.words)
                part = owner * FRAGMENTS + (hashes >> np.uint64(62)).astype(np.int64) % FRAGMENTS
                cuts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=len(sizes) * FRAGMENTS))])
                own = [x[row:row + len(sizes)] for x in (node, component, blocks)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.repeat(x, FRAGMENTS)) for x in (*own, sizes)),
                     pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(sizes))),
                     pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    ["node", "component", "blocks", "size", "fragment", "shingles"])
    return run


class _Overlaps:
    """Shared shingles of the texts in one pair of blocks, added up over the fragments."""

    def __init__(self, group: tuple[int, int, int], rule: Rule):
        self.group, self.rule = group, rule
        self.place: dict[int, int] = {}
        self.size: list[int] = []
        self.side: list[int] = []
        self.total = np.zeros((0, 0), dtype=np.int64)

    def add(self, nodes: list[int], sizes: list[int], blocks: list[int], shingles: list[np.ndarray]) -> None:
        for node, size, block in zip(nodes, sizes, blocks):
            if node not in self.place:
                self.place[node] = len(self.size)
                self.size.append(size)
                self.side.append(block)
        grown = np.zeros((len(self.size),) * 2, dtype=np.int64)
        grown[:len(self.total), :len(self.total)] = self.total
        self.total = grown
        owner = np.repeat([self.place[n] for n in nodes], [len(s) for s in shingles])
        _, column, times = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
        shared = np.cumsum(times > 1) - 1
        keep = times[column] > 1
        owner, column = owner[keep], shared[column[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
            a, b = np.searchsorted(column, [at, at + 8192])
            table = np.zeros((len(self.size), 8192 if b < len(column) else int(column[-1]) - at + 1), np.float32)
            table[owner[a:b], column[a:b] - at] = 1
            self.total += (table @ table.T).astype(np.int64)

    def links(self) -> tuple[list[int], list[int], list[int]]:
        """Each linked text with the smallest one it is connected to here and its number of links."""
        size = np.array(self.size)
        near = 100 * self.total >= self.rule.percent * (size[:, None] + size[None] - self.total)
        if self.group[1] != self.group[2]:      # pairs inside a block belong to the block's own task
            near &= np.array(self.side)[:, None] != np.array(self.side)[None]
        np.fill_diagonal(near, False)
        nodes = np.array(list(self.place))
        label = lowest_reachable(near, nodes)
        linked = near.any(axis=1)
        return nodes[linked].tolist(), label[linked].tolist(), near.sum(axis=1)[linked].tolist()


def _compare(rule: Rule):
    """Rows sorted by (family, low, high, fragment): one fragment is in memory at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Overlaps | None = None
        found: tuple[list, list, list] = ([], [], [])
        part, held = None, ([], [], [], [])

        def close_part() -> None:
            if held[0]:
                now.add(*held)
                for x in held:
                    x.clear()

        def close_group() -> None:
            if now is not None:
                close_part()
                for x, more in zip(found, now.links()):
                    x.extend(more)

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("family", "low", "high", "fragment", "node", "size", "block")]
            lists = batch.column("shingles")
            values, cuts = lists.values.to_numpy(), lists.offsets.to_numpy()
            for k, (family, low, high, fragment, node, size, block) in enumerate(zip(*columns)):
                if now is None or now.group != (family, low, high):
                    close_group()
                    now, part = _Overlaps((family, low, high), rule), fragment
                elif part != fragment:
                    close_part()
                    part = fragment
                for x, value in zip(held, (node, size, block, values[cuts[k]:cuts[k + 1]].copy())):
                    x.append(value)
            if len(found[0]) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b", "links"])
                found = ([], [], [])
        close_group()
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b", "links"])
    return run


def _members(families: DataFrame) -> DataFrame:
    """(node, component) for every text of a family, the one that names it included."""
    return families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())


def _placed(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The ``rows`` (by node) that belong to a family, with its component and number of blocks."""
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    return rows.join(members.join(sizes, "component"), "node")


def _in_block_pairs(placed: DataFrame) -> DataFrame:
    """Each row with its family and block, once for each pair (low, high) of blocks it belongs to."""
    return placed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))) \
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}) \
        .withColumnRenamed("component", "family").drop("blocks", "other")


def near_duplicates(docs: DataFrame, rule: Rule = Rule(), most_frequent: int = 400_000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored): doc_id, text_key,
    n_shingles, component_id (smallest doc_id reachable by links), n_links (different texts
    linked with this one), component (a number for the same group; null without words).

    Texts without words are linked with nothing. Words are lower-cased in A-Z only.
    ``most_frequent`` bounds the broadcast list of frequent shingles, which changes the order in
    which fragments are compared and never the result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.struct("doc_id", text_key().alias("text_key")).alias("row"), "text")
    kind = texts.schema["row"].dataType.simpleString()
    measured = stored(by_batches(texts, _measure(rule), f"row {kind}, size bigint, node bigint, kind tinyint, outline binary"),
                      "shingle-sets")
    common = measured.where("kind = 1").groupBy("node").agg(F.sum("size").alias("times")) \
        .orderBy(F.desc("times"), "node").limit(most_frequent).select("node").toArrow()["node"].to_numpy()
    frequent = spark.sparkContext.broadcast(np.sort(common.astype(np.int64).view(np.uint64)))

    keys = by_batches(docs.select("text"), _send_keys(rule, frequent), "key bigint, node bigint, first bigint")
    met = keys.withColumn("first", F.least("first", F.min("node").over(Window.partitionBy("key")))).where("node <> first")
    families = stored(components(met.select(F.col("node").alias("a"), F.col("first").alias("b"))), "families")

    order = ["family", "low", "high"]
    members = _members(families)
    outline = measured.where("kind = 0 AND size > 0").join(members, "node", "left_semi") \
        .groupBy("node").agg(F.first("size").alias("size"), F.first("outline").alias("outline"))
    alike = _in_block_pairs(_placed(outline, members)).groupBy(*order).applyInArrow(_alike(rule), "a bigint, b bigint")
    members = _members(stored(components(alike), "close-families"))

    sets = measured.where("kind = 0 AND size > 0").select("row.doc_id", "row.text_key", "size", "node")
    one = sets.join(members, "node", "left_semi").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("r"))
    one = stored(_placed(one, members).select("r.doc_id", "r.text_key", "node", "component", "blocks"), "family-texts")
    chosen = pick_rows(docs.select("doc_id", "text"), one).drop("doc_id")
    tasks = _in_block_pairs(by_batches(chosen, _fragments(rule), "node bigint, component bigint, blocks bigint, "
                                       "size bigint, fragment int, shingles array<bigint>"))
    links = stored(by_batches(tasks.repartition(*order).sortWithinPartitions(*order, "fragment"), _compare(rule),
                              "a bigint, b bigint, links bigint"), "links")

    joined = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    nodes = sets.groupBy("node").agg(F.min("doc_id").alias("first_id")).join(joined, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    lowest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(lowest, "component").join(counts, "node", "left").select("node", "component", "component_id", "n_links")
    return measured.where("kind = 0").join(nodes, "node", "left").select(
        "row.doc_id", "row.text_key", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("row.doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("size") > 0, F.col("component")).alias("component"))


def without_near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``docs`` with one text of each group of near duplicates (the one with the smallest
    doc_id, null last), all columns unchanged. Texts without words stay. Rows repeated with the
    same id and text are one text here; ``exact_dedup`` removes those."""
    groups = stored(near_duplicates(docs, rule).where("component IS NOT NULL"), "near-duplicates")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    best = groups.groupBy("component").agg(F.min(first).alias("best"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    dropped = groups.join(best, "component").where(F.col("best.text_key").eqNullSafe(F.col("text_key")) == F.lit(False))
    return drop_rows(docs, dropped)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group: four-word shingles, similarity of 0.85 or more."""
    return near_duplicates(documents(spark, data_dir), Rule(words=4, percent=85)).drop("text_key", "component")
