"""Passages that occur more than once anywhere in a corpus, to the byte.

A byte is removed when it lies in a string of ``length`` bytes that also starts somewhere else.
Looking up every start of a large corpus is out of reach, so the work narrows in steps:

1. Every string of ``length`` bytes holds an anchor: its piece of ``PIECE`` bytes with the
   smallest hash. Equal strings have equal anchors at the same distance, so only strings around
   anchors that occur twice need a closer look.
2. Those stretches of text are dealt out by anchor and laid side by side, anchor below anchor. Each
   task keeps a family of suffix arrays over them. A new batch gets suffix arrays of its own, in
   the order of the text, with the length that neighbours have in common; neighbours with
   ``length`` bytes in common are matches. Levels of like size are merged and scanned for matches
   between them, so a stretch takes part in about log(n) merges.
3. The matches of a text are joined into spans and cut out.

Texts that occur more than once are indexed once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import textbytes as T
from candlewick.llm.common import by_batches, documents, pick_rows, stored, text_key, whole_text

PIECE = 128
#: Stretches that one task may expect; anchors that occur more often are split by distance.
TASK_ROWS = 20_000
_PLACE = np.uint64((1 << 24) - 1)
_PART = 1 << 23
#: Stands for no byte; UTF-8 never uses it.
_NONE = 255
EMPTY = hashlib.sha256(b"").hexdigest()


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values: block-wise minima from both sides."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, anchor, its hash, first start, last start) for runs of starts whose strings share
    an anchor. Positions count from the start of the slice."""
    none = np.empty(0, dtype=np.int64)
    starts = np.maximum(np.diff(offsets) - length + 1, 0)
    if not starts.any():
        return none, none, none.view(np.uint64), none, none
    at, width = np.arange(len(data) - PIECE + 1), length - PIECE + 1
    hashes, lowest = T.span_hashes(data, at, at + PIECE), []
    # The low bits name the place of the minimum, counted from the start of each part.
    for begin in range(0, len(hashes) - width + 1, _PART):
        part = hashes[begin:begin + _PART + width - 1]
        least = sliding_minimum((part & ~_PLACE) | np.arange(len(part), dtype=np.uint64), width)
        lowest.append((least & _PLACE).astype(np.int64) + begin)
    text = np.repeat(np.arange(len(starts)), starts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts) + offsets[text]
    anchor = np.concatenate(lowest)[start]
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    last = np.append(first[1:], len(start)) - 1
    return text[first], anchor[first], hashes[anchor[first]], start[first], start[last]


def _mark(length: int):
    """One row per text with its anchors' hashes and places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in T.slices(batch.column(1)):
                text, anchor, hashes, _, _ = anchors(data, offsets, length)
                cuts = pa.array(np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(offsets) - 1))]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:row + len(offsets) - 1],
                     pa.ListArray.from_arrays(cuts, pa.array(hashes.view(np.int64))),
                     pa.ListArray.from_arrays(cuts, pa.array((anchor - offsets[text]).astype(np.int32)))],
                    ["doc", "keys", "places"])
    return run


def _stretches(length: int):
    """The text around each anchor that occurs more than once: (key, row, start, size, anchor's place
    in it, text). Of equal stretches near each other one is sent with its text. Each of them also comes
    without text, which says that all of it is repeated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            places, times = batch.column(2), batch.column(3)
            for row, data, offsets in T.slices(batch.column(1)):
                n = len(offsets) - 1
                text, anchor, hashes, first, last = anchors(data, offsets, length)
                part = places[row:row + n]
                wanted = part.flatten().to_numpy() + np.repeat(offsets[:-1], part.value_lengths().to_numpy())
                order = np.argsort(wanted)
                wanted, often = wanted[order], times[row:row + n].flatten().to_numpy()[order]
                at = np.minimum(np.searchsorted(wanted, anchor), len(wanted) - 1)
                keep = np.flatnonzero(wanted[at] == anchor)
                columns: tuple[list, ...] = ([], [], [], [], [], [])
                seen: dict[tuple[int, int, bytes], tuple[int, int, int] | None] = {}

                def send(*values) -> None:
                    for column, value in zip(columns, values):
                        column.append(value)

                def repeated(row: int, start: int, size: int) -> None:
                    send(hash((row, start)), row, start, size, 0, None)

                for k in keep:
                    # Equal strings lie at the same distance from the anchor, so the starts of a
                    # very frequent anchor can be shared out by distance.
                    shares = min(length, -(-int(often[at[k]]) // TASK_ROWS))
                    width = -(-(length - PIECE + 1) // shares)
                    end = int(last[k])
                    while end >= first[k]:
                        share = (int(anchor[k]) - end) // width
                        begin = max(int(first[k]), int(anchor[k]) - (share + 1) * width + 1)
                        key = (int(hashes[k]) + share * 0x9E3779B97F4A7C15) & ((1 << 63) - 1)
                        before, stretch = int(anchor[k]) - begin, data[begin:end + length].tobytes()
                        place = int(rows[row + text[k]]), int(begin - offsets[text[k]]), len(stretch)
                        same = key, before, stretch
                        if same not in seen:
                            seen[same] = place
                            send(key, *place, before, stretch)
                        else:
                            if seen[same]:
                                repeated(*seen[same])
                                seen[same] = None
                            repeated(*place)
                        end = begin - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
                    ["key", "row", "start", "size", "before", "stretch"])
    return run


def aligned_matches(cells: np.ndarray, groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For texts laid side by side (one per column of ``cells``), the first and the last line at which
    ``length`` bytes equal those of another text of the group at the same line; -1 for none.

    From the last line up, the texts of a group are kept in the order of their suffixes: those of the
    line above are sorted by one more byte, and equal bytes keep their order. ``common`` is what each
    suffix shares with the one before it.
    """
    order = np.argsort(groups, kind="stable")
    base = groups[order].astype(np.int64) * 256
    common = np.zeros(len(order) + 1, dtype=np.int32)
    first, last = np.full((2, len(order)), -1)
    for line in range(len(cells) - 1, -1, -1):
        value = base + cells[line][order]
        moved = np.argsort(value, kind="stable")
        value, order = value[moved], order[moved]
        same = (value[1:] == value[:-1]) & (value[1:] & 255 != _NONE)
        shared = common[moved]
        apart = np.flatnonzero(same & (np.diff(moved) != 1)) + 1
        if len(apart):      # others stood between these two: the least of what they had in common
            between = np.stack([moved[apart - 1] + 1, moved[apart] + 1], axis=1).ravel()
            shared[apart] = np.minimum.reduceat(common, between)[::2]
        common[1:-1] = np.where(same, shared[1:] + 1, 0)
        common[0] = 0
        hit = np.flatnonzero(common >= length)
        if len(hit):
            found = np.concatenate([order[hit], order[hit - 1]])
            first[found] = line
            last[found] = np.maximum(last[found], line)
    return first, last


@dataclass
class Level:
    """Different stretches of text, laid side by side by their anchors."""
    keys: np.ndarray        # anchor
    names: np.ndarray       # a hash of anchor and text
    rows: np.ndarray
    starts: np.ndarray      # place of line 0 in the row's text
    cells: np.ndarray       # (line, stretch)

    def __len__(self) -> int:
        return len(self.keys)


class SuffixLevels:
    """Suffix arrays of geometrically growing sizes over the stretches seen so far."""

    def __init__(self, length: int) -> None:
        self.length, self.levels = length, []

    def add(self, level: Level) -> Iterator[pa.RecordBatch]:
        """Index a batch; gives the matches (row, start, end) found on the way."""
        yield self._scan(level, np.bincount(np.unique(level.keys, return_inverse=True)[1]) > 1)
        self.levels.append(self._different(level))
        while len(self.levels) > 1 and 2 * len(self.levels[-1]) >= len(self.levels[-2]):
            yield self._merge()

    def finish(self) -> Iterator[pa.RecordBatch]:
        """The matches between levels that have not been merged yet."""
        while len(self.levels) > 1:
            yield self._merge()

    def _merge(self) -> pa.RecordBatch:
        new, old = self.levels.pop(), self.levels.pop()
        both = Level(*(np.concatenate([getattr(old, f.name), getattr(new, f.name)], axis=-1) for f in fields(Level)))
        self.levels.append(self._different(both))
        return self._scan(both, np.isin(np.unique(both.keys), np.intersect1d(old.keys, new.keys)))

    def _scan(self, level: Level, wanted: np.ndarray) -> pa.RecordBatch:
        """Matches among the stretches whose anchors, in rising order, are ``wanted``."""
        groups = np.unique(level.keys, return_inverse=True)[1]
        at = np.flatnonzero(wanted[groups])
        first, last = aligned_matches(level.cells[:, at], groups[at], self.length)
        at, first, last = at[last >= 0], first[last >= 0], last[last >= 0]
        # The starts of one stretch are closer than a string is long: its matches are one span.
        return pa.RecordBatch.from_arrays([pa.array(level.rows[at]), pa.array(level.starts[at] + first),
                                           pa.array(level.starts[at] + last + self.length)], ["row", "start", "end"])

    @staticmethod
    def _different(level: Level) -> Level:
        """Without equal stretches, which have been matched as a whole."""
        one = np.unique(level.names, return_index=True)[1]
        return Level(*(getattr(level, f.name)[..., one] for f in fields(Level)))


def _match(length: int):
    """(row, start, end) of strings that occur more than once among a task's stretches."""
    lead = length - PIECE       # the line above which no stretch begins its anchor

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SuffixLevels(length)
        for batch in batches:
            told = batch.filter(pc.is_null(batch["stretch"]))
            start = told["start"].cast(pa.int64())
            yield pa.RecordBatch.from_arrays([told["row"], start, pc.add(start, told["size"])], ["row", "start", "end"])
            batch = batch.filter(pc.is_valid(batch["stretch"]))
            keys, rows, starts, before = (batch[c].to_numpy() for c in ("key", "row", "start", "before"))
            for row, data, offsets in T.slices(batch["stretch"]):
                part, sizes = slice(row, row + len(offsets) - 1), np.diff(offsets)
                top = lead - before[part].astype(np.int64)
                cells = np.full((len(sizes), lead + length), _NONE, dtype=np.uint8)
                cells.ravel()[np.arange(len(data)) + np.repeat(np.arange(len(sizes)) * (lead + length) + top - offsets[:-1], sizes)] = data
                names = T.mix(T.span_hashes(data, offsets[:-1], offsets[1:]) + T.mix(keys[part].view(np.uint64) + top.view(np.uint64)))
                yield from index.add(Level(keys[part], names, rows[part], starts[part] - top, np.ascontiguousarray(cells.T)))
        yield from index.finish()
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the matches of each text and cuts them out."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans, digests = [], []
        for text, found in zip(batch.column("text"), batch.column("found")):
            data, merged = text.as_buffer() if text.is_valid else b"", []
            for start, end in sorted((f["start"], f["end"]) for f in found.as_py()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            kept, last, view = hashlib.sha256(), 0, memoryview(data)
            for start, end in merged:
                kept.update(view[last:start])
                last = end
            kept.update(view[last:])
            spans.append([tuple(m) for m in merged])
            digests.append(kept.hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(spans, span), pa.array(digests, pa.string())],
                                         ["row", "spans", "kept_sha256"])


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored): doc_id, n_bytes,
    spans (start and end of each removed run of UTF-8 bytes) and kept_sha256 (of the rest).

    Strings are compared within and across texts, never over the end of one. Null texts count
    as empty; repeated rows are copies of each other like any equal texts.
    """
    if length < PIECE + 1:
        raise ValueError(f"length must exceed {PIECE}")
    texts = docs.select(F.struct(
        "doc_id", F.monotonically_increasing_id().alias("row"), text_key().alias("text_key"),
        F.octet_length(whole_text()).cast("long").alias("n_bytes"), F.sha2(whole_text(), 256).alias("sha")).alias("doc"), "text")
    kind = texts.schema["doc"].dataType.simpleString()
    marked = stored(by_batches(texts, _mark(length), f"doc {kind}, keys array<bigint>, places array<int>"), "anchors")
    copies = marked.groupBy("doc.sha").agg(F.min("doc.row").alias("first"), F.count(F.lit(1)).alias("copies"))
    single = marked.join(copies, (F.col("doc.sha") == F.col("sha")) & (F.col("doc.row") == F.col("first")))
    places = single.select("doc", "copies", F.explode(F.arrays_zip("keys", "places")).alias("a")) \
        .select("doc.row", "doc.doc_id", "doc.text_key", "copies", F.col("a.keys").alias("key"), F.col("a.places").alias("place"))
    # Counted first and then joined from a table, which lets Spark split the places of a piece that
    # is found in every document over many tasks.
    often = stored(places.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1"), "repeated-pieces")
    places = places.join(often, "key")
    wanted = stored(places.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("text_key").alias("text_key"), F.first("copies").alias("copies"),
        F.collect_list("place").alias("places"),
        F.collect_list("times").alias("times")), "repeated-anchors")
    chosen = stored(pick_rows(docs.select("doc_id", "text"), wanted)
                    .select("row", "text", "places", "times", "copies"), "texts-with-repeats")
    stretches = by_batches(chosen.drop("copies"), _stretches(length), "key bigint, row bigint, start int, size int, before int, stretch binary")
    total = wanted.agg(F.coalesce(F.sum(F.size("places")), F.lit(0))).first()[0]
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_ROWS))
    found = by_batches(stretches.repartition(tasks, "key"), _match(length), "row bigint, start bigint, end bigint")
    found = found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    cut = by_batches(chosen.where("copies = 1").select("row", "text").join(found, "row"), _cut,
                     "row bigint, spans array<struct<start:bigint,end:bigint>>, kept_sha256 string")
    rows = marked.select("doc.*").join(copies.where("copies > 1").select("sha", "copies"), "sha", "left").join(cut, "row", "left")
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return rows.select(
        "doc_id", "n_bytes",
        F.when(whole, F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("n_bytes").alias("end"))))
        .otherwise(F.coalesce("spans", none)).alias("spans"),
        F.when(whole, EMPTY).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what is left of it once repeated passages are cut out."""
    return repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256", "spans")
