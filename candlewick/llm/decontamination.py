"""Benchmark passages inside training documents, also slightly edited ones.

Benchmark items are cut into overlapping segments. By the q-gram lemma, a segment of n
characters that occurs with at most k edits shares at least n - q + 1 - k q of its q-grams with
the text, and all of them lie within k neighbouring diagonals (text position minus item
position). So q-grams in common are counted in overlapping bands of diagonals, the bands that
reach the bound are kept, and each is settled by an alignment confined to its band.

The lemma holds for any choice of a segment's q-grams, so only the different ones count. Segments
that mostly repeat themselves have too few and are not searched; ``unsearched_items`` lists the
items this leaves out, and those that are too short.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import textbytes as T
from candlewick.llm.common import by_batches, documents, drop_rows, text_key
from candlewick.sources.tables import read_table

Q = 8
#: Letters of a segment, and from one segment to the next: an excerpt of SEGMENT + STEP - 1 = 47
#: letters holds a whole segment wherever it starts.
SEGMENT = 40
STEP = 8
#: Occurrences of known q-grams counted at a time.
OCCURRENCES = 1 << 21
FILTER_BITS = 22
_B = np.uint64(0x9E3779B97F4A7C15)


def _letters() -> np.ndarray:
    """The lower-case form of each letter and digit of the basic plane, 0 for all else."""
    table = np.zeros(1 << 16, dtype=np.uint32)
    for code in range(1 << 16):
        if (c := chr(code)).isalnum():
            table[code] = ord(c.lower()) if len(c.lower()) == 1 else code
    return table


_LETTERS = _letters()


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters and digits in lower case, and the position of each among all characters.
    White space and punctuation are left out, so they can't hide a passage."""
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    codes = np.where(codes < 1 << 16, _LETTERS[np.minimum(codes, (1 << 16) - 1)], codes)
    at = np.flatnonzero(codes)
    return codes[at], at


def qgrams(codes: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each position on."""
    h, span = codes.astype(np.uint64) + np.uint64(1), 1
    while span < Q:
        h = h[:-span] + T.powers(_B, span + 1)[span] * h[span:] if len(h) > span else h[:0]
        span *= 2
    return T.mix(h)


@dataclass
class Index:
    """The q-grams of one block of benchmark items."""
    items: list                 # ids by item number
    codes: np.ndarray           # all segments' characters, one after the other
    starts: np.ndarray          # of each segment in codes, with the total last
    item: np.ndarray            # item number of each segment
    offset: np.ndarray          # of each segment within its item
    grams: np.ndarray           # sorted hashes of the segments' q-grams
    segment: np.ndarray         # segment of each hash
    place: np.ndarray           # position of each hash within its segment
    different: np.ndarray       # how many different q-grams each segment has
    seen: np.ndarray            # filter over the top bits of the hashes

    def edits(self, segments: np.ndarray, rate: float) -> np.ndarray:
        return (np.diff(self.starts)[segments] * rate).astype(np.int64)

    def least(self, segments: np.ndarray, rate: float) -> np.ndarray:
        """The q-gram lemma's bound for each segment."""
        return self.different[segments] - self.edits(segments, rate) * Q


def build_index(items: list[tuple], rate: float) -> Index | None:
    """Index (id, letters) pairs; every item has at least Q letters. None if nothing is searchable."""
    parts, item, offset, grams, place = [], [], [], [], []
    for number, (_, codes) in enumerate(items):
        last = max(len(codes) - SEGMENT, 0)
        for at in sorted({*range(0, last, STEP), last}):
            part = codes[at:at + SEGMENT]
            different, first = np.unique(qgrams(part), return_index=True)
            if len(different) > int(len(part) * rate) * Q:
                parts.append(part)
                item.append(number)
                offset.append(at)
                grams.append(different)
                place.append(first)
    if not parts:
        return None
    different = np.array([len(g) for g in grams])
    segment, place = np.repeat(np.arange(len(parts)), different), np.concatenate(place)
    flat = np.concatenate(grams)
    order = np.argsort(flat, kind="stable")
    seen = np.zeros(1 << FILTER_BITS, dtype=bool)
    seen[(flat >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    return Index([i for i, _ in items], np.concatenate(parts), np.cumsum([0] + [len(p) for p in parts]),
                 np.array(item), np.array(offset), flat[order], segment[order], place[order], different, seen)


def align(index: Index, codes: np.ndarray, segment: np.ndarray, diagonal: np.ndarray,
          width: int) -> tuple[np.ndarray, np.ndarray]:
    """The fewest edits that turn each segment into text along ``width`` diagonals from
    ``diagonal`` on, and the diagonal on which that alignment ends. One row of the table is
    computed for all candidates at once."""
    sizes = np.diff(index.starts)[segment]
    cost = np.zeros((len(segment), width), dtype=np.int64)
    best, where = np.full(len(segment), SEGMENT, dtype=np.int64), diagonal.copy()
    steps = np.arange(width)
    for i in range(int(sizes.max(initial=0))):
        letter = index.codes[np.minimum(index.starts[segment] + i, len(index.codes) - 1)]
        at = diagonal[:, None] + steps + i
        there = np.where((at >= 0) & (at < len(codes)), codes[np.clip(at, 0, len(codes) - 1)], 0)
        new = cost + (there != letter[:, None])
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        new = np.minimum.accumulate(new - steps, axis=1) + steps
        cost = new
        done = sizes == i + 1
        best[done] = cost[done].min(axis=1)
        where[done] += cost[done].argmin(axis=1)
    return best, where


def search(index: Index, codes: np.ndarray, offsets: np.ndarray, rate: float) -> list[tuple[int, int, int, int, int, int]]:
    """(text, item, start, end, segments, edits) of each benchmark passage in the texts."""
    grams = qgrams(codes)
    near = index.seen[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
    every = np.arange(len(index.item))
    least, most = index.least(every, rate), int(index.edits(every, rate).max())
    # Only stretches dense enough in known q-grams can hold a segment.
    reach = SEGMENT + most - Q + 1
    sums = np.concatenate([[0], np.cumsum(near)])
    dense = np.flatnonzero(sums[reach:] - sums[:-reach] >= least.min()) if len(sums) > reach else \
        np.flatnonzero([sums[-1] >= least.min()])
    marks = np.zeros(len(grams) + 1, dtype=np.int64)
    np.add.at(marks, dense, 1)
    np.add.at(marks, np.minimum(dense + reach, len(grams)), -1)
    hits = np.flatnonzero(near & (np.cumsum(marks)[:-1] > 0))
    text = np.searchsorted(offsets, hits, side="right") - 1
    whole = hits + Q <= offsets[text + 1]
    hits, text = hits[whole], text[whole]
    a, b = np.searchsorted(index.grams, grams[hits]), np.searchsorted(index.grams, grams[hits], side="right")
    times = b - a
    # Bands of 2 * half diagonals, each overlapping the next by half, are counted part by part.
    half = most + 1
    cuts = np.searchsorted(np.cumsum(times), np.arange(OCCURRENCES, times.sum() + OCCURRENCES, OCCURRENCES))
    keys, counts = [], []
    for own in np.split(np.arange(len(hits)), np.unique(cuts)):
        n = times[own]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(a[own], n)
        band = (np.repeat(hits[own], n) - index.place[at]) // half + SEGMENT
        key, count = np.unique((band * len(index.item) + index.segment[at]) * len(offsets) + np.repeat(text[own], n), return_counts=True)
        keys.append(key)
        counts.append(count)
    if not keys:
        return []
    before = len(index.item) * len(offsets)
    key, owner = np.unique(np.concatenate([*keys, *(k - before for k in keys)]), return_inverse=True)
    counts = np.bincount(owner, np.concatenate(counts * 2)).astype(np.int64)
    text, rest = key % len(offsets), key // len(offsets)
    segment, band = rest % len(index.item), rest // len(index.item) - SEGMENT
    keep = counts >= least[segment]
    text, segment, band = text[keep], segment[keep], band[keep]
    edits, ends = np.empty(len(text), np.int64), np.empty(len(text), np.int64)
    for k in range(0, len(text), 4096):
        part = slice(k, k + 4096)
        edits[part], ends[part] = align(index, codes, segment[part], band[part] * half - most, 2 * half + 2 * most)
    good = edits <= index.edits(segment, rate)
    found: dict[tuple[int, int], list] = {}
    for t, s, at, e in zip(text[good], segment[good], ends[good], edits[good]):
        start = int(np.clip(at, offsets[t], offsets[t + 1]) - offsets[t])
        end = int(min(at + index.starts[s + 1] - index.starts[s], offsets[t + 1]) - offsets[t])
        found.setdefault((int(t), int(index.item[s])), []).append((start, end, int(s), int(e)))
    result = []
    for (t, item), places in found.items():
        places.sort()
        run: list | None = None
        for start, end, s, e in places:
            if run is None or start > run[1] + STEP:
                run = [start, end, {s}, e]
                result.append((t, item, run))
            else:
                run[1], run[3] = max(run[1], end), min(run[3], e)
                run[2].add(s)
    return [(t, item, r[0], r[1], len(r[2]), r[3]) for t, item, r in result]


def _search_batches(shared, rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for row, data, offsets in T.slices(batch.column(1)):
                first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]    # character of each text
                codes, at = characters(data)
                found = search(index, codes, np.searchsorted(at, first), rate) if len(codes) >= Q else []
                # Back from letters to characters of the text.
                letters = np.searchsorted(at, first)
                found = [(t, i, int(at[letters[t] + a] - first[t]), int(at[letters[t] + b - 1] - first[t]) + 1, n, e)
                         for t, i, a, b, n, e in found]
                rows = pa.array([row + f[0] for f in found], pa.int64())
                columns = list(zip(*found)) if found else [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), pa.array(columns[1], pa.int64()),
                     *(pa.array(c, pa.int64()) for c in columns[2:])],
                    ["row", "item", "start", "end", "segments", "edits"])
    return run


def benchmark_blocks(benchmark: DataFrame, most_chars: int, least_chars: int) -> Iterator[list[tuple]]:
    """Benchmark items in blocks of bounded size, so each block can be sent to every task."""
    block: list[tuple] = []
    size = 0
    rows = benchmark.where(F.char_length("text") >= least_chars).select("item_id", "text").distinct()
    for row in rows.toLocalIterator():
        codes, _ = characters(np.frombuffer(row["text"].encode(), np.uint8))
        if len(codes) < least_chars:
            continue
        block.append((row["item_id"], codes))
        size += len(codes)
        if size >= most_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def unsearched_items(benchmark: DataFrame, edit_rate: float = 0.075, least_chars: int = 24) -> list:
    """Ids of the items that ``find_benchmark_passages`` can't look for: under ``least_chars``
    letters, or without a segment that has enough different q-grams."""
    searched = set()
    for block in benchmark_blocks(benchmark, 1 << 18, max(least_chars, Q)):
        if index := build_index(block, edit_rate):
            searched |= {index.items[i] for i in np.unique(index.item)}
    return sorted(r["item_id"] for r in benchmark.select("item_id").distinct().toLocalIterator() if r["item_id"] not in searched)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.075,
                            least_chars: int = 24, block_chars: int = 500_000) -> DataFrame:
    """One row per benchmark passage found in ``docs`` (doc_id, text): doc_id, text_key, item_id,
    start, end (code points, exact but for edits at the ends), segments (how many pieces of the item
    match there) and edits (fewest in a piece). Clean documents have no row.

    ``benchmark`` has item_id and text; other columns of both are ignored. Items are searched in
    pieces of 40 letters (about 7 words), so every excerpt of 47 letters is found, and edited ones
    where a piece has at most ``edit_rate`` edits per letter. Null texts and items under
    ``least_chars`` letters match nothing. Every block of items is searched in all documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.struct("doc_id", text_key().alias("text_key")).alias("row"), "text")
    kind = texts.schema["row"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType
    result = None
    for block in benchmark_blocks(benchmark, block_chars, max(least_chars, Q)):
        index = build_index(block, edit_rate)
        if index is None:
            continue
        found = by_batches(texts, _search_batches(spark.sparkContext.broadcast(index), edit_rate),
                           f"row {kind}, item bigint, start bigint, end bigint, segments bigint, edits bigint")
        ids = spark.createDataFrame([(n, i) for n, i in enumerate(index.items)],
                                    f"item bigint, item_id {item_type.simpleString()}")
        found = found.join(F.broadcast(ids), "item").select(
            "row.doc_id", "row.text_key", "item_id", "start", "end", "segments", "edits")
        result = found if result is None else result.unionByName(found)
    if result is None:
        return docs.select("doc_id", text_key().alias("text_key")).where(F.lit(False)).withColumns(
            {"item_id": F.lit(None).cast(item_type)} | {c: F.lit(0).cast("bigint") for c in
                                                        ("start", "end", "segments", "edits")})
    return result


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns unchanged."""
    return drop_rows(docs, find_benchmark_passages(docs, benchmark, **settings))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage in the documents."""
    return find_benchmark_passages(documents(spark, data_dir), read_table(spark, data_dir, "benchmark")).drop("text_key")
