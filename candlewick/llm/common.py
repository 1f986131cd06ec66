"""Helpers shared by the operations of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.llm.textbytes import slices
from candlewick.session import scratch_path, ship_package
from candlewick.sources.tables import read_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Later steps then start from files every executor can reach, whatever is lost meanwhile.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
               schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package available to the executors' Python workers, which give
    the memory of finished batches back to the system instead of keeping it for later tasks."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in function(_releasing(batches)):
            yield result
        pa.default_memory_pool().release_unused()
    return df.mapInArrow(run, schema)


def with_text_columns(docs: DataFrame, compute: Callable[[np.ndarray, np.ndarray], list[pa.Array]],
                      new: str) -> DataFrame:
    """All columns of ``docs`` plus the columns ``new`` (a schema), which ``compute`` makes from the
    bytes and offsets of a slice of texts; null texts count as empty. Columns named in ``new`` are
    replaced."""
    added = StructType.fromDDL(new)
    docs = docs.drop(*added.names)
    names = [*docs.columns, *added.names]
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(text)):
                own = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([*own.columns, *compute(data, offsets)], names)
    return by_batches(docs, run, StructType([*docs.schema.fields, *added.fields]))


def _releasing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def whole_text(column: str | Column = "text") -> Column:
    """The text, with null counted as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def text_key(column: str | Column = "text") -> Column:
    """A hash telling apart rows that share an id but not their text."""
    return F.xxhash64(whole_text(column))


#: Row keys are thrown into this many buckets, so a list of buckets has a bounded size.
BUCKETS = 1 << 20


def _bucket(doc_id: Column, key: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id, key), F.lit(BUCKETS))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names with underscores added until no column of ``df`` has them in any case."""
    taken, result = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        result.append(name)
    return result


def _with_keys(docs: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame, Column, str]:
    """``docs`` with its bucket, the distinct keys of ``rows``, the condition that joins them, and
    the name of the bucket's column."""
    doc_id, key, bucket = free_names(docs, "_id", "_key", "_bucket")
    keys = stored(rows.select(F.col("doc_id").alias(doc_id), F.col("text_key").alias(key)).distinct(), "row-keys")
    keys = keys.withColumn(bucket, _bucket(F.col(doc_id), F.col(key)))
    docs = docs.withColumn(bucket, _bucket(docs["doc_id"], text_key(docs["text"])))
    return docs, keys, docs["doc_id"].eqNullSafe(keys[doc_id]) & (text_key(docs["text"]) == keys[key]), bucket


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows listed in ``dropped`` by (doc_id, text_key).

    Rows whose bucket holds no listed key stay where they are; only the others are shuffled.
    """
    marked, keys, same, bucket = _with_keys(docs, dropped)
    buckets = F.broadcast(keys.select(bucket).distinct())
    clear = marked.join(buckets, bucket, "left_anti")
    rest = marked.join(buckets, bucket, "left_semi").join(keys.drop(bucket), same, "left_anti")
    return clear.unionByName(rest).select(*docs.columns)


def pick_rows(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """The rows of ``docs`` listed in ``picked`` by (doc_id, text_key), with its other columns."""
    marked, keys, _, bucket = _with_keys(docs, picked)
    maybe = marked.join(F.broadcast(keys.select(bucket).distinct()), bucket, "left_semi").select(*docs.columns)
    doc_id, key = free_names(docs, "_id", "_key")
    picked = picked.withColumnsRenamed({"doc_id": doc_id, "text_key": key})
    same = maybe["doc_id"].eqNullSafe(picked[doc_id]) & (text_key(maybe["text"]) == picked[key])
    return maybe.join(picked, same).drop(picked[doc_id], picked[key])


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
