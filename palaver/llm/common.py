"""Helpers the text jobs share: stored intermediate tables, word columns, running totals."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palaver.session import checkpoint_root

#: ASCII white space: everything else belongs to a word.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Spark's setting that removes a query's shuffle files at its end.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Rows that one range of a running total should hold; at least 2 ** LEAST_BITS ranges.
RANGE_ROWS = 100_000
LEAST_BITS = 8

#: Bits of the largest bit table (16 MB, whatever the number of keys), and bits per key in smaller ones.
TABLE_BITS = 27
KEY_BITS = 64

#: Bits sent of a hash where only its repetition matters, and parts (as bits) among which these are dealt.
SHORT_BITS = 40
PART_BITS = 12
#: Hashes that a task gathers before it sends them.
PACKET = 500_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def scratch_path(spark: SparkSession) -> str:
    """A new folder below the cluster's shared checkpoint folder.

    A local session without one gets a temporary folder of its own. On a cluster that folder
    would be another one on every machine, so the setting must be there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            return f"{checkpoint_root(spark)}/palaver-{uuid.uuid4().hex}"
        root = tempfile.mkdtemp(prefix="palaver-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/palaver-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, safe from lost executors.

    What was shuffled for it is dropped from the executors' disks as soon as it is written.
    """
    session, path = df.sparkSession, scratch_path(df.sparkSession)
    before = session.conf.get(DROP_SHUFFLES, None)
    session.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        session.conf.unset(DROP_SHUFFLES) if before is None else session.conf.set(DROP_SHUFFLES, before)
    return session.read.schema(df.schema).parquet(path)


def squeezed(text: Column) -> Column:
    """The text without its white space; no text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_running_total(rows: DataFrame, groups: list[str], key: str, value: str, into: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same group, in the order of ``key``.

    ``key`` is a hash (a long spread evenly over its range). Its range is cut into equal
    parts: the parts' sums give each part's start, and only rows of one part are sorted
    together, so the largest group is spread over many tasks. ``groups`` hold no nulls.
    ``rows`` is read twice; store it first when it is costly.
    """
    bits = max(LEAST_BITS, math.ceil(math.log2(max(1, rows.count() / RANGE_ROWS))))
    part = F.shiftright(F.col(key), 64 - bits)
    rows = rows.withColumn("_part", part)
    order = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*groups, "_part").agg(F.sum(value).alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(order), F.lit(0))).drop("_sum"))
    within = Window.partitionBy(*groups, "_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, [*groups, "_part"])
            .withColumn(into, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_part", "_start"))


def only_rows(rows: DataFrame, kept: DataFrame, mark: str) -> DataFrame:
    """Of ``rows`` (doc, a document's columns as one struct; doc_id; a hash of its text in
    column ``mark``) one row for each doc_id and mark in ``kept``, with the document's columns."""
    same = ["_none", "_number", mark]
    keyed = lambda df: df.withColumns({"_none": F.col("doc_id").isNull(), "_number": F.coalesce("doc_id", F.lit(0))})
    return keyed(rows).join(keyed(kept).select(*same), same, "leftsemi").dropDuplicates(same).select("doc.*")


def pack(values: np.ndarray) -> bytes:
    """An array's bytes, first all lowest ones and so on, as far as the largest number needs, compressed.

    The length of the array and the number of bytes come first.
    """
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T[:width].tobytes()
    return len(values).to_bytes(7, "little") + bytes([width]) + pa.compress(planes, "zstd", asbytes=True)


def unpack(content: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(content[:7], "little"), content[7]
    packed = np.frombuffer(pa.decompress(content[8:], size * width, "zstd"), np.uint8).reshape(width, size)
    values = np.zeros((size, np.dtype(kind).itemsize), np.uint8)
    values[:, :len(packed)] = packed.T
    return values.view(kind).ravel()


def _twice(keys: np.ndarray) -> np.ndarray:
    """Sorted keys with at most two copies of each."""
    return keys[np.r_[True, True, keys[2:] != keys[:-2]][:len(keys)]]


def repeated_keys(rows: DataFrame, hashes: Callable[[Iterator[pd.DataFrame]], Iterator[np.ndarray]]) -> DataFrame:
    """The 64-bit hashes (column key) that ``hashes`` finds more than once in all of ``rows``.

    Only their first bits are compared and returned, so a few others are among them by
    chance. They travel sorted, as packed differences: about three bytes each.
    """
    rest = np.uint64(SHORT_BITS - PART_BITS)

    def send(held: list[np.ndarray]) -> pd.DataFrame:
        keys = _twice(np.sort(np.concatenate(held) >> np.uint64(64 - SHORT_BITS)))
        parts, starts = np.unique(keys >> rest, return_index=True)
        return pd.DataFrame({"part": parts.astype(np.int64), "keys": [
            pack(np.diff(some, prepend=part << rest)) for part, some in zip(parts, np.split(keys, starts[1:]))]})

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for found in hashes(batches):
            held.append(found)
            size += len(found)
            if size >= PACKET:
                yield send(held)
                held, size = [], 0
        if size:
            yield send(held)

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for packets in whole_groups(batches, "part"):
            keys = np.sort(np.concatenate([np.cumsum(unpack(content, np.uint64), dtype=np.uint64) + (np.uint64(part) << rest)
                                           for part, content in zip(packets["part"], packets["keys"])]))
            again = np.unique(keys[1:][keys[1:] == keys[:-1]])
            yield pd.DataFrame({"key": (again << np.uint64(64 - SHORT_BITS)).view(np.int64)})

    return (rows.mapInPandas(deal, "part long, keys binary").repartition("part").sortWithinPartitions("part")
            .mapInPandas(repeated, "key long"))


def key_bits(keys: DataFrame, most: int = TABLE_BITS) -> np.ndarray:
    """A bit table of 64-bit hashes (column key), small enough to send to every task.

    It stops growing at ``most`` bits (a power of two): with very many keys it lets more
    strangers pass, so it may only spare work that a later exact step would undo anyway.
    """
    keys = stored(keys)  # counted first
    bits = min(most, max(6, (keys.count() * KEY_BITS).bit_length()))
    words = (keys.select(F.shiftrightunsigned("key", 64 - bits).alias("_at"))
             .select(F.shiftright("_at", 6).alias("word"), F.expr("shiftleft(1L, cast(_at & 63 as int))").alias("bit")))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def table_shift(table: np.ndarray) -> int:
    """How far to shift a hash to get its bit in the table."""
    return 64 - 6 - (len(table).bit_length() - 1)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of some 64-bit hashes may be in a bit table; none that is in it is missed."""
    at = keys >> np.uint64(table_shift(table))
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def whole_groups(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """Batches of rows that come sorted by a column, cut so that none splits a group."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[column].to_numpy()
        start = int(np.argmax(values == values[-1]))
        if start or (held and held[-1][column].iat[-1] != values[-1]):
            yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            held = []
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)
