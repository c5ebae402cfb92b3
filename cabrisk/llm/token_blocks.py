"""Token ids of a corpus in compressed blocks, written as Parquet and read back.

Each row of the files is a segment: some documents in a row, their lengths, and
their ids in blocks of BLOCK ids.  A block keeps its ids less their minimum,
packed in as many bits as most of them need; those that need more stand in an
exception list.  ``block_starts`` holds where each block starts in ``blocks``, so
a reader can take one block without the others.

Documents lie in ascending id order over all files (nulls first, repeated ids
next to each other).  A null text has no words.  An empty corpus gives no rows.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabrisk.llm.word_ids import WordEncoder, share_tokenizer

#: Ids in a block.
BLOCK = 512
#: Ids after which a segment ends, with the document that reaches them.
SEGMENT_IDS = 262_144
#: Share of a block's ids that its packed width holds.
PACKED_SHARE = 0.95
#: A block's minimum, packed width in bits and number of exceptions.
HEADER = struct.Struct("<IBH")

SEGMENT_SCHEMA = (
    "shard int, shard_start bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block_starts array<bigint>, blocks binary"
)


def pack_blocks(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """The blocks' bytes, one after the other, and where each starts."""
    n = len(ids)
    if not n:
        return b"", []
    padded = np.full(-(-n // BLOCK) * BLOCK, ids[-1], np.uint32)
    padded[:n] = ids
    rows = padded.reshape(-1, BLOCK)
    least = rows.min(axis=1)
    rest = rows - least[:, None]
    common = np.partition(rest, int(PACKED_SHARE * (BLOCK - 1)), axis=1)[:, int(PACKED_SHARE * (BLOCK - 1))]
    widths = np.ceil(np.log2(common.astype(np.float64) + 1)).astype(int)
    packed: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[at].astype("<u4").view(np.uint8).reshape(len(at), BLOCK, 4), axis=2, bitorder="little")
        for i, row in zip(at, np.packbits(bits[:, :, :width].reshape(len(at), -1), axis=1, bitorder="little")):
            packed[i] = row.tobytes()
    over = rest >= (np.uint64(1) << widths.astype(np.uint64))[:, None]
    starts, parts, size = [], [], 0
    for i, body in enumerate(packed):
        where = np.flatnonzero(over[i])
        part = (
            HEADER.pack(least[i], widths[i], len(where))
            + body
            + where.astype("<u2").tobytes()
            + rest[i, where].astype("<u4").tobytes()
        )
        starts.append(size)
        parts.append(part)
        size += len(part)
    return b"".join(parts), starts


def unpack_block(data: bytes, start: int) -> np.ndarray:
    """The BLOCK ids of the block that starts there; the last block is padded."""
    least, width, exceptions = HEADER.unpack_from(data, start)
    at = start + HEADER.size
    size = BLOCK * width // 8
    bits = np.zeros((BLOCK, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), bitorder="little").reshape(BLOCK, width)
    rest = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    where = np.frombuffer(data, "<u2", exceptions, at + size)
    rest[where] = np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions)
    return rest + np.uint32(least)


def write_token_blocks(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Encodes ``text`` of every document, appends ``end_id`` and writes the blocks below ``path``."""
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder.of(definition.value)
        shard, start = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def segment() -> pd.DataFrame:
            blocks, starts = pack_blocks(np.frombuffer(b"".join(texts), "<u4"))
            lengths = [len(t) // 4 for t in texts]
            return pd.DataFrame([(shard, start, keys, lengths, starts, blocks)], columns=columns)

        columns = ["shard", "shard_start", "doc_ids", "lengths", "block_starts", "blocks"]
        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for key, text in zip(ids, encoder.encode(batch["text"])):
                keys.append(key)
                texts.append(text + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    start += size
                    keys, texts, size = [], [], 0
        if keys:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids: doc_id, start (ids before it in the corpus), n_tokens, ids (little-endian, 32 bits)."""
    from pyspark.sql import Window

    stored = spark.read.parquet(path)
    shards = stored.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                lengths = np.asarray(row.lengths, np.int64)
                ids = np.concatenate([unpack_block(row.blocks, s) for s in row.block_starts])
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], "Int64"),
                        "start": starts + row.first,
                        "n_tokens": lengths,
                        "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)],
                    }
                )

    # One row of two numbers for each file that was written.
    placed = stored.join(F.broadcast(firsts), "shard").withColumn("first", F.col("before") + F.col("shard_start"))
    return placed.select("first", "doc_ids", "lengths", "block_starts", "blocks").mapInPandas(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
