"""Packs documents into training sequences of a fixed number of tokens.

Every task packs its own pieces, largest first, each into the fullest sequence
that still has room.  The sequences with most room left then go up a tree as
items themselves: each node packs those of a few tasks in the same way, until one
node has seen them all.  Nearly full sequences stay as they are, so what goes up
is a fixed number from each node, however large the corpus is.

A null text has no words but still its end id.  Repeated rows are packed each for
itself.  An empty corpus gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabrisk.llm.word_ids import WordEncoder, share_tokenizer
from cabrisk.session import run_dir

#: Sequences that a node passes on: those with most room.
PASSED_ON = 16
#: Nodes whose sequences meet in the next one.
FAN_IN = 8
#: Bytes of token ids that leave a task at a time.
FRAME_BYTES = 4_000_000


class BestFit:
    """Open sequences by the room they have left."""

    def __init__(self, capacity: int, first_id: int = 0):
        self.capacity = capacity
        self.next_id = first_id
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set while a sequence has room r

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes the item, and the item's offset there."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
        else:
            room, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := room - length:
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
        return sequence, self.capacity - room

    def place_all(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        placed = np.zeros((len(lengths), 2), np.int64)
        for i in np.argsort(-lengths, kind="stable"):
            placed[i] = self.place(int(lengths[i]))
        return placed[:, 0], placed[:, 1]


def token_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Every document's ids with ``end_id`` after them, cut only where they exceed ``capacity``.

    Returns doc_id, piece (from 0), start (the document's ids before it), length
    and ids (little-endian, 32 bits).
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder.of(definition.value)
        for batch in batches:
            rows, size = [], 0
            for key, ids in zip(batch["doc_id"], encoder.encode(batch["text"])):
                ids += end
                key = None if pd.isna(key) else int(key)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((key, piece, at // 4, len(part) // 4, part))
                size += len(ids)
                if size >= FRAME_BYTES:
                    yield frame(rows)
                    rows, size = [], 0
            yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to pieces of ``length`` 1 to ``capacity``.

    The pieces are written once to the session's shared folder, and so are the
    few sequences that each round of the tree packs anew.
    """
    spark = pieces.sparkSession
    folder = run_dir(spark, "packing")

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        open_ones = BestFit(capacity, task << 36)
        for batch in batches:
            sequences, offsets = open_ones.place_all(batch["length"].to_numpy())
            yield batch.assign(packed_by=task, packed_in=sequences, packed_at=offsets)

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    pieces.mapInPandas(local, f"{names}, packed_by bigint, packed_in bigint, packed_at bigint").write.parquet(
        f"{folder}/pieces"
    )
    packed = spark.read.parquet(f"{folder}/pieces")

    roomy = Window.partitionBy("node").orderBy("length", "part")
    passed = (
        packed.groupBy(F.col("packed_by").alias("node"), F.col("packed_in").alias("part"))
        .agg(F.sum("length").alias("length"))
        .withColumn("r", F.row_number().over(roomy))
        .filter(F.col("r") <= PASSED_ON)
        .select("node", "part", F.col("part").alias("root"), F.lit(0).cast("bigint").alias("shift"), "length")
    )
    moved = merge_up(passed, capacity, folder)
    return (
        packed.join(moved.select(F.col("part").alias("packed_in"), "root", "shift"), "packed_in", "left")
        .withColumn("sequence_id", F.coalesce("root", "packed_in"))
        .withColumn("offset", F.col("packed_at") + F.coalesce("shift", F.lit(0)))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def merge_up(passed: DataFrame, capacity: int, folder: str) -> DataFrame:
    """Packs passed-on sequences (node, part, root, shift, length of the root) up the tree.

    A part is a task's sequence.  When the sequence that holds it moves into
    another, root and shift say where the part lies then.  Each node passes on its
    PASSED_ON sequences with most room; the parts of the others are settled.
    """
    spark = passed.sparkSession

    def node(rows: pd.DataFrame) -> pd.DataFrame:
        roots = rows[["root", "length"]].drop_duplicates("root").sort_values("root", ignore_index=True)
        roots["sequence"], roots["at"] = BestFit(capacity).place_all(roots["length"].to_numpy())
        in_sequence = roots.sort_values("at").groupby("sequence")
        roots["host"] = in_sequence["root"].transform("first")
        roots["total"] = in_sequence["length"].transform("sum")
        roomiest = roots.drop_duplicates("host").sort_values(["total", "host"])["host"].head(PASSED_ON)
        roots["passed"] = roots["host"].isin(roomiest)
        found = rows[["node", "part", "root", "shift"]].merge(roots, on="root")
        found["shift"] += found["at"]
        found = found.drop(columns=["root", "length"]).rename(columns={"host": "root", "total": "length"})
        return found[["node", "part", "root", "shift", "length", "passed"]]

    level, settled = 0, []
    rows = passed.withColumn("passed", F.lit(True))
    while True:
        rows.write.parquet(f"{folder}/level={level}")
        rows = spark.read.parquet(f"{folder}/level={level}")
        if level and not rows.agg(F.max("node")).first()[0]:
            return reduce(DataFrame.unionByName, settled, rows)
        settled.append(rows.filter(~F.col("passed")))
        level += 1
        rows = (
            rows.filter("passed")
            .withColumn("node", F.floor(F.col("node") / FAN_IN))
            .groupBy("node")
            .applyInPandas(node, "node bigint, part bigint, root bigint, shift bigint, length bigint, passed boolean")
        )
