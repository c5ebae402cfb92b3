"""Encodes and decodes a corpus through one table of its distinct words.

Texts are split into words.  A run of documents keeps its distinct words once and
its texts as positions among them.  The words of all runs are dealt out by their
hash, so every distinct word meets one task, which encodes it once; its ids go
back to the runs that hold it, and each text is put together by position.

The tokenizer must never merge across white space.  A null text has no words.
Repeated rows each give a row.  An empty corpus gives no rows.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabrisk.llm.word_ids import WordEncoder, load_tokenizer, share_tokenizer, slices

#: Parts that the distinct words are dealt into, by hash; also the most tasks that encode words at once.
WORD_PARTS = 256


#: Characters of text in a run; in longer runs a word is listed less often, but a task needs more memory.
RUN_CHARS = 12_000_000


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, lowest bytes of all first: most have zeros above."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes())


def _unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().split()
        return np.fromiter(map(self.__getitem__, words), np.uint32, len(words))


def dealt_words(seen: Numbers, counts: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """The words of each part, and the position of every number: its place in the part and the part.

    Frequent words come first, so most positions are small numbers.
    """
    words = list(seen)
    parts: list[list[bytes]] = [[] for _ in range(WORD_PARTS)]
    places = np.zeros(len(words), np.uint32)
    for number in np.argsort(-counts, kind="stable").tolist():
        word = words[number]
        p = zlib.crc32(word) % WORD_PARTS
        places[number] = len(parts[p]) * WORD_PARTS + p
        parts[p].append(word)
    return places, parts


def split_words(docs: DataFrame) -> DataFrame:
    """Runs of documents: a row with their texts as word positions (part -1), and their distinct words by part.

    Columns: run, part, doc_ids and lengths in words (part -1 only), data.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        runs = itertools.count(task << 36)
        for batch in batches:
            keys = iter([None if pd.isna(i) else int(i) for i in batch["doc_id"]])
            for texts in slices(batch["text"], RUN_CHARS):
                run = next(runs)
                seen = Numbers()
                numbers = [seen.of(text) for text in texts]
                lengths = list(map(len, numbers))
                order = np.concatenate(numbers)
                places, parts = dealt_words(seen, np.bincount(order, minlength=len(seen)))
                rows = [(run, -1, list(itertools.islice(keys, len(texts))), lengths, _squeeze(places[order]))]
                rows += [(run, p, [], [], zstandard.compress(b" ".join(part))) for p, part in enumerate(parts) if part]
                yield pd.DataFrame(rows, columns=["run", "part", "doc_ids", "lengths", "data"])

    return docs.select("doc_id", "text").mapInPandas(
        split, "run bigint, part int, doc_ids array<bigint>, lengths array<int>, data binary"
    )


def ids_of(encoder: WordEncoder, data: bytes) -> bytes:
    """For words parted by blanks, their number, the number of ids of each, and the ids."""
    words = zstandard.decompress(data).split(b" ")
    encoder.learn([words])
    ids = [encoder.known[w] for w in words]
    lengths = np.fromiter(map(len, ids), np.uint32, len(ids)) // 4
    return _squeeze(np.concatenate([[len(ids)], lengths, np.frombuffer(b"".join(ids), "<u4")]))


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian, 32 bits) of every whole text."""
    definition = share_tokenizer(docs.sparkSession, tokenizer)

    def words_to_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, current = WordEncoder.of(definition.value), None
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows, data = batch.iloc[at : at + 100], []
                for part, words in zip(rows["part"], rows["data"]):
                    if part != current:  # the parts come one after the other and share no words
                        encoder.known.clear()
                        current = part
                    data.append(words if part < 0 else ids_of(encoder, words))
                yield rows.assign(data=data)
        encoder.known.clear()

    def by_position(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        texts, *parts = rows.itertuples(index=False)
        found = [_unsqueeze(part.data) for part in parts]
        lengths = np.concatenate([np.zeros(0, np.uint32), *(x[1 : 1 + x[0]] for x in found)]).astype(np.int64)
        ids = np.concatenate([np.zeros(0, np.uint32), *(x[1 + x[0] :] for x in found)])
        counts = np.zeros(WORD_PARTS, np.int64)
        counts[[part.part for part in parts]] = [x[0] for x in found]
        places = _unsqueeze(texts.data)
        firsts, before = np.cumsum(lengths) - lengths, np.cumsum(counts) - counts

        def together(places: np.ndarray) -> bytes:
            order = before[places % WORD_PARTS] + places // WORD_PARTS
            taken = lengths[order]
            shifts = firsts[order] - (np.cumsum(taken) - taken)
            return ids[np.repeat(shifts, taken) + np.arange(taken.sum())].astype("<u4").tobytes()

        ends = np.cumsum(np.asarray(texts.lengths, np.int64))
        whole = [together(places[a:b]) for a, b in zip([0, *ends], ends)]
        return pd.DataFrame(
            {
                "doc_id": pd.array([None if pd.isna(i) else int(i) for i in texts.doc_ids], "Int64"),
                "n_tokens": [len(x) // 4 for x in whole],
                "ids": whole,
            }
        )

    runs = split_words(docs)
    dealt = runs.repartition(F.when(F.col("part") < 0, F.col("run")).otherwise(F.col("part"))).sortWithinPartitions("part")
    return (
        dealt.mapInPandas(words_to_ids, runs.schema)
        .groupBy("run")
        .applyInPandas(by_position, "doc_id bigint, n_tokens bigint, ids binary")
    )


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Adds ``decoded``: the pieces of ``ids``, looked up by id, with a blank between them.

    The table of pieces is as large as the vocabulary and goes to every task whole.
    """
    definition = share_tokenizer(encoded.sparkSession, tokenizer)

    def join_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = load_tokenizer(definition.value).get_vocab(with_added_tokens=True)
        pieces = np.full(max(vocabulary.values()) + 1, "", object)
        for piece, i in vocabulary.items():
            pieces[i] = piece
        for batch in batches:
            for at in range(0, len(batch), 250):  # the decoded text is longer than the ids
                part = batch.iloc[at : at + 250]
                yield part.assign(decoded=[" ".join(pieces[np.frombuffer(x, "<u4")]) for x in part["ids"]])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInPandas(join_pieces, f"{fields}, decoded string")
