"""Aligns the tokens that two tokenizers make of the same texts.

Both cut the same bytes: the text with a blank before it.  Every token's start is looked
up in the other tokenizer's tokens of its document; both directions together give all
pairs of tokens that share bytes.  Pairs that also end together are links.  Their ends
cut a text into groups, the smallest stretches that both tokenizers see as whole tokens.

A text that is null or empty has no tokens, nor has one that a tokenizer changes, so
that its tokens' bytes are no longer the text's.  Repeated rows each give a row, whatever
their ids.  Columns other than doc_id and text are ignored.  An empty table gives no rows.
A very long text is aligned whole in one task, and its words are encoded once.

How often two ids are linked in all texts is counted by runs of documents.  A run lists
each of its pairs of ids once and keeps its links as positions in that list, so the
counts that come back to it are as few as its pairs.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabrisk.llm.word_ids import load_tokenizer, share_tokenizer, slices, tokenizer_file
from cabrisk.llm.word_table import _squeeze, _unsqueeze
from cabrisk.session import run_dir

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of text in a run, and those aligned at a time.
RUN_CHARS, SLICE_CHARS = 4_000_000, 500_000
#: Stretches that a tokenizer remembers at most.
REMEMBERED = 500_000
#: Characters of a stretch that is encoded together with others.
JOINED_CHARS = 200
#: How byte-level tokenizers of this kind part a text before they merge bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Blanks at which neither tokenizer's tokens depend on what is on the other side.
CUT = re.compile(r"(?<=[^ ]) (?=[^\s\u180e])")

Encoder = Callable[[list[str]], list[list[int]]]

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, run bigint, links binary, pairs array<bigint>, times array<bigint>"


def byte_pieces(definition: str) -> tuple[list[bytes], Encoder, Encoder]:
    """Each id's bytes in a byte-level tokenizer, and two encoders of texts, which put a blank before each.

    Such a tokenizer spells bytes as characters: visible Latin-1 ones as themselves, the rest from code point 256 on.
    The second encoder is several times faster, but can't take very long runs of white space.
    """
    from tiktoken import Encoding

    tokenizer = load_tokenizer(definition)
    tokenizer.encode_special_tokens = True
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spelled = {b: b for b in visible} | {256 + i: b for i, b in enumerate(b for b in range(256) if b not in visible)}
    pieces = [b""] * tokenizer.get_vocab_size()
    for piece, i in tokenizer.get_vocab().items():
        pieces[i] = bytes(spelled[ord(c)] for c in piece)
    special = tokenizer.get_added_tokens_decoder()
    ranks = {piece: i for i, piece in enumerate(pieces) if i not in special}
    fast = Encoding("ranks", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
    encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
    return pieces, encode, lambda texts: [fast.encode_ordinary(" " + t) for t in texts]


def text_pieces(model: bytes) -> tuple[list[bytes], Encoder]:
    """Each id's bytes in a sentence piece model, and its encoder of texts, which puts a blank before each itself."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        pieces.append(bytes([int(piece[3:-1], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode())
    return pieces, lambda texts: processor.encode(texts, num_threads=1)


class Side:
    """One of the tokenizers, which encodes each stretch between cuts once."""

    def __init__(self, pieces: list[bytes], encode: Encoder, encode_plain: Encoder | None = None):
        self.pieces, self.encode, self.encode_plain = pieces, encode, encode_plain or encode
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.known: dict[str, bytes] = {}
        #: Stretches that the tokenizer changes.
        self.changed: set[str] = set()

    def learn(self, stretches: set[str]) -> None:
        new = [s for s in stretches if s not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {s: self.known[s] for s in stretches if s in self.known}
            self.changed &= stretches
        joined = [s for s in new if 0 < len(s) <= JOINED_CHARS and not s[0].isspace() and s[-1] != " "]
        for at in range(0, len(joined), 500):
            self.together(joined[at : at + 500])
        self.alone([s for s in new if s not in self.known])

    def together(self, stretches: list[str]) -> None:
        """Encodes stretches as one text, unless the tokenizer changes it."""
        (found,) = self.encode_plain([" ".join(stretches)])
        ids = np.array(found, "<u4")
        sizes = np.fromiter((len(s.encode()) + 1 for s in stretches), np.int64, len(stretches))
        ends, wanted = np.cumsum(self.lengths[ids]), np.cumsum(sizes)
        places = np.searchsorted(ends, wanted) + 1
        if ends[-1] != wanted[-1] or (ends[places - 1] != wanted).any() or self.text(found) != " " + " ".join(stretches):
            return
        raw = ids.tobytes()
        self.known.update(zip(stretches, (raw[4 * a : 4 * b] for a, b in zip([0, *places.tolist()], places.tolist()))))

    def alone(self, stretches: list[str]) -> None:
        for stretch, ids in zip(stretches, self.encode(stretches)):
            self.known[stretch] = np.array(ids, "<u4").tobytes()
            if self.text(ids) != " " + stretch:
                self.changed.add(stretch)

    def text(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode(errors="replace")


def ids_of(sides: Sequence[Side], texts: list[str | None]) -> list[list[bytes]]:
    """Every text's ids by each side; none if a side changes the text."""
    cut = [CUT.split(t) if t else [] for t in texts]
    all_stretches = set(itertools.chain.from_iterable(cut))
    for side in sides:
        side.learn(all_stretches)
    changed = (sides[0].changed | sides[1].changed) & all_stretches
    cut = [[] if changed and not changed.isdisjoint(own) else own for own in cut]
    return [[b"".join(map(side.known.__getitem__, own)) for own in cut] for side in sides]


class Tokens:
    """One side's tokens of some texts in a row: id, document, start and end in bytes."""

    def __init__(self, side: Side, texts: list[bytes]):
        self.counts = np.fromiter(map(len, texts), np.int64, len(texts)) // 4
        self.ids = np.frombuffer(b"".join(texts), "<u4").astype(np.int64)
        self.docs = np.repeat(np.arange(len(texts)), self.counts)
        self.ends = np.cumsum(side.lengths[self.ids])
        self.starts = self.ends - side.lengths[self.ids]

    def frame(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"start": self.starts, "doc": self.docs, name: np.arange(len(self.ids))})


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that share bytes, each pair once."""
    into_b = pd.merge_asof(a.frame("a"), b.frame("b"), on="start", by="doc")
    into_a = pd.merge_asof(b.frame("b"), a.frame("a"), on="start", by="doc")
    # Tokens that start together find each other both ways.
    into_a = into_a[a.starts[into_a["a"].to_numpy(np.int64)] < into_a["start"].to_numpy()]
    both = pd.concat([into_b[["a", "b"]], into_a[["a", "b"]]])
    return both["a"].to_numpy(np.int64), both["b"].to_numpy(np.int64)


def links(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs that end together, in text order."""
    in_a, in_b = overlaps(a, b)
    together = a.ends[in_a] == b.ends[in_b]
    partner = np.full(len(a.ids), -1)
    partner[in_a[together]] = in_b[together]
    linked = np.flatnonzero(partner >= 0)
    return linked, partner[linked]


def group_texts(a: Tokens, b: Tokens, in_a: np.ndarray, in_b: np.ndarray, spelled: np.ndarray) -> list[str]:
    """Each document's groups as `a1,a2|b1;a3|b2`: ids of both sides in order."""
    last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    last_a[in_a], last_b[in_b] = 1, 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    order = np.zeros(len(a.ids) + len(b.ids), np.int64)
    order[np.arange(len(a.ids)) + np.append(0, in_b + 1)[group_a]] = 3 * a.ids + last_a
    order[np.arange(len(b.ids)) + (in_a + 1)[group_b]] = 3 * b.ids + 2 * last_b
    ends = np.cumsum(a.counts + b.counts).tolist()
    return ["".join(spelled[order[i:j]])[:-1] for i, j in zip([0, *ends], ends)]


def align(docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """Every text's groups, with the numbers of tokens and groups; ``with_link_counts`` reads the other columns."""
    spark = docs.sparkSession
    definition = share_tokenizer(spark, tokenizer_file(byte_tokenizer, BYTE_TOKENIZER))
    with open(tokenizer_file(piece_tokenizer, PIECE_TOKENIZER), "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides = Side(*byte_pieces(definition.value)), Side(*text_pieces(model.value))
        numbers = range(max(len(side.pieces) for side in sides))
        spelled = np.array([f"{i}{mark}" for i in numbers for mark in ",|;"], object)
        runs = itertools.count(TaskContext.get().partitionId() << 36)
        for batch in batches:
            keys = iter([None if pd.isna(i) else int(i) for i in batch["doc_id"]])
            for texts in slices(batch["text"], RUN_CHARS):
                parts, found = [], []
                for part in slices(texts, SLICE_CHARS):
                    a, b = (Tokens(side, ids) for side, ids in zip(sides, ids_of(sides, part)))
                    in_a, in_b = links(a, b)
                    counts = np.bincount(a.docs[in_a], minlength=len(part))
                    groups = group_texts(a, b, in_a, in_b, spelled)
                    parts.append(pd.DataFrame({"n_a": a.counts, "n_b": b.counts, "n_groups": counts, "groups": groups}))
                    found.append(a.ids[in_a] << 32 | b.ids[in_b])
                yield from numbered_links(next(runs), list(itertools.islice(keys, len(texts))), parts, np.concatenate(found))

    return docs.select("doc_id", "text").mapInPandas(run, ALIGNED)


def numbered_links(run: int, keys: list[int | None], parts: list[pd.DataFrame], found: np.ndarray) -> Iterator[pd.DataFrame]:
    """A run's rows; the first has its pairs of ids, the most frequent ones before the others."""
    pairs, place, times = np.unique(found, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    numbers, at, row = rank[place], 0, 0
    for part in parts:
        ends = at + np.cumsum(part["n_groups"].to_numpy())
        part["links"] = [_squeeze(numbers[i:j]) for i, j in zip([at, *ends], ends)]
        part["doc_id"] = pd.array(keys[row : row + len(part)], "Int64")
        part["run"] = run
        part["pairs"] = [None if row + i else pairs[order] for i in range(len(part))]
        part["times"] = [None if row + i else times[order] for i in range(len(part))]
        at, row = int(ends[-1]), row + len(part)
        yield part[[field.split()[0] for field in ALIGNED.split(", ")]]


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds what all texts together say about each text's links; takes ``align``'s rows with run, links, pairs and times.

    A pair of ids counts as often as it is linked anywhere.  count_sum adds up the counts
    of a text's links, n_best says how many of them have the highest count of their b id.
    """
    spark = aligned.sparkSession
    folder = run_dir(spark, "alignment")
    aligned.write.parquet(folder)
    stored = spark.read.parquet(folder)

    listed = F.posexplode(F.arrays_zip("pairs", "times")).alias("number", "own")
    listed = stored.filter(F.col("pairs").isNotNull()).select("run", listed).select("run", "number", "own.pairs", "own.times")
    counts = listed.groupBy("pairs").agg(F.sum("times").alias("count"))
    b_id = F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b")
    highest = counts.groupBy(b_id).agg(F.max("count").alias("highest"))
    rated = counts.select("pairs", "count", b_id).join(highest, "b").select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = listed.join(rated, "pairs").select(F.col("run").alias("listed_by"), "number", "count", "best")

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        counts, best = np.zeros(len(answers), np.int64), np.zeros(len(answers), np.int64)
        number = answers["number"].to_numpy()
        counts[number], best[number] = answers["count"].to_numpy(), answers["best"].to_numpy()
        sums = np.zeros((len(texts), 2), np.int64)
        for i, own in enumerate(texts["links"]):
            own = _unsqueeze(own.as_py())
            sums[i] = best[own].sum(), counts[own].sum()
        rest = texts.drop_columns(["run", "links"])
        return rest.append_column("n_best", pa.array(sums[:, 0])).append_column("count_sum", pa.array(sums[:, 1]))

    texts = stored.drop("pairs", "times")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name not in ("run", "links")]
    together = texts.groupBy("run").cogroup(answers.groupBy("listed_by"))
    return together.applyInArrow(add_up, ", ".join([*fields, "n_best bigint", "count_sum bigint"]))
