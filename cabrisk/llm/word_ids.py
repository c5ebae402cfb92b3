"""Token ids of whole texts, encoding every distinct word once per worker.

The tokenizers this serves drop white space and never merge across it, so the
ids of a text are the ids of its words in order.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Collection, Iterator, Sequence
from itertools import filterfalse, islice

import numpy as np
from pyspark.sql import SparkSession

#: Words a worker remembers at most; about 110 MB of them.
REMEMBERED_WORDS = 500_000
#: Characters of text that are split into words at a time.
SLICE_CHARS = 4_000_000
#: Marks that the tokenizer always parts from letters before them.
MARKS = ".,;:!?"
#: Stands for the end of a word; no word that is merged holds it.
END = "\x01"

_ENCODERS: dict[int, "WordEncoder"] = {}


def tokenizer_file(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or the named file in the folder that TOKENIZER_DIR gives."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str | None = None):
    """The tokenizer's definition as a broadcast; its size is that of a vocabulary file."""
    with open(tokenizer_file(path), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def load_tokenizer(definition: str):
    """A tokenizer that neither cuts nor pads, on one thread: Spark runs the tasks side by side."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def in_small_letters(word: str) -> str | None:
    """The word as the tokenizer merges it, if it is one run of letters there."""
    if word.isascii():
        return word.lower() if word.isalpha() else None
    small = word.lower()
    # A final capital sigma has another small form in Python.
    plain = small.isalpha() and word.isalpha() and "Σ" not in word and unicodedata.is_normalized("NFC", word)
    return small if plain else None


def letter_merger(vocabulary: dict[str, int]):
    """Merges words of small letters several times faster than the tokenizer, with the same ids.

    Ids are in the order of the merges.  A word's last byte counts as one with the word's
    end, which stands as END here; that pair comes before all merges, as its ids do.
    """
    from tiktoken import Encoding

    # The vocabulary spells bytes as characters: visible Latin-1 ones as themselves, the rest from code point 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spelled = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    ranks = {}
    for piece, i in vocabulary.items():
        whole = piece.removesuffix("</w>")
        ranks[bytes(map(spelled.__getitem__, whole)) + (END.encode() if whole != piece else b"")] = i
    return Encoding("words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        special = self.tokenizer.get_added_tokens_decoder()
        self.merger = letter_merger({piece: i for piece, i in vocabulary.items() if i not in special})

    @classmethod
    def of(cls, definition: str) -> "WordEncoder":
        """The worker's own encoder, kept between tasks."""
        key = hash(definition)
        if key not in _ENCODERS:
            _ENCODERS[key] = cls(definition)
        return _ENCODERS[key]

    def learn(self, texts: Sequence[list[bytes]]) -> None:
        """Encodes the words of the texts that are not known; plain letters apart from the marks that follow them.

        Only letters that stay letters when composed and in lower case are parted so: a
        dotted capital I ends in a combining dot there, which the tokenizer joins to the mark.
        """
        new: set[bytes] = set()
        for words in texts:
            new.update(filterfalse(self.known.__contains__, words))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            # The words learnt first go; those in use are learnt again.
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
            for words in texts:
                new.update(filterfalse(self.known.__contains__, words))
        if not new:
            return
        parted, whole = [], []
        for w, text in zip(new, b" ".join(new).decode().split(" ")):
            letters = text.rstrip(MARKS)
            small = in_small_letters(letters)
            if small:
                parted.append((w, small.encode(), text[len(letters) :]))
            else:
                whole.append(w)
        merged = self.merge(list({small for _, small, _ in parted}))
        tails = self.alone({tail.encode() for _, _, tail in parted if tail})
        tails[b""] = b""
        self.known.update((w, merged[small] + tails[tail.encode()]) for w, small, tail in parted)
        self.known.update(self.alone(whole))

    def merge(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words of small letters, a thousand at a time."""
        found: dict[bytes, bytes] = {}
        for i in range(0, len(words), 1000):
            part = words[i : i + 1000]
            ids = np.array(self.merger.encode_ordinary((END + " ").join(b" ".join(part).decode().split(" ")) + END), "<u4")
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            raw = ids.tobytes()
            found.update(zip(part, (raw[a:b] for a, b in zip([0, *ends], ends))))
        return found

    def alone(self, words: Collection[bytes]) -> dict[bytes, bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(words, found)}

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        for part in slices(texts):
            split = [(t or "").encode().split() for t in part]
            self.learn(split)
            ids = self.known.__getitem__
            for words in split:
                yield b"".join(map(ids, words))


def slices(texts: Sequence[str | None], most: int = SLICE_CHARS) -> Iterator[list[str | None]]:
    """Runs of texts that hold up to ``most`` characters together, a longer text alone."""
    part: list[str | None] = []
    size = 0
    for t in texts:
        if part and size + len(t or "") > most:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t or "")
    if part:
        yield part
