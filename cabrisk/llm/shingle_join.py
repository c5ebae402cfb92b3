"""Links texts whose sets of word shingles are similar enough, exactly.

Two sets that are similar differ in few shingles.  If all shingles are dealt into
enough parts by hash, one part differs in one shingle at most, and of that part's
three subparts two are the same.  So similar sets of about the same size share one
of the signatures made from every part and every two of its subparts.

Sets that share signatures meet in groups under their smallest member.  There,
sketches rule out pairs that surely differ too much.  What is left falls into
small clusters, in which the sets themselves are compared.  Large groups and
clusters are compared in pairs of blocks, so no task needs more than two blocks;
each passes on only as many links as hold its members together.

Sets are known by a 64-bit digest, so copies count once.  A null text or one
without words has an empty set and no links.  Rows that repeat an id each give a
row.  An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabrisk.llm.components import components
from cabrisk.session import run_dir

#: Sets compared at once in a block, and sketches, which are far smaller.
BLOCK_SETS, BLOCK_SKETCHES = 512, 4096
#: Ratio of the largest to the smallest set size in a band.
BAND = 1.4
#: Parts beyond those needed, for each element in which sets may differ.
SPARE_PARTS = 0.08
#: Bits of a sketch: a power of two, at least as many as the set has elements up to the most.
LEAST_SKETCH, MOST_SKETCH = 512, 1 << 15
#: Bits of a signature that are kept; sets that share one by chance are told apart by their sketches.
SIGNATURE_BITS = 40

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers whose every bit depends on all bits of the given ones."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * _ODD[3]
    numbers = (numbers ^ (numbers >> np.uint64(29))) * _ODD[4]
    return numbers ^ (numbers >> np.uint64(32))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Digests of a text's distinct shingles, A-Z in lower case; of all its words if there are fewer."""
    found = (text or "").encode().lower().split()
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    if not size:
        return digests
    whole = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        whole = whole * _ODD[0] + mixed(digests[i : len(found) - size + 1 + i] + np.uint64(i))
    return np.unique(mixed(whole))


def set_key(elements: np.ndarray) -> int:
    """A digest of the set, as a signed 64-bit number."""
    return int(mixed(np.array([mixed(elements + _ODD[1]).sum() + np.uint64(len(elements))], np.uint64)).view(np.int64)[0])


def sketch(elements: np.ndarray) -> bytes:
    """Bits that are set where an odd number of elements fall: sets differ in at least as many elements as bits.

    The two halves of a sketch, one xor the other, are the set's sketch of half the size.
    """
    bits = min(MOST_SKETCH, max(LEAST_SKETCH, 1 << (len(elements) - 1).bit_length())) if len(elements) else LEAST_SKETCH
    counts = np.bincount((mixed(elements + _ODD[2]) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """What a set shares with every set that is similar by ``percent`` or more and not equal.

    Similar sets agree in one more part than there are spare ones.  So a set with no
    more empty signatures than that shares another one too and can leave them out.
    """
    n, out = len(elements), []
    band = math.floor(math.log(n, BAND))
    while BAND**band <= n * 100 / percent + 1e-9:
        largest = math.floor(BAND ** (band + 1) + 1e-9)
        differ = 2 * largest * (100 - percent) // (100 + percent)
        if differ:
            spare = math.ceil(differ * SPARE_PARTS)
            parts = differ // 2 + 1 + spare
            own = mixed(elements + np.uint64(band + 1))
            subpart = (own % np.uint64(3 * parts)).astype(np.int64)
            order = np.argsort(subpart)
            first = np.flatnonzero(np.diff(subpart[order], prepend=-1))
            sums = np.zeros(3 * parts, np.uint64)
            sums[subpart[order][first]] = np.add.reduceat(mixed(own)[order], first)
            sums = sums.reshape(parts, 3)
            place = np.arange(3 * parts, dtype=np.uint64).reshape(parts, 3) + np.uint64(band << 40)
            own = mixed(np.roll(sums, 1, axis=1) * _ODD[0] + np.roll(sums, 2, axis=1) * _ODD[1] + mixed(place))
            held = np.bincount(subpart, minlength=3 * parts).reshape(parts, 3)
            empty = held.sum(axis=1, keepdims=True) == held
            out.append(own[~empty] if empty.any(axis=1).sum() <= spare else own.ravel())
        band += 1
    return np.concatenate(out) >> np.uint64(64 - SIGNATURE_BITS) if out else np.zeros(0, np.uint64)


def close(differing: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with so many differing elements and these sizes together are similar enough."""
    return (100 + percent) * differing <= (100 - percent) * sizes


def forest(near: Callable[[int], np.ndarray], count: int) -> list[tuple[int, int]]:
    """Links that hold together what ``near`` links directly or not; it gives the items near an item."""
    root = np.arange(count)
    links = []
    for i in range(count):
        if (root == root[0]).all():
            break
        for j in near(i):
            if root[i] != root[j]:
                links.append((i, int(j)))
                root[root == root[j]] = root[i]
    return links


def sketched_links(rows: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links between rows whose sketches differ little enough, each pair compared in the size of its smaller sketch."""
    widths = rows["content"].map(len).to_numpy()
    sizes = rows["n"].to_numpy(np.int64)
    links = []
    for width in np.unique(widths):
        at = np.flatnonzero(widths >= width)
        bits = np.zeros((len(at), width // 8), np.uint64)
        for i, content in enumerate(rows["content"].iloc[at]):
            bits[i] = np.bitwise_xor.reduce(np.frombuffer(content, np.uint64).reshape(-1, width // 8), axis=0)
        smallest, n = widths[at] == width, sizes[at]

        def near(i: int) -> np.ndarray:
            others = np.flatnonzero((smallest | smallest[i]) & close(np.abs(n - n[i]), n + n[i], percent))
            differing = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
            return others[close(differing, n[others] + n[i], percent)]

        links += [(int(at[i]), int(at[j])) for i, j in forest(near, len(at))]
    return links


def exact_links(rows: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    sizes = rows["n"].to_numpy(np.int64)
    elements = np.frombuffer(b"".join(rows["content"]), np.uint64)
    _, numbers = np.unique(elements, return_inverse=True)
    owners = np.repeat(np.arange(len(rows)), sizes)[np.argsort(numbers, kind="stable")]
    held = np.bincount(numbers)
    starts, ends = np.cumsum(held) - held, np.cumsum(sizes)

    def near(i: int) -> np.ndarray:
        own = numbers[ends[i] - sizes[i] : ends[i]]
        counts = held[own]
        places = np.repeat(starts[own] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        common = np.bincount(owners[places], minlength=len(rows))
        return np.flatnonzero(close(sizes + sizes[i] - 2 * common, sizes + sizes[i], percent))

    return forest(near, len(rows))


def links_in_groups(
    members: DataFrame,
    contents: DataFrame,
    find: Callable[[pd.DataFrame, int], list[tuple[int, int]]],
    percent: int,
    block_sets: int,
) -> DataFrame:
    """Links (a, b) that ``find`` sees among the members (group, key) of each group, by their contents (key, n, content).

    Blocks are dealt before the contents join them, so these are shuffled for a comparison only.
    """
    counts = members.groupBy("group").agg(F.count("*").alias("m")).filter("m > 1")
    blocks = F.ceil(F.col("m") / block_sets)
    own = F.pmod(F.xxhash64("key"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    dealt = members.join(counts, "group").select("group", "key", F.explode(pairs).alias("blocks"))
    dealt = dealt.select("key", F.xxhash64("group", "blocks").alias("at")).join(contents, "key")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches):
            keys = rows["key"].to_numpy()
            if links := find(rows, percent):
                yield pd.DataFrame([(keys[i], keys[j]) for i, j in links], columns=["a", "b"])

    sorted_rows = dealt.select("at", "key", "n", "content").repartition("at").sortWithinPartitions("at")
    return sorted_rows.mapInPandas(compare, "a bigint, b bigint").distinct()


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each value of ``at``, from batches sorted by it."""
    rest: pd.DataFrame | None = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        at = batch["at"].to_numpy()
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        for a, b in zip(starts, starts[1:]):
            yield batch.iloc[a:b]
        rest = batch.iloc[starts[-1] :]
    if rest is not None:
        yield rest


def similar_texts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked if their sets of ``words``-word shingles have at least
    ``percent`` of all their shingles in common; component_id is the smallest
    doc_id that links lead to, the document's own included.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "shingle_join")
    texts = docs.select("doc_id", "text")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                elements = shingles(text, words)
                rows.append((len(elements), set_key(elements), sketch(elements)))
            found = pd.DataFrame(rows, columns=["n", "key", "content"])
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield found

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                own = {}
                for text in batch["text"].iloc[at : at + 2000]:
                    elements = shingles(text, words)
                    if len(elements) and (key := set_key(elements)) not in own:
                        own[key] = signatures(elements, percent).view(np.int64)
                if own:
                    keys = np.repeat(np.fromiter(own, np.int64), list(map(len, own.values())))
                    yield pd.DataFrame({"signature": np.concatenate(list(own.values())), "key": keys})

    texts.mapInPandas(describe, "doc_id bigint, n bigint, key bigint, content binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    sketches = sets.filter("n > 0").groupBy("key").agg(F.first("n").alias("n"), F.first("content").alias("content"), F.min("doc_id").alias("doc_id"))

    sharing = Window.partitionBy("signature")
    signed = texts.mapInPandas(sign, "signature bigint, key bigint")
    signed = signed.select("key", F.min("key").over(sharing).alias("group"), F.max("key").over(sharing).alias("other"))
    groups = signed.filter(F.col("group") != F.col("other")).select("group", "key").distinct()
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    likely = components(links_in_groups(groups, sketches.select("key", "n", "content"), sketched_links, percent, BLOCK_SKETCHES))

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                sets = [shingles(t, words) for t in part["text"]]
                found = pd.DataFrame({"key": list(map(set_key, sets)), "n": list(map(len, sets)), "content": [s.tobytes() for s in sets]})
                yield found[found["key"] == part["key"].to_numpy()]  # rows that repeat an id can have other texts

    members = likely.select(F.col("node").alias("key"), F.col("root").alias("group"))
    chosen = members.join(sketches.select("key", "doc_id"), "key").select("key", "doc_id")
    contents = texts.join(chosen, "doc_id").mapInPandas(collect, "key bigint, n bigint, content binary").dropDuplicates(["key"])
    linked = components(links_in_groups(members, contents, exact_links, percent, BLOCK_SETS))

    placed = sets.select("doc_id", "n", "key").join(linked.withColumnRenamed("node", "key"), "key", "left")
    placed = placed.withColumn("root", F.coalesce("root", "key"))
    firsts = placed.filter("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(firsts, "root", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
