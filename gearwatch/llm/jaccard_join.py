"""Documents whose word-shingle sets have at least a given Jaccard similarity.

Equal sets are one node.  Small sets (light) are joined by enumerating their
subsets with at most one shingle missing: two light sets link only if they share
such a subset.  Large sets (heavy) are joined over inverted lists of their rarest
shingles.  All sets order their shingles alike, rare ones first, so linked sets
share one of their first few, and text that thousands of pages repeat comes last
and makes no list as long as a page has enough words of its own.

The shingles before the first shared one all differ.  So in one of two linked sets
it stands very early (near), and members of a list that both have it further back
never meet.  Members are first compared with one near member; then only members
that are still in different components meet, if their parity sketches, whose
distance never exceeds the sets' difference, allow it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.batches import CACHED_WORDS, add_columns
from gearwatch.llm.components import connected_components
from gearwatch.session import ensure_checkpoint_dir, read_input

#: Shingles are counted in this many buckets, which decides only how long the lists get.
BUCKETS = 1 << 18
SKETCH_WORDS = 8
WANTED_BITS = 1 << 25
ODD = np.uint64(0x9E3779B97F4A7C15)
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingles:
    """Shingle hashes of texts, remembering the hashes of words."""

    def __init__(self, width: int):
        self.width, self.known = width, {}

    def of(self, text: bytes) -> np.ndarray:
        """Distinct hashes, ascending, of a text in UTF-8; one of fewer words is one shingle."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        known, hashes = self.known, []
        for word in text.translate(LOWER).split():
            value = known.get(word)
            if value is None:
                value = known[word] = xxhash.xxh3_64_intdigest(word)
            hashes.append(value)
        words = np.array(hashes, dtype=np.uint64)
        width = min(self.width, len(words))
        if not width:
            return words
        runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
        for i in range(width):
            runs = mix(runs * ODD + words[i:len(words) - width + 1 + i])
        return np.unique(runs)


def node_of(shingles: np.ndarray) -> bytes | None:
    """A name for a set, equal for equal sets; none for the empty one."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def light_limit(percent: int) -> int:
    """The largest size for which one missing shingle covers every link."""
    return (2 * percent - 1) // (100 - percent) if percent < 100 else 0


def join_keys(shingles: np.ndarray, commonness: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys of a set, and how many of them, from the first on, are near; two sets that link share a key that is near in one of them."""
    size, light = len(shingles), light_limit(percent)
    subsets = ordered = np.zeros(0, dtype=np.uint64)
    near = 0
    if 0 < size <= light + 1:
        total = mix(shingles).sum(dtype=np.uint64)
        # Without its only shingle a set is empty, and sharing nothing is no link.
        smaller = total - mix(shingles) if size > 1 else ordered
        subsets = np.unique(mix(np.append(smaller, total)))
    if size > light:
        common = commonness[(shingles % np.uint64(BUCKETS)).astype(np.int64)].astype(np.uint64)
        ordered = np.sort(common << np.uint64(56) | shingles >> np.uint64(8))[:size * (100 - percent) // 100 + 1]
        near = size * (100 - percent) // (100 + percent) + 1
    return np.concatenate([subsets, ordered]), len(subsets) + near


def shingle_commonness(docs: DataFrame, width: int) -> np.ndarray:
    """For each bucket of shingles, a number from 0 to 255 that grows with how many texts have them."""
    def count(batches):
        # Each task adds up its own texts, so at most one row per bucket and task is shuffled.
        shingles, totals = Shingles(width), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            found = [shingles.of(t.encode()) % np.uint64(BUCKETS) for t in batch.column(0).to_pylist() if t]
            if found:
                totals += np.bincount(np.concatenate(found).astype(np.int64), minlength=BUCKETS)
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(totals[some])], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    commonness = np.zeros(BUCKETS, dtype=np.uint8)
    commonness[counts["bucket"].to_numpy()] = np.minimum(255, 4 * np.log2(counts["n"].to_numpy()))
    return commonness


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of shingles fall on it."""
    bits = np.bincount((shingles >> np.uint64(8)) % np.uint64(64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) % 2
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def wide_sketch(shingles: np.ndarray) -> bytes:
    """A parity sketch with at least two bits for each shingle; its halves folded together are the sketch of half the size."""
    size = max(512, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else 512
    bits = np.bincount(((shingles >> np.uint64(8)) % np.uint64(size)).astype(np.int64), minlength=size) % 2
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def bits_apart(one: bytes, other: bytes) -> int:
    """In how many bits two wide sketches differ at the smaller one's size; never more than the sets do in shingles."""
    short, long = sorted((np.frombuffer(x, dtype=np.uint8) for x in (one, other)), key=len)
    while len(long) > len(short):
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(short ^ long).sum())


def lists_in_order(meeting: DataFrame) -> DataFrame:
    """For each ``short`` the lists that it is in, as ``places``, those where it is near first, each with the one ``before`` it."""
    ordered = meeting.groupBy("short").agg(F.array_sort(F.collect_list(F.struct((~F.col("near")).alias("far"), "key"))).alias("all"))
    place = lambda this, i: F.struct(this["key"].alias("key"), (~this["far"]).alias("near"), F.get("all", i - 1)["key"].alias("before"))
    return ordered.select("short", F.transform("all", place).alias("places"))


def first_meeting(before_a: str, before_b: str) -> Column:
    """Whether two members of a list didn't just meet in the list before it.

    If they did, one that is near here was near there too, so a run of shared lists yields its pair in the first of them.
    """
    return F.col(before_a).isNull() | F.col(before_b).isNull() | (F.col(before_a) != F.col(before_b))


def _perhaps_linked(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that wide sketches don't rule out."""
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wide = rows.select("node", "n_shingles", "wide").join(nodes, "node", "left_semi").dropDuplicates(["node"])
    both = pairs.join(wide.toDF("a", "size_a", "wide_a"), "a").join(wide.toDF("b", "size_b", "wide_b"), "b")

    def sift(batches):
        for batch in batches:
            kept = [bits_apart(one, other) * (100 + percent) <= (100 - percent) * size for size, one, other in zip(
                batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4).to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(kept, type=pa.bool_()))

    return both.select("a", "b", F.col("size_a") + F.col("size_b"), "wide_a", "wide_b").mapInArrow(sift, "a binary, b binary").checkpoint()


def _alike(percent: int):
    """Whether sizes and sketches of the sets a and b leave a link possible."""
    apart_bits = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return (apart_bits * (100 + percent) <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))) & (
        100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))


def wanted_rows(pairs: DataFrame, rows: DataFrame) -> np.ndarray:
    """A table of fixed size with one bit set for one row of each text in the pairs; a few other rows share these bits."""
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    chosen = rows.select("node", F.xxhash64("doc_id").alias("row")).join(nodes, "node").groupBy("node").agg(F.min("row").alias("row"))
    place = F.pmod("row", F.lit(WANTED_BITS))
    found = chosen.select((place / 64).cast("int").alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("bit")).groupBy(
        "at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(WANTED_BITS // 64, dtype=np.uint64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _verified(pairs: DataFrame, rows: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that link, by comparing whole sets.

    Only texts that are in a pair leave the scan, packed: that takes a third of the room of their shingles.
    """
    pairs = _perhaps_linked(pairs, rows, percent)
    if pairs.isEmpty():
        return pairs
    wanted = docs.sparkSession.sparkContext.broadcast(wanted_rows(pairs, rows))

    def pack(batches):
        shingles, codec = Shingles(width), pa.Codec("zstd")
        for batch in batches:
            place = batch.column(0).to_numpy() % WANTED_BITS
            hit = (wanted.value[place // 64] >> (place % 64).astype(np.uint64)) & np.uint64(1) == 1
            texts = [t.encode() for t in batch.column(1).filter(pa.array(hit)).to_pylist() if t]
            nodes = [node_of(shingles.of(t)) for t in texts]
            packed = [len(t).to_bytes(8) + codec.compress(t, asbytes=True) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, type=pa.binary()), pa.array(packed, type=pa.binary())], names=["node", "packed"])

    def compare(batches):
        shingles, codec = Shingles(width), pa.Codec("zstd")

        @lru_cache(maxsize=8)
        def unpack(text: bytes) -> np.ndarray:
            return shingles.of(codec.decompress(text[8:], int.from_bytes(text[:8]), asbytes=True))

        for batch in batches:
            link = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = unpack(one.as_py()), unpack(other.as_py())
                shared = len(np.intersect1d(one, other, assume_unique=True))
                link.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(link, type=pa.bool_()))

    texts = docs.select(F.xxhash64("doc_id"), "text").mapInArrow(pack, "node binary, packed binary").groupBy("node").agg(F.min("packed").alias("packed"))
    both = pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "other"), "b").select("a", "b", "one", "other")
    return both.mapInArrow(compare, "a binary, b binary").checkpoint()


def similar_documents(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest linked doc_id, to (doc_id, text) rows.

    ``percent`` is a whole number from 1 to 100.  Documents without words link with nothing.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    ensure_checkpoint_dir(docs.sparkSession)
    commonness = shingle_commonness(docs, width)

    def make():
        shingles = Shingles(width)

        def describe(texts):
            sets = [shingles.of(t.encode()) for t in texts]
            nodes = [node_of(s) for s in sets]
            keys, near = zip(*(join_keys(s, commonness, percent) for s in sets))
            return [len(s) for s in sets], nodes, [k.view(np.int64) for k in keys], near, [parity_sketch(s) for s in sets], [wide_sketch(s) for s in sets]
        return describe

    described = add_columns(docs.select("doc_id", "text"), make, "n_shingles long, node binary, keys array<long>, n_near int, sketch array<long>, wide binary")
    rows = described.drop("text").checkpoint()
    members = rows.where("node is not null")
    # In the lists, which are by far the most rows, a hash of eight bytes stands for a node; nodes that share one just meet once more.
    short = F.xxhash64("node").alias("short")
    lists = members.select(F.posexplode("keys").alias("place", "key"), short, "n_near").select("key", "short", (F.col("place") < F.col("n_near")).alias("near"))
    # Equal sets are one node, so a list counts only if its smallest and largest member differ.
    heads = lists.groupBy("key").agg(F.min(F.when(F.col("near"), F.col("short"))).alias("head"), F.min("short").alias("low"), F.max("short").alias("high"))
    meeting = lists.join(heads.where("head is not null and low <> high").select("key", "head"), "key").distinct().checkpoint()
    sketches = members.select(short, "node", "n_shingles", "sketch").join(meeting.select("short").distinct(), "short", "left_semi").dropDuplicates(["node"]).checkpoint()
    stars = meeting.where("short <> head").select(F.col("head").alias("short_a"), F.col("short").alias("short_b")).distinct()
    sized = stars.join(sketches.toDF("short_a", "a", "n_shingles_a", "sketch_a"), "short_a").join(sketches.toDF("short_b", "b", "n_shingles_b", "sketch_b"), "short_b")
    links = _verified(sized.where(_alike(percent)).select("a", "b").checkpoint(), rows, docs, width, percent)
    found = connected_components(links)
    # What the first comparison left apart: lists whose members are in several components.
    known = sketches.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_lists = meeting.join(known.select("short", "component"), "short")
    apart = open_lists.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    left = known.join(lists_in_order(meeting.join(apart, "key")), "short").drop("short").select("*", F.inline("places")).drop("places")
    left = left.select("key", *[F.col(c).alias(f"{c}_a") for c in left.columns if c != "key"])
    right = left.toDF("key", *[f"{c[:-2]}_b" for c in left.columns[1:]])
    possible = first_meeting("before_a", "before_b") & (F.col("component_a") != F.col("component_b")) & (
        ~F.col("near_b") | (F.col("node_a") < F.col("node_b"))) & _alike(percent)
    met = left.where("near_a").join(right, (left["key"] == right["key"]) & possible)
    rest = met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct().checkpoint()
    further = rest if rest.isEmpty() else _verified(rest, rows, docs, width, percent)
    if not further.isEmpty():
        found = connected_components(links.union(further))
    named = rows.select("doc_id", "n_shingles", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return named.join(lowest, "component", "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and group of similar documents."""
    return similar_documents(read_input(spark, folder, "documents"))
