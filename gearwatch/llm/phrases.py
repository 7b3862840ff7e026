"""Phrases whose words occur together more often than their parts do alone.

Each task turns its texts into a weighted acyclic automaton of phrases: a state is
a phrase's first words, and its arcs lead to the next word, weighted with the
phrase's count.  The automata are rows, one per state, so Spark unites them by
state and sums the weights of equal arcs.

A phrase is at most as frequent as its parts.  So words are counted first, then
pairs of frequent words, and then longer phrases all of whose pairs are frequent.
Which parts are frequent is told by a bit table of fixed size.  It may let rare
parts through, which only costs time; it never holds a frequent one back.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gearwatch.llm.batches import Numbering
from gearwatch.session import ensure_checkpoint_dir, read_input

FILTER_BITS = 1 << 25
#: Words that a task holds before it hands on their automaton.
SHARD_WORDS = 2_000_000
#: A state with more than this share of all words is united in several parts; there are at most 1,000 such.
HEAVY_SHARE = 0.001
HEAVY_PARTS = 64
ROOT_PARTS = 4096
BREAK = b"\xff"
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + SEPARATORS, b"abcdefghijklmnopqrstuvwxyz" + BREAK * len(SEPARATORS))
#: A state's arcs are its next words, joined by blanks, and their weights: far smaller in a shuffle than a list of pairs.
STATES = "lang string, state string, part int, words string, weights array<int>"


def split_words(text: str) -> list[bytes]:
    """Lower-case words in order, with ``BREAK`` where a piece ends."""
    return text.encode().translate(FOLD).replace(BREAK, b" \xff ").split()


def scrambled(x: np.ndarray) -> np.ndarray:
    """64-bit numbers whose bits all depend on each other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    """Hashes that differ between languages."""
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    return scrambled(own + np.uint64(xxhash.xxh3_64_intdigest(lang)))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return scrambled(first * np.uint64(0x9E3779B97F4A7C15) + second)


def listed(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set in the table."""
    at = hashes % np.uint64(FILTER_BITS)
    return (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


class Shard:
    """Texts of one language as word numbers, gathered until there are enough for an automaton."""

    def __init__(self, lang: str):
        self.lang, self.number, self.texts, self.size = lang, Numbering(), [], 0
        self.end = np.array([self.number[BREAK]])

    def add(self, text: str) -> None:
        ids = np.fromiter(map(self.number.__getitem__, split_words(text)), dtype=np.int64)
        self.texts += [ids, self.end]
        self.size += len(ids)

    def automaton(self, sizes: range, frequent: np.ndarray | None, heavy: list[str]):
        """Rows of states and arcs for the phrases of the given sizes."""
        ids, words = np.concatenate(self.texts), pa.array(self.number, type=pa.binary())
        hashes = word_hashes(self.lang, list(self.number))
        if sizes[0] == 1:
            counts = np.bincount(ids, minlength=len(words))[1:]
            labels = 1 + np.flatnonzero(counts)
            yield self._rows(pa.array([b""]), np.array([True]), np.zeros_like(labels), labels, counts[labels - 1], words, hashes, ROOT_PARTS)
            return
        # Whether a phrase may go on from each word to the next.
        goes_on = (ids[:-1] != 0) & (ids[1:] != 0)
        if sizes[0] == 2:
            known = listed(frequent, hashes)[ids]
            goes_on &= known[:-1] & known[1:]
        else:
            goes_on &= listed(frequent, pair_hashes(hashes[ids[:-1]], hashes[ids[1:]]))
        at = np.flatnonzero(goes_on)
        goes_on = np.append(goes_on, False)
        state, names, hot = ids[at], words, None
        for size in range(2, sizes[-1] + 1):
            if size == sizes[0]:
                hot = pc.is_in(names, value_set=pa.array(heavy, type=pa.string()).cast(pa.binary())).to_numpy(zero_copy_only=False)
            phrases, place, counts = np.unique(state * len(words) + ids[at + size - 1], return_inverse=True, return_counts=True)
            states, labels = np.divmod(phrases, len(words))
            if size in sizes:
                yield self._rows(names, hot, states, labels, counts, words, hashes, HEAVY_PARTS)
            if size < sizes[-1]:
                names = pc.binary_join_element_wise(names.take(pa.array(states)), words.take(pa.array(labels)), b" ")
                hot = None if hot is None else hot[states]
                more = goes_on[at + size - 1]
                at, state = at[more], place[more]

    def _rows(self, names, hot, states, labels, counts, words, hashes, parts: int) -> pa.RecordBatch:
        """One row per state, or per part of a hot state, with its arcs; phrases come sorted by state."""
        part = np.where(hot[states], 1 + (hashes[labels] % np.uint64(parts)).astype(np.int64), 0)
        order = np.lexsort((part, states)) if part.any() else slice(None)
        states, labels, counts, part = states[order], labels[order], counts[order], part[order]
        first = np.flatnonzero((np.diff(states, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
        ends = pa.array(np.append(first, len(states)).astype(np.int32))
        next_words = pc.binary_join(pa.ListArray.from_arrays(ends, words.take(pa.array(labels))), b" ")
        return pa.RecordBatch.from_arrays([
            pa.array([self.lang] * len(first), type=pa.string()), names.take(pa.array(states[first])).cast(pa.string()),
            pa.array(part[first].astype(np.int32)), next_words.cast(pa.string()), pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
        ], names=["lang", "state", "part", "words", "weights"])


def gather(batches, size: int = SHARD_WORDS):
    """Shards of about ``size`` words from a task's batches of (lang, text)."""
    held = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if lang not in held:
                held[lang] = Shard(lang)
            held[lang].add(text)
            if sum(s.size for s in held.values()) >= size:
                yield from held.values()
                held = {}
    yield from held.values()


def count_phrases(texts: DataFrame, sizes: range, frequent: np.ndarray | None = None, heavy: dict[str, list[str]] | None = None) -> DataFrame:
    """(lang, phrase, n) of all phrases of the given sizes whose parts may be frequent."""
    shared = texts.sparkSession.sparkContext.broadcast((frequent, heavy or {}))

    def build(batches):
        table, hot = shared.value
        for shard in gather(batches):
            yield from shard.automaton(sizes, table, hot.get(shard.lang, []))

    # Spark unites the automata by state; equal arcs then lie in one task and are summed without another shuffle.
    arcs = texts.mapInArrow(build, STATES).repartition("lang", "state", "part").select(
        "lang", "state", "part", F.inline(F.arrays_zip(F.split("words", " ").alias("word"), F.col("weights").alias("weight"))).alias("word", "weight"))
    united = arcs.groupBy("lang", "state", "part", "word").agg(F.sum("weight").alias("n"))
    return united.select("lang", F.ltrim(F.concat_ws(" ", "state", "word")).alias("phrase"), "n")


def bit_table(phrases: DataFrame) -> np.ndarray:
    """The table of all given words or pairs of words; its size is fixed."""
    def positions(batches):
        for batch in batches:
            langs = batch.column(0).to_pylist()
            phrases = [p.encode().split(b" ") for p in batch.column(1).to_pylist()]
            bits = []
            for lang in set(langs):
                own = [p for p, of in zip(phrases, langs) if of == lang]
                hashes = word_hashes(lang, list(chain.from_iterable(own)))
                bits.append(pair_hashes(hashes[::2], hashes[1::2]) if len(own[0]) == 2 else hashes)
            at = np.concatenate(bits or [np.zeros(0, dtype=np.uint64)]) % np.uint64(FILTER_BITS)
            yield pa.RecordBatch.from_arrays([
                pa.array((at >> np.uint64(6)).astype(np.int32)), pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], names=["at", "bits"])

    found = phrases.select("lang", "phrase").mapInArrow(positions, "at int, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def heavy_states(phrases: DataFrame, total: int) -> dict[str, list[str]]:
    """Phrases so frequent that the phrases they begin must be spread; at most ``1 / HEAVY_SHARE`` of them."""
    found = {}
    for r in phrases.where(F.col("n") > HEAVY_SHARE * total).select("lang", "phrase").collect():
        found.setdefault(r["lang"], []).append(r["phrase"])
    return found


def mine_phrases(docs: DataFrame, at_least: int = 30, within_percent: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of 2 to 4 words of each language, by how much their words belong together.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty).  A phrase lies within one piece of a
    text, between signs or line ends.  Of the ways to cut a phrase in two, that with the lowest score counts;
    ``l`` and ``r`` are its parts' counts, ``a`` the phrase's and ``n`` the language's words.  A phrase is left
    out if a longer one that holds it is at least ``within_percent`` as frequent.  Repeated rows count each
    time; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    all_words = count_phrases(texts, range(1, 2)).checkpoint()
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") >= at_least
    words = all_words.where(frequent)
    pairs = count_phrases(texts, range(2, 3), bit_table(words), heavy_states(words, total)).where(frequent).checkpoint()
    longer = count_phrases(texts, range(3, 5), bit_table(pairs), heavy_states(pairs, total)).where(frequent).checkpoint()

    size = F.size(F.split("phrase", " "))
    held = longer.select("lang", "n", F.split("phrase", " ").alias("words")).select("lang", "n", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), i -> concat_ws(' ', slice(words, i, s)))))"
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    candidates = pairs.union(longer).withColumnRenamed("n", "a").join(held, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < within_percent * F.col("a")))
    cuts = candidates.select("lang", "phrase", "a", size.alias("size")).select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = words.union(pairs).union(longer)
    first, rest = parts.toDF("lang", "first", "l"), parts.toDF("lang", "rest", "r")
    scored = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")}).join(
        first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn(
        "score", F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task ranks all phrases of a language.
    shortlist = lowest.withColumn("part", F.hash("phrase") % 64).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("place") <= best)
    ranked = shortlist.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 best phrases over all documents."""
    return mine_phrases(read_input(spark, folder, "documents"))
