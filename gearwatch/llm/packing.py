"""Pack token sequences of many lengths into as few fixed-size sequences as possible.

The lengths' histogram, at most ``capacity`` numbers, defines a covering
linear program over configurations (multisets of lengths that fit one
sequence).  Multiplicative weights solve it: each round prices the lengths,
finds the dearest configuration by a knapsack dynamic program, uses it and
lowers the prices of what it holds.  Whole multiples are kept; the rest is
placed by best fit.  Spark numbers the pieces of each length and looks up
where the plan puts them, so no task or driver sees the documents together.
"""

from __future__ import annotations

import functools
import os
import re
import zlib

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gearwatch.llm.batches import WordTable, add_columns
from gearwatch.llm.byte_pairs import BytePairCodec
from gearwatch.session import ensure_checkpoint_dir, read_input

CAPACITY = 4096
END = 1
#: How the vocabulary cuts lower-case text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
#: Text that lower-casing each letter already normalises: printable Latin letters and signs, but no dotted capital I.
PLAIN = re.compile("[!-~\u00a1-\u012f\u0131-\u024f]*").fullmatch
#: Pieces of one length that a task numbers at a time.
GROUP_ROWS = 200_000
PIECE = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


@functools.cache
def load_table(vocabulary: str) -> WordTable:
    """Encodings of what stands between blanks, which this vocabulary drops.

    Plain text is merged in batches; other scripts and special tokens go
    through the tokenizers library, which normalises them.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    words = WordTable(BytePairCodec(vocabulary).encode_words)

    def encode(parts):
        plain = [PLAIN(p) is not None and "<|" not in p for p in parts]
        ids = words.encode_texts([WORDS(p.lower()) if easy else [] for p, easy in zip(parts, plain)])
        others = [i for i, easy in enumerate(plain) if not easy]
        for i, found in zip(others, tokenizer.encode_batch_fast([parts[i] for i in others], add_special_tokens=False)):
            ids[i] = np.array(found.ids, dtype=np.int64)
        return np.concatenate(ids), np.array([len(i) for i in ids], dtype=np.int64)

    return WordTable(encode)


def piece_maker(vocabulary: str, capacity: int = CAPACITY):
    """A function for tasks that encodes texts and describes their pieces of at most ``capacity`` ids."""

    def make():
        table = load_table(vocabulary)

        def describe(texts):
            rows = []
            for ids in table.encode_texts([t.replace("\n", " ").split(" ") for t in texts]):
                ids = np.append(ids, END).astype("<u4")
                rows.append([{"piece": k, "start": at, "length": len(part), "ids_crc32": zlib.crc32(part.tobytes())}
                             for k, at in enumerate(range(0, len(ids), capacity)) for part in [ids[at:at + capacity]]])
            return [rows]
        return describe
    return make


def dearest_configuration(prices: np.ndarray, lengths: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """Counts per length of the configuration with the highest total price (unbounded knapsack)."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    usable = np.flatnonzero(left > 0)
    sizes, worth = lengths[usable], prices[usable]
    for room in range(int(sizes[0]), capacity + 1):
        n = np.searchsorted(sizes, room, side="right")
        totals = best[room - sizes[:n]] + worth[:n]
        k = int(np.argmax(totals))
        best[room], choice[room] = totals[k], usable[k]
    counts, room = np.zeros(len(lengths), dtype=np.int64), capacity
    while room > 0 and choice[room] >= 0:
        counts[choice[room]] += 1
        room -= int(lengths[choice[room]])
    return counts


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 60) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many sequences use each, covering every piece exactly once."""
    order = np.argsort(lengths)
    lengths, left = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    back = np.argsort(order)
    plan: list[tuple[np.ndarray, int]] = []
    full = lengths == capacity
    if full.any():
        plan.append((full.astype(np.int64), int(left[full][0])))
        left = np.where(full, 0, left)
    # A length's weight starts at its size and rises with the share of its pieces still uncovered.
    total, columns, covered = np.maximum(left, 1), [], np.zeros(len(lengths))
    weights = lengths / capacity
    for _ in range(rounds if left.any() else 0):
        config = dearest_configuration(weights, lengths, left, capacity)
        step = float(np.min(total[config > 0] / config[config > 0])) / 4
        columns.append((config, step))
        covered += config * step
        weights = weights * np.exp(-0.5 * config * step / total)
    # Scale the solution to cover each length about once, then keep whole sequences.
    mass = float((covered * lengths).sum())
    scale = float((left * lengths).sum()) / mass if mass else 0.0
    for config, step in columns:
        used = config > 0
        times = min(int(step * scale), int(np.min(left[used] // config[used])))
        if times:
            plan.append((config, times))
            left = left - config * times
    # Best fit for the rest, longest first, on counts: equal fillings repeat as long as the pieces last.
    while left.any():
        config, room = np.zeros(len(lengths), dtype=np.int64), capacity
        while True:
            fits = np.flatnonzero((left - config > 0) & (lengths <= room))
            if not len(fits):
                break
            take = int(fits[-1])
            n = int(min(left[take] - config[take], room // lengths[take]))
            config[take] += n
            room -= n * int(lengths[take])
        times = int(np.min(left[config > 0] // config[config > 0]))
        plan.append((config, times))
        left = left - config * times
    return [(config[back], times) for config, times in plan]


def placements(lengths: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> list[tuple[int, ...]]:
    """Rows (length, first rank, pieces per sequence, first sequence, first offset): where ranked pieces go."""
    used, sequence, rows = np.zeros(len(lengths), dtype=np.int64), 0, []
    for config, times in plan:
        offset = 0
        for k in np.flatnonzero(config):
            rows.append((int(lengths[k]), int(used[k]), int(config[k]), sequence, offset))
            used[k] += config[k] * times
            offset += int(config[k] * lengths[k])
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``."""
    spark = pieces.sparkSession
    histogram = pieces.groupBy("length").count().toPandas()
    lengths, counts = histogram["length"].to_numpy(dtype=np.int64), histogram["count"].to_numpy(dtype=np.int64)
    rows = placements(lengths, configurations(lengths, counts, capacity)) if len(lengths) else []
    # Pieces of one length are numbered within groups; each group starts where the ones before it end.
    groups = int(counts.max() // GROUP_ROWS) + 1 if len(counts) else 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    starts = dealt.groupBy("length", "_group").count().withColumn(
        "_first", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).drop("count")
    within = Window.partitionBy("length", "_group").orderBy("ids_crc32", *[c for c in pieces.columns if c in ("doc_id", "piece")])
    ranked = dealt.withColumn("_nth", F.row_number().over(within) - 1).join(starts, ["length", "_group"])
    ranked = ranked.withColumn("_rank", F.col("_first") + F.col("_nth"))
    plan = spark.createDataFrame(rows, "length long, since long, each long, first_sequence long, first_offset long")
    runs = plan.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("since", "each", "first_sequence", "first_offset"))).alias("_runs"))
    placed = ranked.join(F.broadcast(runs), "length").withColumn(
        "_run", F.element_at(F.filter("_runs", lambda r: r["since"] <= F.col("_rank")), -1))
    nth = F.col("_rank") - F.col("_run.since")
    return placed.select(
        *pieces.columns,
        (F.col("_run.first_sequence") + F.floor(nth / F.col("_run.each"))).alias("sequence_id"),
        (F.col("_run.first_offset") + nth % F.col("_run.each") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Encode documents (a null text: only the end token), cut them into pieces and pack these."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ensure_checkpoint_dir(docs.sparkSession)
    described = add_columns(docs.select("doc_id", "text"), piece_maker(vocabulary, capacity), f"pieces {PIECE}")
    pieces = described.select("doc_id", F.inline("pieces"))
    return pack(pieces.checkpoint(), capacity)  # small rows; without this each pass would encode again


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(read_input(spark, folder, "documents"))
