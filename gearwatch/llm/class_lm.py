"""Class-based bigram language model and the log probability of every text.

Word counts cover the whole training part.  Words get their classes by
exchange: each moves to the class where it raises the likelihood of the class
bigrams most.  The most frequent words do so one after another, until few of
them move; all others whose counts every task knows then do so side by side, in
Spark, by the classes of their neighbours.  Rare words belong to classes by
length and last character, so any word has a class without a look-up.  A word's probability is that of its class after the
previous word's class, times that of the word within its class, both smoothed.
"""

from __future__ import annotations

from collections import Counter
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.batches import add_columns
from gearwatch.llm.jaccard_join import LOWER
from gearwatch.llm.labelled import held_out
from gearwatch.session import ensure_checkpoint_dir, read_input

#: Words that are clustered one after another, and the classes they form.
CLUSTERED = 1024
CLASSES = 48
#: Most words whose classes and counts go to every task; the counts of others are joined.
FREQUENT = 100_000
#: How often these words, beyond the first, look for a better class.
SWEEPS = 2
SWEEP_TASKS = 32
SHAPES = 32
#: Marks the end of a text; no word holds a blank.
END = b" "
DISCOUNT = 0.75
HELD_WORDS = 400_000
HELD_TOKENS = 100_000


def shape_class(word: bytes) -> int:
    """Class of a word that isn't clustered: four lengths by eight kinds of last characters."""
    return min(3, len(word) // 5) * 8 + word[-1] % 8


class WordClasses(dict):
    """Classes of words; a word that isn't clustered has the class of its shape."""

    def __missing__(self, word: bytes) -> int:
        return CLASSES + shape_class(word)


def tokens_of(text: str) -> list[bytes]:
    """Lower-case words and the end mark."""
    return [*text.encode().translate(LOWER).split(), END]


def _partial_counts(batches):
    """Word counts of a task, handed on whenever many words have gathered."""
    counts: Counter = Counter()

    def rows():
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens_of(text.as_py() or ""))
            if len(counts) > HELD_WORDS:
                yield rows()
                counts.clear()
    yield rows()


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the ``text`` column, the end mark included."""
    return texts.select("text").mapInArrow(_partial_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, at most ``most``; words of about one count come together or not at all."""
    level = F.floor(F.log2("n") * 64)
    floor, held = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        floor = row["level"]
    found = counts.where(level >= floor).collect() if floor is not None else []
    return sorted(((bytes(r["word"]), r["n"]) for r in found), key=lambda w: (-w[1], w[0]))


def _gain(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def class_gains(table: np.ndarray, right: np.ndarray, left: np.ndarray, own: float) -> np.ndarray:
    """What each class adds to the likelihood by taking in a word.

    ``table`` has the class bigrams without the word, ``right`` and ``left``
    how often each class follows and precedes it, ``own`` how often it follows itself.
    """
    change = lambda counts, more: _gain(counts + more) - _gain(counts)
    after, before, diagonal = np.flatnonzero(right), np.flatnonzero(left), np.diagonal(table)
    score = change(table[:, after], right[after]).sum(axis=1) + change(table[before], left[before, None]).sum(axis=0)
    # The diagonal gains all of the word's own pairs at once.
    score += change(diagonal, right + left + own) - change(diagonal, right) - change(diagonal, left)
    # Whatever its class, the word adds its own pairs to the totals of its neighbours' classes.
    return score - change(table.sum(axis=1) + left, right.sum() + own) - change(table.sum(axis=0) + right, left.sum() + own)


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 6) -> np.ndarray:
    """Class of each word from the matrix of word bigram counts."""
    size = len(pairs)
    of = np.arange(size) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps if size > 1 else 0):
        moved, after, before = 0, pairs @ member, pairs.T @ member
        for w in range(size):
            old, own = of[w], pairs[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            # Take the word out, then see what each class's row and column would gain with it.
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            new = int(np.argmax(class_gains(table, right, left, own)))
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved += 1
                of[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        member = np.eye(classes)[of]
        table = member.T @ pairs @ member
        if moved <= size // 100:
            break
    return of


def _pair_counts(texts: DataFrame, codes: dict[bytes, int], cells, size: int) -> DataFrame:
    """How often each of ``size`` cells occurs: ``cells`` maps the codes of neighbouring words to cell numbers.

    Words outside ``codes`` are -1, unless it is a ``WordClasses``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(codes)

    def count(batches):
        known, total = shared.value, np.zeros(size, dtype=np.int32)
        look_up = lambda tokens: map(known.__getitem__, tokens) if isinstance(known, WordClasses) else map(known.get, tokens, repeat(-1))
        # One text's end mark is also what the next one starts after, so texts can follow each other.
        ids = list(look_up([END]))
        for batch in batches:
            for text in batch.column(0):
                ids.extend(look_up(tokens_of(text.as_py() or "")))
                if len(ids) > HELD_TOKENS:
                    run = np.array(ids, dtype=np.int64)
                    np.add.at(total, cells(run[:-1], run[1:]), 1)
                    del ids[:-1]
        run = np.array(ids, dtype=np.int64)
        np.add.at(total, cells(run[:-1], run[1:]), 1)
        found = np.flatnonzero(total)
        for rows in np.array_split(found, len(found) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(total[rows].astype(np.int64))], names=["cell", "n"])
    return texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))


def _bigrams(texts: DataFrame, codes: dict[bytes, int], size: int) -> np.ndarray:
    """Counts of neighbouring codes as a ``size`` by ``size`` matrix; words without a code are left out."""
    summed = _pair_counts(texts, codes, lambda a, b: (a * size + b)[(a >= 0) & (b >= 0)], size * size).toPandas()
    matrix = np.zeros(size * size)
    matrix[summed["cell"].to_numpy(dtype=np.int64)] = summed["n"].to_numpy()
    return matrix.reshape(size, size)


def _sweep(texts: DataFrame, codes: dict[bytes, int], of: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Classes after each word beyond the first ``CLUSTERED`` has moved to its best one, all by the same ``table``.

    ``of`` has the classes so far, -1 for none.
    """
    width = 2 * CLASSES

    def cells(a, b):
        follows, precedes = (a >= CLUSTERED) & (of[b] >= 0) & (b >= 0), (b >= CLUSTERED) & (of[a] >= 0) & (a >= 0)
        return np.concatenate([(a * width + of[b])[follows], (b * width + CLASSES + of[a])[precedes]])

    def choose(batches):
        for batch in batches:
            words, best = batch.column(0).to_numpy(), []
            for word, cells, counts in zip(words, batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                near = np.zeros(width)
                near[cells] = counts
                right, left, rest, old = near[:CLASSES], near[CLASSES:], table, of[word]
                if old >= 0:
                    rest = table.copy()
                    rest[old] -= right
                    rest[:, old] -= left
                    rest = np.maximum(rest, 0)
                best.append(int(np.argmax(class_gains(rest, right, left, 0))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.int64())], names=["word", "class"])

    counted = _pair_counts(texts, codes, cells, len(of) * width).withColumn("word", F.floor(F.col("cell") / width))
    # Few bytes but much arithmetic: a set number of partitions keeps them from being merged into one task.
    near = counted.repartition(SWEEP_TASKS, "word").groupBy("word").agg(
        F.collect_list(F.struct((F.col("cell") % width).alias("cell"), "n")).alias("near"))
    moved = near.select("word", "near.cell", "near.n").mapInArrow(choose, "word long, class long").toPandas()
    of = of.copy()
    of[moved["word"].to_numpy(dtype=np.int64)] = moved["class"].to_numpy()
    return of


def learn_classes(texts: DataFrame, words: list[bytes]) -> dict[bytes, int]:
    """Classes of words given by falling frequency; a word that never stands beside a classed one has none."""
    codes = {w: i for i, w in enumerate(words)}
    first = {w: i for w, i in codes.items() if i < CLUSTERED}
    pairs = _bigrams(texts, first, max(1, len(first)))
    of = np.full(len(words), -1)
    of[:CLUSTERED] = exchange_clusters(pairs)[:len(words)]
    classed = lambda: {w: int(of[i]) for w, i in codes.items() if of[i] >= 0}
    if len(words) > CLUSTERED:
        member = np.eye(CLASSES)[of[:CLUSTERED]]
        table = member.T @ pairs @ member
        for sweep in range(SWEEPS):
            if sweep:
                table = _bigrams(texts, classed(), CLASSES)
            of = _sweep(texts, codes, of, table)
    return classed()


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Replace the ``text`` of ``docs`` by token counts, base and model scores, learning from ``training``.

    Columns named like the results are replaced.
    An empty text is its end mark alone.  Without training texts every word is unknown.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counts = word_counts(training).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = frequent_words(counts)
    class_of = learn_classes(training, [w for w, _ in top])
    size = CLASSES + SHAPES
    bigrams = _bigrams(training, WordClasses(class_of), size)
    # Class sizes in tokens and in distinct words, over the whole vocabulary.
    frequent = {w: n for w, n in top}
    shape = F.least(F.lit(3), F.floor(F.length("word") / 5)) * 8 + F.conv(F.hex(F.substring("word", -1, 1)), 16, 10).cast("int") % 8 + CLASSES
    shapes = {int(r["class"]): (r["n"], r["kinds"]) for r in
              counts.groupBy(shape.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    tokens, kinds = np.zeros(size), np.zeros(size)
    for c, (n, k) in shapes.items():
        tokens[c], kinds[c] = n, k
    for word, c in class_of.items():
        own = CLASSES + shape_class(word)
        tokens[[own, c]] += (-frequent[word], frequent[word])
        kinds[[own, c]] += (-1, 1)
    # Interpolate class bigrams with class frequencies; every class keeps some probability.
    plain = (tokens + 1) / (tokens + 1).sum()
    weight = bigrams.sum(axis=1, keepdims=True)
    moves = np.log10((bigrams + 20 * plain) / (weight + 20))
    base_of = lambda n: np.log10((n + 1) / (total + distinct + 1))
    # Absolute discounting: what known words give up is the chance of a new word of the class.
    new = np.log10(np.where(tokens > 0, (DISCOUNT * np.maximum(kinds, 1) + 1e-3) / (tokens + 1), 1.0))
    within = lambda n, c: np.log10((n - DISCOUNT) / (tokens[c] + 1))
    # Frequent words are numbered by falling frequency; what a number stands for is in these arrays.
    classes = np.array([class_of.get(w, CLASSES + shape_class(w)) for w, _ in top], dtype=np.int64)
    occurrences = np.array([n for _, n in top], dtype=np.int64)
    ready = spark.sparkContext.broadcast(({w: i for i, (w, _) in enumerate(top)}, classes, base_of(occurrences), within(occurrences, classes)))

    def make():
        numbers, classes, base, model = ready.value
        start = int(classes[numbers[END]]) if END in numbers else CLASSES

        def read(texts):
            rows = []
            for text in texts:
                words = tokens_of(text)
                found = np.fromiter(map(numbers.get, words, repeat(-1)), dtype=np.int64, count=len(words))
                unknown = found < 0
                rare = list(compress(words, unknown.tolist())) if unknown.any() else []
                seen = found[~unknown] if rare else found
                path = np.empty(len(words) + 1, dtype=np.int64)
                path[0] = start
                path[1:][~unknown] = classes[seen]
                path[1:][unknown] = [CLASSES + shape_class(w) for w in rare]
                rows.append((len(words), len(seen), float(base[seen].sum()), float(model[seen].sum() + moves[path[:-1], path[1:]].sum()),
                             [{"word": w, "n": n} for w, n in Counter(rare).items()]))
            return list(zip(*rows))
        return read

    fields = "n_tokens long, _frequent long, _plain double, _classes double, _rare array<struct<word:binary,n:long>>"
    # Texts are told apart by content, so copies are scored once and repeated ids do no harm.
    key = F.struct(F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(7), "text").alias("h2"))
    keyed = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_key", key)
    read = add_columns(keyed, make, fields).drop("text").checkpoint()
    rare = read.dropDuplicates(["_key"]).select("_key", F.inline("_rare"))
    shape_of = F.least(F.lit(3), F.floor(F.length("word") / 5)) * 8 + F.conv(F.hex(F.substring("word", -1, 1)), 16, 10).cast("int") % 8 + CLASSES
    at = lambda values: F.element_at(F.lit([float(v) for v in values]), (shape_of + 1).cast("int"))
    found = rare.join(counts.withColumnRenamed("n", "count"), "word", "left")
    word_score = F.when(F.col("count").isNull(), at(new)).otherwise(F.log10((F.col("count") - DISCOUNT) / (at(tokens) + 1)))
    sums = found.groupBy("_key").agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("_known"),
        F.sum(F.col("n") * F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(float(total + distinct + 1)))).alias("_base"),
        F.sum(F.col("n") * word_score).alias("_model"))
    joined = read.join(sums, "_key", "left")
    part = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    results = {"n_tokens": F.col("n_tokens"), "n_known": part("_frequent", "_known"), "train_tokens": F.lit(int(total)).cast("long"),
               "base_score": part("_plain", "_base"), "score": part("_classes", "_model")}
    return joined.select(*[c for c in docs.columns if c not in results and c != "text"], *[v.alias(name) for name, v in results.items()])


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document from a model of those outside the held-out seventh."""
    docs = read_input(spark, folder, "documents").select("doc_id", held_out(folds=7).alias("held_out"), "text")
    return score_documents(docs, docs.where(~F.col("held_out")))
