"""Quality rules against plain counts, on long gaps and on texts that a band rejects."""

import re

from gearwatch.llm.fertility import judge_documents, keep_documents, quality_rules


def plain(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, covered = set(), set()
    twice = {w for w in windows if w in seen or seen.add(w)}
    for i, w in enumerate(windows):
        if w in twice:
            covered.update(range(i, i + 5))
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_base_counts_of_whole_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        texts = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()
        got = quality_rules(spark, f"{data_dir}/{folder}")
        assert got.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
        assert sorted(tuple(r)[:7] for r in got.collect()) == sorted((r["doc_id"], *plain(r["text"])) for r in texts)


def test_long_gaps_and_odd_rows(spark):
    prose = "The quick brown fox jumps over the lazy dog while nine more animals watch from afar"
    texts = [prose + " " * 2_000_000 + prose[:20], prose + "\n" * 2_000_000, prose, None, "", "\x1c \x00"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 AS kept", "2 AS script")
    got = {r["doc_id"]: r for r in judge_documents(docs).drop("text").collect()}
    assert [got[i]["n_words"] for i in range(6)] == [20, 16, 16, 0, 0, 2]
    # The first two are almost nothing but gap, so their tokens are too short and all alike.
    assert [got[i]["kept"] for i in range(6)] == [False, False, True, False, False, False]
    assert [r["doc_id"] for r in keep_documents(docs).drop("text").collect()] == [2]
    assert judge_documents(docs.limit(0)).count() == 0


def test_bands_reject_what_prose_never_looks_like(spark):
    # Made up for the test: letters dealt out at random, as in keys or encoded files.
    noise = " ".join("xqzvkjwq"[i % 7:] + "QZ#"[i % 3] + str(i * 7919 % 97) + "~^"[i % 2] for i in range(200))
    row = judge_documents(spark.createDataFrame([(noise,)], "text string")).first()
    assert not row["base_failed"] and not row["kept"] and row["chars_per_token"] < 1.6
