"""Mined phrases against a plain count of every phrase."""

import re
from collections import Counter, defaultdict

import pytest

from gearwatch.llm.phrases import collocations, mine_phrases


def plain(rows, at_least, within, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        longest = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longest[p[i:i + size]] = max(longest[p[i:i + size]], a)
        for p, a in candidates.items():
            if p in longest and 100 * longest[p] >= within * a:
                continue
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_equals_a_plain_count(spark, data_dir, folder):
    rows = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("lang", "text").collect()
    got = sorted(map(tuple, collocations(spark, f"{data_dir}/{folder}").collect()))
    assert got and got == plain(rows, 30, 80, 2000)


def test_odd_texts(spark):
    rows = [(None, None), ("en", ""), ("en", "\x1c\x00 a\tB a b, a b"), (None, "a b a b\x0ba b"), ("en", "é B é b"), ("x", " ,. "),
            ("en", "a b c d a b c d a b c d"), ("en", "a b c d a b c d a b c d"), ("en", "\xa0a b \U0001f600 b")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS state", "3 AS score")
    got = sorted(map(tuple, mine_phrases(docs, 2, 80, 3).collect()))
    assert got == plain(rows, 2, 80, 3)


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
