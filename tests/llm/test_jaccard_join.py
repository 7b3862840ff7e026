import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearwatch.llm.jaccard_join import (
    BUCKETS, Shingles, bits_apart, first_meeting, join_keys, lists_in_order, shingle_commonness, similar_documents, wide_sketch,
)


def brute_force(rows, width, percent):
    """Components by comparing all pairs."""
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    sets = [(i, shingles(t)) for i, t in rows]
    name = {i: i for i, _ in rows}
    changed = True
    links = [(i, j) for i, a in sets for j, b in sets if i < j and a and b and 100 * len(a & b) >= percent * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            low = min(name[i], name[j])
            changed |= name[i] != low or name[j] != low
            name[i] = name[j] = low
    return {i: (len(s), name[i]) for i, s in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_same_components_as_all_pairs(spark, width, percent):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "one", "one two", "one two three"]
    for size in [8, 11, 12, 18, 19, 20, 21, 22, 40, 60, 150, 400]:
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for edits in [0, 0, 1, 1, 1, 1, 2, 2, 3, 5, 8]:
            copy = list(base)
            for _ in range(edits):
                action, at = rng.randrange(3), rng.choice([0, len(copy) - 1, rng.randrange(len(copy))])
                if action == 0:
                    copy[at] = f"x{rng.randrange(10**6)}"
                elif action == 1:
                    copy.insert(at, "y")
                elif len(copy) > 2:
                    del copy[at]
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, width, percent)


def test_template_pages_do_not_meet():
    """Pages that share 300 shingles and have 40 own ones are too different to link, so no list may hold many of them."""
    rng, shingles = random.Random(6), Shingles(1)
    template = [f"t{i}" for i in range(300)]
    pages = [shingles.of(" ".join(template + [f"w{rng.randrange(10**9)}" for _ in range(40)]).encode()) for _ in range(200)]
    commonness = np.zeros(BUCKETS, dtype=np.uint8)
    commonness[(shingles.of(" ".join(template).encode()) % np.uint64(BUCKETS)).astype(int)] = 30
    keys = np.concatenate([join_keys(page, commonness, 90)[0] for page in pages])
    assert np.unique(keys, return_counts=True)[1].max() < 10


def test_texts_of_one_shingle_share_no_list():
    """They link only if they are equal, so thousands of them must not meet in one list."""
    keys = [join_keys(Shingles(5).of(text), np.zeros(BUCKETS, dtype=np.uint8), 80)[0] for text in (b"one", b"two", b"three four")]
    assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys)) == 3


def test_members_of_the_same_lists_meet_once(spark):
    """Three texts in 50 lists, one of them missing from list 30, are three pairs, of which two meet again after the gap."""
    rows = [(text, key, key < 40) for text in (1, 2, 3) for key in range(50) if (text, key) != (3, 30)]
    member = lists_in_order(spark.createDataFrame(rows, "short long, key long, near boolean")).select("short", F.inline("places"))
    assert {(r.short, r.key, r.near) for r in member.collect()} == set(rows)
    one, other = (member.toDF(f"short_{x}", "key", f"near_{x}", f"before_{x}") for x in "ab")
    met = one.join(other, "key").where(F.col("short_a") < F.col("short_b")).where(first_meeting("before_a", "before_b"))
    assert sorted((r.short_a, r.short_b, r.key) for r in met.collect()) == [(1, 2, 0), (1, 3, 0), (1, 3, 31), (2, 3, 0), (2, 3, 31)]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_wide_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(2)
    for size, other in [(0, 5), (3, 3), (300, 290), (1000, 1030), (5000, 5100), (5000, 900)]:
        pool = rng.integers(0, 2**63, size=size + other, dtype=np.uint64)
        one, two = pool[:size], pool[size // 10:size // 10 + other]
        apart = len(np.setxor1d(one, two))
        found = bits_apart(wide_sketch(one), wide_sketch(two))
        assert found <= apart
        # Sets of very different sizes, which can't link anyway, are compared at the smaller one's size.
        assert found >= apart * 0.4 - 10 or other == 900


def test_commonness_counts_every_text(spark):
    texts = spark.createDataFrame([("a b c",)] * 8 + [("d e f",), (None,)], "text string")
    commonness = shingle_commonness(texts.repartition(3), 3)
    place = lambda text: int(Shingles(3).of(text)[0] % np.uint64(BUCKETS))
    assert commonness[place(b"a b c")] == 12 and commonness.sum() == 12
