import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gearwatch.llm import byte_pairs, class_lm, fertility, licences, neighbours, order_minhash, packing, secrets, toxicity

ODD_TEXTS = [None, "", " \n\t", "one", "é́ 'S 5's İ! Σς ǅ", "x<|endoftext|>y", "日本語 😀 مرحبا", "z" * 3000, "same words here " * 300]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts with nulls, repeats and columns named like results."""
    rows = [(i % 7, t, "mine", 5) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score int")


def mixed(seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(["a", "B", "'", "'s", "!", " ", "é", "1", "٣", "́", "\n", "中", ".", "the"]) for _ in range(80)) for _ in range(200)]


def test_codec_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, other = byte_pairs.BytePairCodec(path), Tokenizer.from_file(path)
    texts = [t or "" for t in ODD_TEXTS] + mixed(1)
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == other.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_pieces_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    other, texts = Tokenizer.from_file(path), [t or "" for t in ODD_TEXTS] + mixed(2)
    for text, pieces in zip(texts, packing.piece_maker(path)()(texts)[0]):
        ids = np.array(other.encode(text, add_special_tokens=False).ids + [1], "<u4")
        assert [(p["start"], p["ids_crc32"]) for p in pieces] == [(k, zlib.crc32(ids[k:k + 4096].tobytes())) for k in range(0, len(ids), 4096)]


def test_packing_fills_sequences_without_gaps(spark):
    rng = random.Random(4)
    rows = [(i, 0, 0, rng.choice([100, 100, 37, 60, 1, rng.randrange(1, 101)]), i % 5) for i in range(3000)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long"), 100).collect()
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 100
    assert sorted(r.doc_id for r in placed) == list(range(3000))
    assert len(sequences) <= 1.02 * sum(r[3] for r in rows) / 100 + 1


def test_secrets_equal_regular_expressions():
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def expected(text):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        return [(s, e, r) for s, r, e in sorted(found)]
    # Random strings made up for the test; none is a real credential.
    rng, scanner = random.Random(1), secrets.SecretScanner()
    bits = ["token", "secret", "API_KEY", "=", ":", " ", "'", '"', "abc", "abcdef0123456789abcdef012", "AKIA", "ABCDEFGHIJ0123456789", "é", "\n"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(14)))
        assert [s for s in scanner.scan(text) if s[2] < 3] == expected(text)


def test_no_part_of_a_private_key_stays(spark):
    # Random letters made up for the test; none is a real key.
    rng = random.Random(4)
    lines = ["".join(rng.choice(secrets.WORD + "+/") for _ in range(n)) for n in (64, 64, 64, 23)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    whole = ["\n".join([begin, *lines, end]), "\r\n  ".join([begin, *lines, end]), "\\n".join([begin, *lines, end]), " ".join([begin, *lines, end]),
             begin + "\n" + fields + "\n".join([*lines, end]), "\n".join([begin, *lines, end]).replace("KEY", "KEY BLOCK").replace("RSA", "PGP")]
    cut = ["\n".join([begin, *lines]), begin + "\n" + fields + "\n".join(lines), "\n".join([begin, *lines[:3], lines[3][:5]])]
    texts = [f"é before {key}\nbetween {key} after" for key in whole] + [f"é before {key}" for key in cut] + [f"{begin} starts a key"]
    masked = [r.text for r in secrets.mask_secrets(spark.createDataFrame(list(enumerate(texts)), "i int, text string")).orderBy("i").collect()]
    assert masked == ["é before [secret]\nbetween [secret] after"] * len(whole) + ["é before [secret]"] * len(cut) + ["[secret] starts a key"]


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(2)
    for size in [0, 4, 5, 6, 30, 200]:
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(size)]
        runs = [tuple(words[i:i + 5]) for i in range(size - 4)]
        assert fertility.repeated_words(words) == len({i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(5)})


def test_fingerprints_follow_edits(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(500)}" for _ in range(600)]
    small, swapped = words[:300] + [f"n{i}" for i in range(20)] + words[320:], words[300:] + words[:300]
    texts = [words, words, small, swapped, [f"v{i}" for i in range(600)], []]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "i int, text string")
    prints = order_minhash.fingerprint_documents(df)
    first = prints.where("i = 0").select(F.col("fingerprint").alias("first"))
    near = [r.n for r in prints.join(F.broadcast(first)).orderBy("i").select(order_minhash.likeness(F.col("fingerprint"), F.col("first")).alias("n")).collect()]
    assert near[0] == near[1] == 1 and near[1] > near[2] > 0.7 and near[2] > near[3] > near[4] and near[4] == near[5] == 0


def test_odd_rows_have_defined_results(spark, odd):
    judged = fertility.judge_documents(odd).collect()
    assert len(judged) == 18 and all(r.kept is False for r in judged if not (r.text or "").strip())
    assert fertility.keep_documents(odd).columns == odd.columns
    masked = secrets.mask_secrets(odd)
    assert masked.columns == odd.columns and sorted(map(str, masked.toPandas().text)) == sorted(map(str, odd.toPandas().text))
    scored = class_lm.score_documents(odd, odd).collect()
    assert len(scored) == 18 and all(math.isfinite(r.score) and r.score < 0 and r.n_known == r.n_tokens for r in scored)
    assert list(scored[0].asDict()) == ["doc_id", "kept", "n_tokens", "n_known", "train_tokens", "base_score", "score"] and len(scored[0]) == 7
    assert packing.pack_documents(odd).where("piece = 0").count() == 18
    for empty in (fertility.judge_documents(odd.limit(0)), class_lm.score_documents(odd.limit(0), odd.limit(0)), packing.pack_documents(odd.limit(0))):
        assert empty.count() == 0


def test_licences_come_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "words"), ("a/b/y.txt", None), ("a/b/c/COPYING", "Licensed under the Apache License, Version 2.0."),
             ("a/b/c/d/z.txt", ""), ("e/w.txt", "words"), (None, "words"), ("a/own.txt", "This work is licensed under the GNU General Public License, version 3.")]
    found = {r.path: (r.licence, r.licence_from) for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "file"), "a/x.txt": ("MIT", "a"), "a/b/y.txt": ("MIT", "a"), "a/b/c/COPYING": ("Apache-2.0", "file"),
                     "a/b/c/d/z.txt": ("Apache-2.0", "a/b/c"), "e/w.txt": (None, None), None: (None, None), "a/own.txt": ("GPL-3.0", "file")}


@pytest.mark.parametrize("scores, label", [(neighbours.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, sf_mid, scores, label):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", label)
    held = scores(spark, sf_mid).where("held_out").join(labels, "doc_id")
    assert held.where(F.col("predicted") == F.col(label)).count() >= 0.9 * held.count() > 0


def test_class_model_beats_word_frequencies(spark, sf_mid):
    sums = class_lm.language_scores(spark, sf_mid).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_most_tokens_have_exchanged_classes(spark, sf_mid):
    texts = spark.read.parquet(f"{sf_mid}/documents.parquet").select("text")
    counts = class_lm.word_counts(texts).checkpoint()
    top = class_lm.frequent_words(counts)
    known = class_lm.learn_classes(texts, [w for w, _ in top])
    assert sum(n for w, n in top if w in known) > 0.8 * counts.agg(F.sum("n")).first()[0]


def test_frequent_words_are_the_most_frequent(spark):
    counts = spark.createDataFrame([(bytes([97 + i]), n) for i, n in enumerate([9, 1, 5, 5, 1, 7, 1])], "word binary, n long")
    assert class_lm.frequent_words(counts, 7) == [(b"a", 9), (b"f", 7), (b"c", 5), (b"d", 5), (b"b", 1), (b"e", 1), (b"g", 1)]
    assert class_lm.frequent_words(counts, 6) == [(b"a", 9), (b"f", 7), (b"c", 5), (b"d", 5)]


def test_class_gains_equal_the_change_in_likelihood():
    rng = np.random.default_rng(5)
    table, right, left, own = rng.integers(0, 9, (6, 6)).astype(float), rng.integers(0, 4, 6).astype(float), rng.integers(0, 4, 6).astype(float), 2.0
    gain = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
    likelihood = lambda t: gain(t) - gain(t.sum(axis=0)) - gain(t.sum(axis=1))
    changes = []
    for k in range(6):
        joined = table.copy()
        joined[k] += right
        joined[:, k] += left
        joined[k, k] += own
        # Pairs with other classes that the word takes part in count for every class alike.
        changes.append(likelihood(joined))
    differences = np.array(changes) - class_lm.class_gains(table, right, left, own)
    assert np.allclose(differences, differences[0])


@pytest.mark.parametrize("held", [3, 100_000])
def test_neighbour_counts_equal_a_plain_count(spark, monkeypatch, held):
    monkeypatch.setattr(class_lm, "HELD_TOKENS", held)
    texts = ["a b a", "", None, "c a a b", "b"] * 5
    codes = {b"a": 0, b"b": 1, class_lm.END: 2}
    shape = class_lm.WordClasses(codes)[b"c"]
    for known, rest in ((codes, -1), (class_lm.WordClasses(codes), shape)):
        want = np.zeros((shape + 1, shape + 1))
        for text in texts:
            ids = [2, *(codes.get(w.encode(), rest) for w in (text or "").split()), 2]
            for pair in zip(ids, ids[1:]):
                want[pair] += min(pair) >= 0
        got = class_lm._bigrams(spark.createDataFrame([(t,) for t in texts], "text string"), known, shape + 1)
        assert (got == want).all()
