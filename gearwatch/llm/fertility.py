"""Quality rules from how a public vocabulary breaks a text up.

Prose that a vocabulary was made for gives long tokens, few single bytes of
split characters and a wide spread of tokens.  Symbol noise and shouting give
short tokens; loops give few different ones.  Each script has its own band.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from gearwatch.llm.batches import add_columns
from gearwatch.llm.byte_pairs import WORDS
from gearwatch.session import read_input

#: Per script: least and most characters per token, largest share of single-byte fallbacks,
#: least token entropy as a share of the most that the text's length allows.
BANDS = {
    "latin": (1.6, 8.0, 0.10, 0.6),
    "cyrillic_greek": (1.0, 8.0, 0.30, 0.55),
    "other": (0.3, 8.0, 0.90, 0.45),
}
#: Texts with fewer tokens say too little about their fertility and are kept.
LEAST_TOKENS = 30
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
            "kept boolean, chars_per_token double, byte_share double, token_entropy double, script string")
KEPT = 6
#: The encoder's pattern overflows on gaps of about a million blanks, so longer ones are encoded in parts.
LONG_GAP = re.compile(r"\s{100000}")
SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in some ``window``-word run found at least twice in the text."""
    if len(words) <= window:
        return 0
    index: dict = {}
    codes = np.array([index.setdefault(w, len(index)) for w in words], dtype=np.int64)
    # Only starts whose shorter run occurs again can start a repeated longer one.
    starts = np.arange(len(words) - window + 1)
    runs = codes[starts]
    for step in range(1, window):
        runs = np.unique(runs * len(index) + codes[starts + step], return_inverse=True)[1]
        again = np.bincount(runs)[runs] > 1
        starts, runs = starts[again], runs[again]
        if not len(starts):
            return 0
    covered = np.zeros(len(words), dtype=bool)
    for step in range(window):
        covered[starts + step] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def script_of(text: str) -> str:
    """The script most letters belong to, by code point range."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    latin = int((((points | 32) >= 97) & ((points | 32) <= 122)).sum() + ((points >= 0xC0) & (points < 0x250)).sum())
    greek = int(((points >= 0x370) & (points < 0x530)).sum())
    other = int((points >= 0x530).sum() - ((points >= 0x2000) & (points < 0x2E00)).sum())
    return ("latin", "cyrillic_greek", "other")[int(np.argmax([latin, greek, other]))]


def load_ranks(path: str) -> dict[bytes, int]:
    """A rank file's tokens: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@functools.cache
def load_encoding(vocabulary: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A rank file's encoder, and which ids are single bytes of a split character."""
    ranks = load_ranks(vocabulary)
    broken = np.zeros(max(ranks.values()) + 1, dtype=bool)
    for token, rank in ranks.items():
        broken[rank] = len(token) == 1 and token[0] > 127
    return tiktoken.Encoding("fertility", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), broken


def rule_maker(vocabulary: str, bands: dict = BANDS):
    """A function for tasks that measures texts and judges them by ``bands``."""

    def make():
        encoding, broken = load_encoding(vocabulary)

        def measure(texts):
            rows = []
            for text in texts:
                cuts = [0, *(gap.end() for gap in LONG_GAP.finditer(text)), len(text)]
                ids = np.array([i for part in itertools.pairwise(cuts) for i in encoding.encode_ordinary(text[slice(*part)])], dtype=np.int64)
                raw = text.encode()
                words = raw.split()
                n, n_repeat = len(words), repeated_words(words)
                failed = n < 10 or 100 * n_repeat > 20 * n
                counts = np.unique(ids, return_counts=True)[1]
                share = counts / max(1, len(ids))
                entropy = float(-(share * np.log2(share)).sum()) if len(ids) else 0.0
                fertility = len(text) / len(ids) if len(ids) else 0.0
                split_bytes = float(broken[ids].mean()) if len(ids) else 0.0
                script = script_of(text)
                low, high, most_bytes, spread = bands[script]
                # Long texts repeat common words, so entropy levels off at about ten bits.
                reach = min(10.0, np.log2(max(2, len(ids))))
                fine = len(ids) < LEAST_TOKENS or (low <= fertility <= high and split_bytes <= most_bytes and entropy >= spread * reach)
                rows.append((n, len(b"".join(words).decode()), len(raw) - len(raw.translate(None, SYMBOLS)), repeated_lines(raw),
                             n_repeat, failed, bool(fine and not failed), fertility, split_bytes, entropy, script))
            return list(zip(*rows))
        return measure
    return make


def multilingual_ranks() -> str:
    """The rank file for many languages in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def judge_documents(docs: DataFrame, vocabulary: str | None = None, bands: dict = BANDS) -> DataFrame:
    """Add the measures and ``kept``; an empty text fails the word count."""
    return add_columns(docs, rule_maker(vocabulary or multilingual_ranks(), bands), MEASURES)


def keep_documents(docs: DataFrame, vocabulary: str | None = None, bands: dict = BANDS) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    return add_columns(docs, rule_maker(vocabulary or multilingual_ranks(), bands), MEASURES, keep=lambda *m: m[KEPT])


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(read_input(spark, folder, "documents").select("doc_id", "text")).drop("text")
