"""Byte-pair encoding and decoding in batches of words.

The symbols of many words lie in one flat array.  Each merge round looks up
all neighbouring pairs by binary search in the sorted pair keys, merges every
word's lowest-ranked pair, and lets finished words go.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from gearwatch.llm.batches import WordTable, add_columns
from gearwatch.session import read_input

#: How the vocabulary's training split text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Coarser pieces that end where words end, so that a piece's encoding can be remembered.
CHUNKS = r" ?\S+|\s+(?!\S)|\s+"
#: A blank inside a longer gap: words may reach across it, so the text can't be cut at every blank.
WIDE_GAP = re.compile(r"\s (?:\s|\Z)")
NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary file, with or without marked word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        value = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.base = size
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.last = np.array([vocab[c + suffix] for c in letters], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.pieces = [b""] * size
        for token, i in vocab.items():
            if token not in self.special:
                ends = bool(suffix) and token.endswith(suffix)
                self.pieces[i] = bytes(value[c] for c in (token.removesuffix(suffix) if ends else token)) + b" " * ends
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.split, self.pieces_of = regex.compile(WORDS).findall, regex.compile(CHUNKS).findall
        self.outside = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = WordTable(self.encode_words)
        self.table = WordTable(lambda pieces: self.words.look_up([[p] if p in self.special else self.split(p) for p in pieces]))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words as one flat array, and the number of ids of each word."""
        raw = [b"" if w in self.special else w.encode() for w in words]
        sizes = np.array([len(r) for r in raw], dtype=np.int64)
        joined = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols, ends = self.inner[joined], np.cumsum(sizes)[sizes > 0] - 1
        symbols[ends] = self.last[joined[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        fixed = [(i, self.special[w]) for i, w in enumerate(words) if w in self.special]
        done_symbols = [np.array([t for _, t in fixed], dtype=np.int64)]
        done_owners = [np.array([i for i, _ in fixed], dtype=np.int64)]
        while len(symbols):
            key = symbols[:-1] * self.base + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.full(len(symbols), NONE)
            found = (self.keys[at] == key) & (owner[:-1] == owner[1:])
            rank[:-1][found] = self.ranks[at[found]]
            begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            runs = np.diff(np.append(begins, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), runs)
            finished = lowest == NONE
            if finished.any():
                done_symbols.append(symbols[finished])
                done_owners.append(owner[finished])
            here = (rank == lowest) & ~finished
            spots = np.flatnonzero(here)
            if not len(spots):
                break
            # In a run such as "aaa" the same pair overlaps itself: the first, third, ... merge.
            new_run = np.concatenate([[True], np.diff(spots) != 1])
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(spots)), 0))
            spots = spots[(np.arange(len(spots)) - run_start) % 2 == 0]
            symbols[spots] = self.merged[rank[spots]]
            stay = ~finished
            stay[spots + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        owners = np.concatenate(done_owners)
        order = np.argsort(owners, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(owners, minlength=len(words))

    def cut(self, text: str) -> list[str]:
        """The text's pieces; special tokens are pieces of their own."""
        if self.outside is None or "<|" not in text:
            return self.pieces_of(text) if "\0" in text or WIDE_GAP.search(text) else text.replace(" ", "\0 ").split("\0")
        return [p for part in self.outside.split(text) for p in ([part] if part in self.special else self.pieces_of(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One id array per text."""
        return self.table.encode_texts([self.cut(t) for t in texts])

    def decode(self, ids) -> str:
        """The text of an id sequence; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@functools.cache
def load_codec(vocabulary: str) -> BytePairCodec:
    """The codec of a vocabulary file; a Python worker loads it once and remembers words across tasks."""
    return BytePairCodec(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids`` (array of int), the text's encoding; a null or empty text has none."""
    return add_columns(docs, lambda: lambda texts, codec=load_codec(vocabulary): [codec.encode(texts)], "ids array<int>")


def encoding_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of both results."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def make():
        codec = load_codec(vocabulary)

        def digest(texts):
            ids = [a.tolist() for a in codec.encode(texts)]
            sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
            return [len(i) for i in ids], [sha(",".join(map(str, i))) for i in ids], [sha(codec.decode(i)) for i in ids]
        return digest

    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return add_columns(docs, make, "n_tokens long, ids_sha256 string, decoded_sha256 string").drop("text")
