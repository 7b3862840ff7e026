"""Run vectorised text functions inside Spark tasks and keep word look-ups bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Characters of text that are split into words at once; bounds a task's memory.
CHUNK_CHARS = 2_000_000
#: Distinct words whose encoding a worker remembers before it starts afresh.
CACHED_WORDS = 500_000


def chunks(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``limit`` characters; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


def add_columns(df: DataFrame, make: Callable[[], Callable], fields: str, keep: Callable | None = None,
                text: str = "text") -> DataFrame:
    """Append columns computed from the text column, chunk by chunk.

    ``make()`` runs once per task and returns a function from a list of
    texts to one sequence per field.  With ``keep``, a function of those
    sequences to a boolean array, only the rows it marks are returned, with
    their original columns.
    """
    added = StructType.fromDDL(fields)
    names = [f.name for f in added]
    base = df if keep else df.drop(*[n for n in names if n != text])
    schema = StructType(base.schema.fields + ([] if keep else added.fields))
    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches):
        measure = make()
        for batch in batches:
            at = 0
            texts = [t or "" for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            for part in chunks(texts):
                rows = batch.slice(at, len(part))
                at += len(part)
                values = measure(part)
                if keep:
                    yield rows.filter(pa.array(np.asarray(keep(*values), dtype=bool)))
                else:
                    columns = [pa.array(v, type=t) for v, t in zip(values, types)]
                    yield pa.RecordBatch.from_arrays([*rows.columns, *columns], names=[*rows.schema.names, *names])

    return base.mapInArrow(run, schema)


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Flat positions of the runs that begin at ``starts`` and have ``lengths``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class Numbering(dict):
    """Numbers its keys in the order they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class WordTable:
    """Encodings of words, computed once per distinct word.

    ``encode`` maps a list of words to a flat id array and each word's length.
    """

    def __init__(self, encode: Callable):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.index = Numbering()
        self.ids = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int64)
        self.starts = np.zeros(0, dtype=np.int64)

    def look_up(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' ids as one flat array, and how many ids each text has."""
        if len(self.index) > CACHED_WORDS:
            self._clear()
        known = len(self.index)
        codes = np.fromiter(map(self.index.__getitem__, chain.from_iterable(texts)), dtype=np.int64)
        if len(self.index) > known:
            ids, lengths = self.encode(list(self.index)[known:])
            self.ids = np.concatenate([self.ids, ids])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.starts = np.cumsum(self.lengths) - self.lengths
        taken = self.lengths[codes]
        flat = self.ids[ragged_take(self.starts[codes], taken)]
        word_ends = np.cumsum([len(words) for words in texts], dtype=np.int64)
        return flat, np.diff(np.concatenate([[0], np.cumsum(taken)])[word_ends], prepend=0).astype(np.int64)

    def encode_texts(self, texts: list[list]) -> list[np.ndarray]:
        """One id array per text."""
        flat, sizes = self.look_up(texts)
        return np.split(flat, np.cumsum(sizes)[:-1]) if len(sizes) else []
