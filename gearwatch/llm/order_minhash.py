"""Order MinHash fingerprints of texts, from built-in column functions only.

A text's k-mers are runs of ``K`` neighbouring words (long words are cut into
pieces, so text without blanks works too).  Each k-mer is numbered by its
occurrence and hashed; the hashes' residues deal the k-mers out to ``ORDERS``
independent orders.  In each order the ``TUPLE`` smallest are kept, put back in
text order and hashed together.  Moving words changes that hash even where the
set of words stays the same, so equal entries speak for a small edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 2
ORDERS = 64
TUPLE = 2
#: Bits of a packed entry that hold the position; a text may have 2**24 words.
PLACE_BITS = 24
ABSENT = "-" * 8


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _numbered(sorted_kmers: Column) -> Column:
    """Packed (order, hash, position) entries of k-mers sorted by (k-mer, position)."""
    size = F.size(sorted_kmers)
    kmer = lambda i: F.shiftright(F.get(sorted_kmers, i), PLACE_BITS)
    first = F.filter(F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | (kmer(i) != kmer(i - 1)))

    def entries(starts):
        def run(start, nth):
            end = F.coalesce(F.get(starts, nth + 1), size)
            return F.transform(F.sequence(start, end - 1), lambda i: F.shiftleft(F.xxhash64(kmer(i), i - start), PLACE_BITS).bitwiseOR(
                F.get(sorted_kmers, i).bitwiseAND((1 << PLACE_BITS) - 1)))
        return F.flatten(F.transform(starts, run))

    return _let(first, entries)


def fingerprint(text: Column) -> Column:
    """``ORDERS`` hexadecimal numbers of eight digits; an order without k-mers has dashes.

    A null or empty text has only dashes.  A text of one word has one k-mer.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S{1,16}"), F.lit(0))

    def kmers(hashes):
        last = F.greatest(F.size(hashes) - K, F.lit(0))
        return F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftleft(
            F.xxhash64(*[F.get(hashes, i + j) for j in range(K)]), PLACE_BITS).bitwiseOR(i.cast("long"))))

    def signature(entries):
        # Sorted entries of one order lie together: its number is the hash's highest bits.
        shift = 64 - (ORDERS.bit_length() - 1)
        order = lambda i: F.shiftrightunsigned(F.get(entries, i), shift)
        starts = F.filter(F.sequence(F.lit(0), F.size(entries) - 1), lambda i: (i == 0) | (order(i) != order(i - 1)))

        def entry(i):
            mask = (1 << PLACE_BITS) - 1
            chosen = F.filter(F.transform(F.sequence(i, i + TUPLE - 1), lambda j: F.when(order(j) == order(i), F.get(entries, j))), lambda e: e.isNotNull())
            in_text = F.array_sort(F.transform(chosen, lambda e: F.struct(e.bitwiseAND(mask).alias("at"), F.shiftright(e, PLACE_BITS).alias("hash"))))
            mixed = F.aggregate(in_text, F.lit(17).cast("long"), lambda h, e: F.xxhash64(h, e["hash"]))
            return F.struct(order(i).alias("order"), F.lpad(F.lower(F.hex(F.shiftrightunsigned(mixed, 32))), 8, "0").alias("value"))

        found = F.map_from_entries(F.transform(starts, entry))
        return _let(found, lambda m: F.array_join(F.transform(F.sequence(F.lit(0).cast("long"), F.lit(ORDERS - 1).cast("long")),
                                                              lambda o: F.coalesce(F.element_at(m, o), F.lit(ABSENT))), ""))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    full = _let(hashed, lambda h: _let(kmers(h), lambda k: _let(F.sort_array(_numbered(k)), signature)))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\S"), full).otherwise(F.lit(ABSENT * ORDERS))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal entries among those that either fingerprint has; 1 for two empty texts."""
    part = lambda c, i: F.substring(c, i * 8 + 1, 8)
    places = F.sequence(F.lit(0), F.lit(ORDERS - 1))
    used = F.size(F.filter(places, lambda i: (part(one, i) != ABSENT) | (part(other, i) != ABSENT)))
    same = F.size(F.filter(places, lambda i: (part(one, i) == part(other, i)) & (part(one, i) != ABSENT)))
    return F.when(used == 0, F.lit(1.0)).otherwise(same / used)


def fingerprint_documents(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column."""
    return docs.withColumn(name, fingerprint(F.col(text)))
