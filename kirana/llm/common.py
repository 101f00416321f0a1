"""Shared pieces: staged tables on shared storage, and word hashes of whole texts.

Words are maximal runs without ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), so ``bytes.split`` finds the same
words in Python as ``WORD_BREAK`` does in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.session import work_dir

WORD_BREAK = r"[ \t-\r]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACE_BYTES = b" \t\n\v\f\r"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared working folder and read it back.

    Later steps then start from stored rows: lost executors cost no recompute
    from the source, and every reader sees the same rows.
    """
    return staged_for_now(df, name)[0]


def staged_for_now(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """The same table as ``staged`` gives, and a function that deletes it, to call when nothing reads it any more."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)

    def drop() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), drop


def in_slices(make: Callable[[Callable[[DataFrame, str], DataFrame]], DataFrame], name: str, slices: int = 2) -> tuple[DataFrame, Callable[[], None]]:
    """The table that ``make`` gives, built in several jobs one after the other, so that less is shuffled at a time.

    ``make`` gets a function that takes a table and a column, and returns the rows whose
    value in that column falls into the current slice.
    """
    made = [staged_for_now(make(lambda df, column, i=i: df.where(F.pmod(F.xxhash64(column), F.lit(slices)) == i)), name) for i in range(slices)]

    def drop() -> None:
        for _, drop_slice in made:
            drop_slice()

    return reduce(DataFrame.union, [table for table, _ in made]), drop


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def words_of(text: Column) -> Column:
    """Array of the words of ``text``; empty for NULL and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside higher-order functions a plain column expression is evaluated for
    every element; a lambda argument is evaluated once.
    """
    return F.transform(F.array(value), body)[0]


class WordHasher:
    """Vectorised 64-bit hashes of all words in a batch of texts.

    A word's hash is the polynomial of its bytes' random codes modulo 2**64,
    taken as a difference of prefix sums, then mixed. Cost is a few
    nanoseconds per byte and no Python object per word.

    separators: bytes that end a word; fold_case: A-Z count as a-z.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, separators: bytes = SPACE_BYTES, fold_case: bool = False, seed: int = 42):
        codes = np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        if fold_case:
            codes[65:91] = codes[97:123]
        self.codes = codes
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        self.codes[~self.is_word] = 0
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        with np.errstate(over="ignore"):
            steps = np.full(n, self.BASE, np.uint64)
            steps[0] = 1
            self.power = np.multiply.accumulate(steps)
            steps[1:] = pow(self.BASE, -1, 1 << 64)
            self.inverse = np.multiply.accumulate(steps)

    def spans(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
        """Starts and ends of all words in the joined texts, words per text, the joined bytes."""
        joined = b"\n".join(texts) + b"\n"
        inside = np.zeros(len(joined) + 1, np.int8)
        inside[1:] = self.is_word[np.frombuffer(joined, np.uint8)]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        counts = np.diff(np.searchsorted(starts, offsets))
        return starts, ends, counts, joined

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the number of words of each text."""
        starts, ends, counts, joined = self.spans(texts)
        return self.hashes(starts, ends, joined), counts

    def hashes(self, starts: np.ndarray, ends: np.ndarray, joined: bytes) -> np.ndarray:
        """Hashes of the words that ``spans`` found."""
        if len(joined) >= len(self.power):
            self._grow(2 * len(joined))
        with np.errstate(over="ignore"):
            sums = np.zeros(len(joined) + 1, np.uint64)
            np.cumsum(self.codes[np.frombuffer(joined, np.uint8)] * self.power[: len(joined)], out=sums[1:])
            return mixed((sums[ends] - sums[starts]) * self.inverse[starts])

    def runs(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Hash of every run of ``length`` consecutive words, by its first word's index."""
        n = len(hashes)
        if n < length:
            return np.zeros(0, np.uint64)
        if n >= len(self.power):
            self._grow(2 * n)
        with np.errstate(over="ignore"):
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(hashes * self.power[:n], out=sums[1:])
            return mixed((sums[length:] - sums[:-length]) * self.inverse[: n - length + 1])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all bits."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each different value's first occurrence, and every value's number among them."""
    codes, found = pd.factorize(values)
    first = np.zeros(len(found), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return first, codes


def ordered(keys: np.ndarray) -> np.ndarray:
    """The indexes that sort ``keys``, which are evenly spread hashes.

    Sorting values is many times faster than sorting indexes by them, so each index takes
    the place of its key's last bits. Few keys differ in these alone; they are put right after.
    """
    bits = np.uint64(len(keys).bit_length())
    order = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    order = (order & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    found = keys[order]
    return order if (found[1:] >= found[:-1]).all() else order[np.argsort(found, kind="stable")]


def tallied(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The index of one occurrence of each different key, and the number of all, or the sum of their ``n``."""
    order = ordered(keys)
    found = keys[order]
    starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(keys)])
    return order[starts], np.diff(np.append(starts, len(keys))) if n is None else np.add.reduceat(n[order], starts)


def slices(texts: Iterable[bytes], most: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``most`` bytes together, with the index of the first."""
    part: list[bytes] = []
    first = size = 0
    for i, t in enumerate(texts):
        if part and size + len(t) > most:
            yield first, part
            part, first, size = [], i, 0
        part.append(t)
        size += len(t)
    if part:
        yield first, part


def utf8(column) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; NULL counts as empty."""
    return [t or b"" for t in column.cast("binary").to_pylist()]
