"""Words of a text, and 64-bit hashes of them, for code that runs inside tasks.

Texts arrive as UTF-8 bytes. ``bytes.lower`` changes A-Z only and ``bytes.split`` cuts at space,
tab, line feed, vertical tab, form feed and carriage return only, whatever the language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Distinct words whose hashes a task keeps; the memory is emptied when it is full.
KEPT_WORDS = 400_000


def utf8(column: str) -> Column:
    """The column's text as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


class WordHashes(dict):
    """Hash of each word, computed once while it is kept."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def held_out(column: str, parts: int, part: int) -> Column:
    """Whether the CRC-32 of an id, written as text, leaves remainder ``part`` by ``parts``."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % parts == part


def slices(batches: Iterable[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in parts of about ``most`` bytes of text in their last column.

    Words held as objects take many times the memory of their text, so parts are kept small.
    """
    for batch in batches:
        sizes = np.cumsum([len(text.as_buffer()) for text in batch.column(batch.num_columns - 1)])
        first = 0
        while first < batch.num_rows:
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + most, "right")))
            yield batch.slice(first, last - first)
            first = last
