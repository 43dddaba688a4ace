"""Words of many texts at once, as NumPy arrays over one Arrow buffer.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; ``A-Z`` is lower-cased.  Texts arrive as Arrow string
columns, whose bytes already lie in one buffer, so finding, hashing and
counting words takes a few array passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Texts are taken in runs of about this many bytes, which bounds a task's arrays.
RUN_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def in_fold(doc_id: str, fold: int) -> Column:
    """Whether ``crc32`` of the id's text leaves remainder ``fold`` when divided by five."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == fold


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: int) -> DataFrame:
    """``(doc_id, text, label)`` of the labelled documents outside the held-out fold."""
    known = labels.filter(~in_fold("doc_id", held_out) & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.min(label).alias(label))
    return docs.select("doc_id", "text").join(known, "doc_id").select("doc_id", "text", label)


def draw(doc_id: str) -> Column:
    """A number from 0 to 1 drawn for a document, whatever its text, so that copies are drawn one by one."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 11) / F.lit(float(2**53))


def plain(text: str) -> Column:
    """The text in lower case with punctuation blanked, so that neither hides a copy."""
    return F.regexp_replace(F.lower(text), r"\p{Punct}+", " ").alias(text)


def runs(batch: pa.RecordBatch, column: str, size: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive batches with about ``size`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset at which each begins (one more at the end); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash step and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            steps = np.full(max(n, RUN_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, equal for equal bytes wherever they stand.

    ``sums`` takes what ``running_sums(data)`` returned, where spans of one
    buffer are hashed several times.
    """
    return mix(span_sums(data, starts, ends, sums) + (ends - starts).astype(np.uint64))


def span_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """What ``span_hashes`` spreads: equal for equal bytes, but alike for spans that are."""
    sums = running_sums(data) if sums is None else sums
    return (sums[ends] - sums[starts]) * _power(len(data) + 1)[1][starts]


def running_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


@dataclass
class Words:
    """All words of some texts: where each starts and ends in ``data``, and its text's number."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # number of the first word of each text, and the total

    @classmethod
    def of(cls, texts: pa.Array, blank: np.ndarray = BLANK) -> "Words":
        raw, offsets = text_buffer(texts)
        data = LOWER[raw]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~blank[data]
        opens = inside[1:] & ~inside[:-1]
        closes = ~inside[1:] & inside[:-1]
        # a word also ends where its text ends
        edges = offsets[1:-1]
        split = edges[inside[edges] & inside[edges + 1]]
        opens[split] = True
        closes[split] = True
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word; equal words have equal hashes wherever they stand."""
        return span_hashes(self.data, self.starts, self.ends)

    def joined(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words with one blank after each, and the new starts and ends."""
        size = self.ends - self.starts
        ends = np.cumsum(size + 1) - 1
        starts = ends - size
        keep = np.zeros(len(self.data) + 1, np.int8)
        keep[self.starts] += 1
        keep[self.ends] -= 1
        out = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
        gaps = np.ones(len(out), dtype=bool)
        gaps[ends] = False
        out[gaps] = self.data[np.cumsum(keep[:-1], dtype=np.int8).astype(bool)]
        return out, starts, ends
