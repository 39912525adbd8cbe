"""Quality rules: reject texts that compress too well (repetition) or hardly at all (noise).

Every text is compressed with zstandard, once as a whole and once in overlapping chunks. The compressed share of the
whole shows repetition at any distance; the best and worst chunk show a repetitive or random part inside an
otherwise ordinary text. Short texts compress worse than long ones, so the allowed band depends on the length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.words import Texts, slices, window_hashes, window_starts

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
CHUNK_BYTES = 4096
#: Chunks start this far apart, so that a bad part of about a chunk's size nearly fills one wherever it stands.
CHUNK_STEP = 1024

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Band:
    """Limits of compressed size / size for texts of at least `min_bytes` bytes."""

    min_bytes: int
    lowest: float
    highest: float
    lowest_chunk: float
    highest_chunk: float


#: From 1,500 bytes on the upper limits lie between the densest clean text, which is Chinese (0.75, 0.71 and 0.65 at 1,500,
#: 2,000 and 4,096 bytes), and wrapped base64 (0.78, 0.77 and 0.76); random printable ASCII is above both. In shorter
#: texts the two overlap, so the limits there only reject what no clean text reaches.
BANDS = (
    Band(0, 0.0, 9.0, 0.0, 9.0),
    Band(200, 0.30, 0.98, 0.0, 9.0),
    Band(1_000, 0.25, 0.85, 0.0, 9.0),
    Band(1_500, 0.25, 0.77, 0.0, 9.0),
    Band(2_000, 0.25, 0.745, 0.0, 9.0),
    Band(4_096, 0.20, 0.72, 0.20, 0.71),
)

REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "ratio double, lowest_chunk_ratio double, highest_chunk_ratio double, kept boolean"
)


def _repeats(texts: Texts) -> np.ndarray:
    words = texts.word_hashes()
    starts, owner = window_starts(texts.first, REPEAT_WINDOW)
    covered = np.zeros(len(words) + 1, np.int64)
    if len(starts):
        keys = window_hashes(words, REPEAT_WINDOW)[starts] + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        found = np.zeros(len(keys), bool)
        found[order[1:][same]] = found[order[:-1][same]] = True
        np.add.at(covered, starts[found], 1)
        np.add.at(covered, starts[found] + REPEAT_WINDOW, -1)
    sums = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))
    return np.diff(sums[texts.first])


def _repeated_lines(texts: Texts) -> np.ndarray:
    breaks = np.flatnonzero(texts.bytes == 10)
    starts = np.unique(np.concatenate((texts.offsets[:-1], breaks + 1)))
    starts = starts[starts < len(texts.bytes)]
    owner = np.searchsorted(texts.offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(texts.bytes))[np.searchsorted(breaks, starts)], texts.offsets[owner + 1])
    worded = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    pairs = np.stack((owner.astype(np.uint64), texts.spans_hash(starts, ends)), axis=1)
    distinct = np.unique(pairs, axis=0)[:, 0].astype(np.int64) if len(pairs) else owner
    return np.bincount(owner, minlength=texts.count) - np.bincount(distinct, minlength=texts.count)


def _ratios(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compressed share of each whole text, and of its lowest and highest chunk (of the whole if it is shorter than one).

    The last chunk reaches back from the end of the text.
    """
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    whole, low, high = (np.zeros(texts.count) for _ in range(3))
    for i, (start, end) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
        if end > start:
            whole[i] = len(compress(texts.bytes[start:end])) / (end - start)
            last = end - CHUNK_BYTES
            chunks = [
                len(compress(texts.bytes[at : at + CHUNK_BYTES])) / CHUNK_BYTES
                for at in (*range(start, last, CHUNK_STEP), last)
                if at >= start
            ] or [whole[i]]
            low[i], high[i] = min(chunks), max(chunks)
    return whole, low, high


def measure(text: pa.Array, bands: tuple[Band, ...] = BANDS) -> dict[str, np.ndarray]:
    """The columns of REPORT for some texts."""
    texts = Texts(text)
    n_words = np.diff(texts.first)
    repeats = _repeats(texts)
    whole, low, high = _ratios(texts)
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
    band = np.searchsorted([b.min_bytes for b in bands], np.diff(texts.offsets), "right") - 1
    limit = {k: np.array([getattr(b, k) for b in bands])[band] for k in ("lowest", "highest", "lowest_chunk", "highest_chunk")}
    good = (whole >= limit["lowest"]) & (whole <= limit["highest"])
    good &= (low >= limit["lowest_chunk"]) & (high <= limit["highest_chunk"])
    return {
        "n_words": n_words,
        "word_chars": texts.per_text(texts.inside & ((texts.bytes & 0xC0) != 0x80)),
        "n_symbols": texts.per_text(_SYMBOLS[texts.bytes]),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "ratio": whole,
        "lowest_chunk_ratio": low,
        "highest_chunk_ratio": high,
        "kept": ~failed & good,
    }


def quality_report(docs: DataFrame, bands: tuple[Band, ...] = BANDS) -> DataFrame:
    """Per row of `docs`: its doc_id, the measures and whether it is kept.

    A null or empty text has no words and is rejected. Repeated rows each get their own result; columns other
    than doc_id and text are not read. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(1)):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), **measure(part.column(1), bands)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, {REPORT}")


def keep_good(docs: DataFrame, bands: tuple[Band, ...] = BANDS) -> DataFrame:
    """The rows of `docs` that the rules keep, with all their columns, whatever these are called."""

    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(at)):
                part = batch.slice(low, high - low)
                yield part.filter(pa.array(measure(part.column(at), bands)["kept"]))

    return docs.mapInArrow(run, docs.schema)
