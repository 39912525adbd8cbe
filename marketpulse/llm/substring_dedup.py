"""Removal of long passages that stand earlier in the corpus, found by recompression.

A text is a row of symbols, at first its words. Runs of one symbol get a name, and then, round by round, pairs of
neighbours do: every symbol draws a side, and a left one followed by a right one become a new symbol. At last, each few
neighbours get a name together. A name is a hash of what it stands for, so all tasks use the same names without asking
each other, and equal passages have equal symbols but for a few at their ends, which depend on what stands around.

Every window of words is represented by one of the last names inside it that depend on the window alone, the one with
the smallest hash. Neighbouring windows mostly have the same one and form a stretch. A name found once rules out all
windows of its stretch; only stretches with a shared name are compared, whole at first, then window by window where
stretches differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.storage import stored
from marketpulse.llm.words import Texts, mix, slices, window_hashes, window_starts

WINDOW = 20
ROUNDS = 2
NEIGHBOURS = 4

_FACTOR = 0xD6E8FEB86659FD93
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_STRETCH = "symbol long, content long, doc_id long, start int, windows int"


class _Passages:
    """Hashes of any run of words, equal for equal words whatever stands between them."""

    def __init__(self, words: np.ndarray):
        up, self._down = np.full(len(words) + 1, _FACTOR, np.uint64), np.full(len(words) + 1, _INVERSE, np.uint64)
        up[0] = self._down[0] = 1
        up, self._down = np.cumprod(up), np.cumprod(self._down)
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[:-1])))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def _named_runs(words: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols for the runs of equal words, which of them begin a text, and the run of each word."""
    new = head.copy()
    new[1:] |= words[1:] != words[:-1]
    begins = np.flatnonzero(new)
    lengths = np.diff(np.append(begins, len(words))).astype(np.uint64)
    return mix(words[begins] * np.uint64(_FACTOR) + lengths), head[begins], np.cumsum(new) - 1


def _joined_pairs(symbols: np.ndarray, first: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: which symbols are right ones, which new symbols begin where, and the new number of each old symbol."""
    right = (mix(symbols + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
    joined = np.zeros(len(symbols) + 1, bool)
    joined[1:-1] = ~right[:-1] & right[1:] & ~first[1:]
    return right, joined, np.cumsum(~joined) - 1


def _smallest(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The place of the smallest value in each range [low, high), the first of equal ones."""
    best = np.arange(len(values))
    found, size, step = best[low], high - low, 1
    while True:
        now = np.flatnonzero((size >= step) & (size < 2 * step))
        one, two = best[low[now]], best[high[now] - step]
        found[now] = np.where(values[one] <= values[two], one, two)
        if 2 * step > size.max(initial=0):
            return found
        one, two = best[:-step], best[step:]
        best = np.where(values[one] <= values[two], one, two)
        step *= 2


def representatives(words: np.ndarray, head: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Per window of `width` words a symbol that equal windows share, and a number for the place where it stands.

    `head` marks the words that begin a text. Of a window, the symbols from `low` up to `high` depend on nothing
    outside it: a run at its border may go on beyond, and a border symbol may have joined a neighbour out there.
    Windows that have too few such symbols, like those within one run, stand for themselves.
    """
    symbols, first, run = _named_runs(words, head)
    low, high = run[starts] + 1, run[starts + width - 1]
    chosen, place = _Passages(words)(starts, starts + width), -1 - starts
    inside = np.flatnonzero(low < high)
    low, high = low[inside], high[inside]
    for turn in range(ROUNDS):
        right, joined, number = _joined_pairs(symbols, first, turn)
        begins = np.flatnonzero(~joined[:-1])
        new, pairs = symbols[begins], np.flatnonzero(joined[begins + 1])
        new[pairs] = mix(new[pairs] * np.uint64(_FACTOR) + symbols[begins[pairs] + 1])
        low, high = number[low + right[low]], number[high - ~right[high - 1]]
        symbols, first = new, first[begins]
        left = low < high
        inside, low, high = inside[left], low[left], high[left]
    enough = high - low >= NEIGHBOURS
    inside, low, high = inside[enough], low[enough], high[enough]
    if len(inside):
        names = window_hashes(symbols, NEIGHBOURS)
        place[inside] = _smallest(names, low, high - NEIGHBOURS + 1)
        chosen[inside] = names[place[inside]]
    return chosen, place


def _stretches(text: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Of some texts the stretches of windows with one representative: text, symbol, content, first word, windows."""
    texts = Texts(text)
    words = texts.word_hashes()
    starts, owner = window_starts(texts.first, width)
    if not len(starts):
        return owner, words[:0], words[:0], starts, starts
    head = np.zeros(len(words), bool)
    head[texts.first[:-1][np.diff(texts.first) > 0]] = True
    chosen, place = representatives(words, head, starts, width)
    new = np.ones(len(starts), bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(new)
    windows = np.diff(np.append(begins, len(starts)))
    content = _Passages(words)(starts[begins], starts[begins] + windows + width - 1)
    return owner[begins], chosen[begins], content, starts[begins] - texts.first[owner[begins]], windows


def _all_stretches(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(1)):
                owner, symbol, content, start, windows = _stretches(batch.column(1).slice(low, high - low), width)
                ids = batch.column(0).slice(low, high - low).take(pa.array(owner))
                numbers = [pa.array(symbol.view(np.int64)), pa.array(content.view(np.int64)), ids, *(pa.array(x.astype(np.int32)) for x in (start, windows))]
                yield pa.RecordBatch.from_arrays(numbers, ["symbol", "content", "doc_id", "start", "windows"])

    return docs.mapInArrow(run, _STRETCH)


def _windows(docs: DataFrame, stretches: DataFrame, width: int) -> DataFrame:
    """The windows (code, doc_id, start) of some stretches (doc_id, start, windows), read from their documents again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                texts = Texts(batch.column("text").slice(low, high - low))
                wanted = batch.column("wanted").slice(low, high - low)
                owner = np.repeat(np.arange(high - low), wanted.value_lengths().to_numpy())
                start, count = (wanted.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
                owner, within = np.repeat(owner, count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(start, count) + within
                begins = texts.first[owner] + at
                code = _Passages(texts.word_hashes())(begins, begins + width)
                ids = batch.column("doc_id").slice(low, high - low).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), ids, pa.array(at.astype(np.int32))], ["code", "doc_id", "start"])

    wanted = stretches.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("start", "windows")).alias("wanted"))
    return docs.join(wanted, F.col("doc_id") == F.col("id")).select("doc_id", "text", "wanted").mapInArrow(run, "code long, doc_id long, start int")


def _later(rows: DataFrame, *keys: str) -> DataFrame:
    """Those rows (doc_id, start and others) for which an earlier one has the same keys."""
    first = rows.groupBy(*(F.col(k).alias(f"same_{k}") for k in keys)).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("times"))
    same = [F.col(k) == F.col(f"same_{k}") for k in keys]
    return rows.join(first.where("times > 1"), same).where(F.struct("doc_id", "start") != F.col("first")).select(*rows.columns)


def repeated_stretches(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Stretches (doc_id, start, windows) of windows of `width` words that all stand earlier in the corpus too.

    Earlier means in a document of smaller doc_id, or before in the same document. `docs` has doc_id and text.
    """
    stretches = stored(_all_stretches(docs, width), "stretches")
    several = stretches.groupBy(F.col("symbol").alias("shared")).count().where("count > 1")
    shared = stored(stretches.join(several, F.col("symbol") == F.col("shared")).select(*stretches.columns), "shared-stretches")
    whole = _later(shared, "symbol", "content")

    # Of stretches with the same symbol but other words around, the first of each kind is compared window by window.
    kinds = stored(shared.groupBy("symbol", "content").agg(F.min(F.struct("doc_id", "start", "windows")).alias("first")), "kinds-of-stretches")
    differ = kinds.groupBy(F.col("symbol").alias("shared")).count().where("count > 1")
    kinds = kinds.join(differ, F.col("symbol") == F.col("shared")).select("first.*")
    single = _later(stored(_windows(docs, kinds, width), "windows"), "code")
    return whole.select("doc_id", "start", "windows").union(single.select("doc_id", "start", F.lit(1)))


def _without_passages(text: pa.Array, removed: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Per text its number of words, how many are removed, and the others with a space between two."""
    texts = Texts(text)
    cover = np.zeros(len(texts.starts) + 1, np.int64)
    lengths = removed.value_lengths().fill_null(0).to_numpy()
    start, windows = (removed.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
    begins = texts.first[:-1][np.repeat(np.arange(len(text)), lengths)] + start
    np.add.at(cover, begins, 1)
    np.add.at(cover, begins + windows + width - 1, -1)
    kept = np.cumsum(cover[:-1]) == 0
    data, counts = texts.bytes.tobytes(), np.diff(texts.first)
    left = np.add.reduceat(np.append(kept, 0), texts.first[:-1]) * (counts > 0) if len(counts) else counts
    out = []
    spans = list(zip(texts.starts.tolist(), texts.ends.tolist()))
    for i, (low, high) in enumerate(zip(texts.first[:-1].tolist(), texts.first[1:].tolist())):
        if left[i] == counts[i]:
            out.append(b" ".join(data[texts.offsets[i] : texts.offsets[i + 1]].split()).decode() if counts[i] else "")
        else:
            out.append(b" ".join(data[a:b] for (a, b), k in zip(spans[low:high], kept[low:high].tolist()) if k).decode())
    return counts, counts - left, out


def drop_repeated_passages(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_words, n_removed, and kept_text, its words that no repeated window covers.

    A window is `width` consecutive words of one document; it is repeated if the same words stand earlier (see
    `repeated_stretches`). What counts is the corpus as it was, not what is left of it. Null texts have no words. Rows
    that share a doc_id are copies of one document, so neither is earlier; rows without doc_id stay whole and make no
    other document repeat them. Other columns aren't read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = stored(repeated_stretches(docs.where("doc_id is not null"), width), "repeated-stretches")
    removed = found.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("start", "windows")).alias("removed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(1)):
                some = [x.slice(low, high - low) for x in batch.columns]
                counts, gone, text = _without_passages(some[1], some[2], width)
                yield pa.RecordBatch.from_arrays([some[0], pa.array(counts.astype(np.int64)), pa.array(gone.astype(np.int64)), pa.array(text, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    rows = docs.join(removed, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "removed")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")
