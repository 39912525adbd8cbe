"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a window, the largest answer of each filter in the window goes
into a softmax over the languages. The first layer is linear in one-hot bytes, so at prediction time each filter
is a sum of table rows. Training (numpy, plain gradient steps) takes a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW = 256
SAMPLE_TEXTS = 3_000
UNKNOWN = "und"

_BATCH = 512


@dataclass
class ByteNetwork:
    """tables[w][j] is the [256, FILTERS] table for the byte at place j under a filter of width w."""

    languages: list[str]
    tables: list[np.ndarray]
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def _pair_tables(self) -> list[list[np.ndarray]]:
        """Per filter width, the summed rows of two neighbouring bytes; an odd last byte keeps its own table."""
        return [
            [
                (t[j][:, None] + t[j + 1][None]).reshape(65536, -1) if j + 1 < len(t) else t[j]
                for j in range(0, len(t), 2)
            ]
            for t in self.tables
        ]

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """The largest answer of each filter in each window of bytes."""
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        out = []
        for table, parts in zip(self.tables, self._pair_tables):
            count = windows.shape[1] - len(table) + 1
            answers = parts[0][pairs[:, :count]]
            for k, part in enumerate(parts[1:], 1):
                answers += part[(pairs if len(part) > 256 else windows)[:, 2 * k : 2 * k + count]]
            out.append(answers.max(axis=1))
        return np.concatenate(out, axis=1) + self.filter_bias

    def predict(self, windows: np.ndarray) -> np.ndarray:
        scores = np.maximum(self.pooled(windows), 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def cut(data: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """All bytes of a text in windows of one length; the last window reaches back, a short text is padded."""
    if len(data) < window:
        return np.pad(data, (0, window - len(data)), constant_values=32)[None]
    full = data[: len(data) // window * window].reshape(-1, window)
    return full if len(data) % window == 0 else np.concatenate((full, data[None, -window:]))


def fit(texts: list[str], languages: list[str], steps: int = 600, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Train on random windows of the texts with Adam steps; the same input gives the same network."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages])
    data = [cut(np.frombuffer(x.encode("utf-8", "replace"), np.uint8)) for x in texts]
    shapes = [(w, 256, FILTERS) for w in WIDTHS]
    values = [rng.normal(0, 0.1, s).astype(np.float32) for s in shapes]
    values += [np.zeros(len(WIDTHS) * FILTERS, np.float32)]
    values += [rng.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32), np.zeros(len(names), np.float32)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(data), 64)
        windows = np.stack([data[i][rng.integers(len(data[i]))] for i in chosen])
        pooled, places = [], []
        for table in values[: len(WIDTHS)]:
            count = WINDOW - len(table) + 1
            answers = sum(table[j][windows[:, j : j + count]] for j in range(len(table)))
            places.append(answers.argmax(axis=1))
            pooled.append(answers.max(axis=1))
        before = np.concatenate(pooled, axis=1) + values[-3]
        active = np.maximum(before, 0)
        scores = active @ values[-2] + values[-1]
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(64), target[chosen]] -= 1
        chance /= 64
        back = (chance @ values[-2].T) * (before > 0)
        slopes = []
        for k, table in enumerate(values[: len(WIDTHS)]):
            slope = np.zeros_like(table)
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(len(table)):
                np.add.at(slope[j], (windows[np.arange(64)[:, None], places[k] + j], np.arange(FILTERS)), own)
            slopes.append(slope)
        slopes += [back.sum(0), active.T @ chance, chance.sum(0)]
        for v, g, m, s in zip(values, slopes, first, second):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(names, values[: len(WIDTHS)], *values[-3:])


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, seed: int = 0) -> ByteNetwork | None:
    """Fit on at most `sample_texts` texts of `labelled` (text, lang), chosen by a hash of the text.

    Copies of a text with the same lang count once, so a large group of them can't fill the sample. Rows without text or lang are left out. None when no labelled text is left.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null and text != ''")
    rows = rows.withColumn("draw", F.xxhash64("text", F.lit(seed)))
    drawn = rows.select("draw", "lang").distinct().orderBy("draw", "lang").limit(sample_texts)
    sample = rows.join(drawn, ["draw", "lang"], "left_semi").dropDuplicates(["draw", "lang"]).orderBy("draw", "lang").collect()
    return fit([r.text for r in sample], [r.lang for r in sample], seed=seed) if sample else None


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Per row of `docs`: doc_id, lang_pred and its score, the mean probability over all windows of the text.

    A text that is null or has no letter, or any text without a network, is `und` with score 0. Repeated rows
    each get a result; columns other than doc_id and text aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            text = pc.fill_null(batch.column(1), "")
            known = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False) & (model is not None)
            best = np.full(len(text), UNKNOWN, object)
            score = np.zeros(len(text))
            held: list[np.ndarray] = []
            owners: list[int] = []
            waiting = 0
            sums = np.zeros((len(text), len(model.languages) if model else 1))

            def flush() -> None:
                windows = np.concatenate(held)
                owner = np.repeat(owners, [len(x) for x in held])
                for at in range(0, len(windows), _BATCH):
                    np.add.at(sums, owner[at : at + _BATCH], model.predict(windows[at : at + _BATCH]))
                held.clear()
                owners.clear()

            for i in np.flatnonzero(known):
                held.append(cut(np.frombuffer(text[i].as_buffer(), np.uint8)))
                owners.append(i)
                waiting += len(held[-1])
                if waiting >= 16 * _BATCH:
                    flush()
                    waiting = 0
            if held:
                flush()
            if known.any():
                share = sums[known] / sums[known].sum(axis=1, keepdims=True)
                best[known] = np.array(model.languages, object)[share.argmax(axis=1)]
                score[known] = share.max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string"))
    return texts.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """One third of the documents, chosen by the checksum of the id: they never train the network."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
