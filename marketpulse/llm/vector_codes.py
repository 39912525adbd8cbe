"""Short codes for vectors: each of a few parts of a vector is replaced by the number of its nearest codebook entry.

The nearest entry is looked up by grid cell. For a cell, bounds of the least and the greatest distance from its box to
every entry are worked out once, from the box's centre and its half diagonal: an entry whose least distance is above
another's greatest can't be nearest anywhere in the box. The few that are left are remembered for the cell, and only they
are compared with the vectors in it, exactly, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.llm.storage import stored
from marketpulse.llm.words import mix

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
CELL_EDGE = 16

_CACHED_CELLS = 20_000
_ROWS_AT_ONCE = 2_048
#: Distances of integers below this size, over up to 1,024 components, leave room for the entry's number in 64 bits.
_LARGEST = 1 << 20
#: More than the error of a distance of such integers in floating-point numbers.
_ROUNDING = 0.01


class CellCodebook:
    """One part's codebook (entries, components) with the entries that may be nearest in each cell seen so far."""

    def __init__(self, entries: np.ndarray, edge: int = CELL_EDGE):
        self.entries = entries
        self.edge = edge
        self._squares = (entries.astype(np.float64) ** 2).sum(1)
        self.cells: dict[int, np.ndarray] = {}

    def _candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        half = (self.edge - 1) / 2
        centres = cells * self.edge + half
        squares = (centres**2).sum(1)[:, None] - 2 * centres @ self.entries.T.astype(np.float64) + self._squares
        distances, reach = np.sqrt(np.maximum(squares, 0)), half * np.sqrt(cells.shape[1]) + _ROUNDING
        return [np.flatnonzero(x) for x in distances - reach <= distances.min(1, keepdims=True) + reach]

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the number of its nearest entry, the lowest of equally near ones, and the squared distance."""
        cells = rows // self.edge
        hashes = np.zeros(len(rows), np.uint64)
        for component in np.ascontiguousarray(cells.T).view(np.uint64):
            hashes = mix(hashes + component)
        names, first, owner = np.unique(hashes, return_index=True, return_inverse=True)
        names, cells = names.tolist(), cells[first]
        new = [i for i, x in enumerate(names) if x not in self.cells]
        if len(self.cells) + len(new) > _CACHED_CELLS:
            self.cells.clear()
            new = list(range(len(names)))
        self.cells.update(zip((names[i] for i in new), self._candidates(cells[new])))
        known = [self.cells[x] for x in names]
        found = [known[i] for i in owner.tolist()]
        counts = np.array([len(x) for x in found])
        entry = np.concatenate(found)
        distance = ((np.repeat(rows, counts, axis=0) - self.entries[entry]) ** 2).sum(1)
        best = np.minimum.reduceat(distance * ENTRIES + entry, np.cumsum(counts) - counts)
        return best % ENTRIES, best // ENTRIES


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose `embedding` has components, none of them null, NaN or infinite."""
    infinite = float("inf")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return vectors.where((F.size("embedding") > 0) & F.coalesce(finite, F.lit(False)))


def _integers(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors as integers, (parts, rows, components)."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) % (len(column) * parts) or len(set(column.value_lengths().to_pylist())) > 1:
        raise ValueError(f"all vectors must have the same length, a multiple of {parts}")
    if np.abs(values).max(initial=0) >= _LARGEST:
        raise ValueError(f"components must be below {_LARGEST // SCALE}")
    return values.astype(np.int64).reshape(len(column), parts, -1).transpose(1, 0, 2)


def _assigned(batch: pa.RecordBatch, column: str, books: list[CellCodebook]) -> Iterator[tuple]:
    """Slices of a batch with their integer parts, codes and squared distances, each by part and row."""
    vectors = batch.column(column)
    for at in range(0, len(vectors), _ROWS_AT_ONCE):
        some = vectors.slice(at, _ROWS_AT_ONCE)
        rows = _integers(some, len(books))
        codes, errors = zip(*(book.nearest(part) for book, part in zip(books, rows)))
        yield at, rows, np.stack(codes), np.stack(errors)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean, rounded down, of the parts nearest to it; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [CellCodebook(x) for x in codebooks]
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, rows, codes, _ in _assigned(batch, "embedding", books):
                for part in range(parts):
                    np.add.at(sums[part], codes[part], rows[part])
                    counts[part] += np.bincount(codes[part], minlength=entries)
        part, entry = np.nonzero(counts)
        names = ["part", "entry", "count", "sums"]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))], names)

    found = vectors.select("embedding").mapInArrow(add_up, "part long, entry long, count long, sums array<long>")
    totals = found.groupBy("part", "entry").agg(F.sum("count").alias("count"), *(F.sum(F.col("sums")[i]) for i in range(width)))
    moved = codebooks.copy()
    for row in totals.collect():
        moved[row["part"], row["entry"]] = [total // row["count"] for total in row[3:]]
    return moved


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (parts, entries, components) for vectors (vec_id, embedding), None if no row is usable.

    They start from the usable vectors with the smallest vec_id and move for some rounds; every round reads all
    vectors. Only the codebooks, whose size is fixed, and that many sums reach the driver.
    """
    vectors = usable(vectors)
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(min(entries, ENTRIES)).select("embedding").toArrow()
    if not len(first):
        return None
    codebooks = np.ascontiguousarray(_integers(first["embedding"].combine_chunks(), parts))
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Per usable row of vectors (vec_id, embedding, label): vec_id, label, code (two hex digits a part) and error, the squared
    distance between the vector and the entries that its code names. Repeated rows are each encoded; other columns aren't read."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [CellCodebook(x) for x in codebooks]
        for batch in batches:
            for at, _, codes, errors in _assigned(batch, "embedding", books):
                text = [x.tobytes().hex() for x in codes.T.astype(np.uint8)]
                ids, labels = (batch.column(c).slice(at, len(text)) for c in ("vec_id", "label"))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(text, pa.string()), pa.array(errors.sum(0))], ["vec_id", "label", "code", "error"])

    kinds = T.StructType([vectors.schema["vec_id"], vectors.schema["label"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return usable(vectors).select("vec_id", "label", "embedding").mapInArrow(encode, kinds)


def decode_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """`codes` with an `approximation` of each vector, built from the entries that its code names."""

    @F.pandas_udf("array<double>")
    def approximation(code):
        numbers = np.array([list(bytes.fromhex(x)) for x in code]).reshape(len(code), -1)
        rows = np.concatenate([book[numbers[:, part]] for part, book in enumerate(codebooks)], axis=1)
        return code.__class__(list((rows + 0.5) / SCALE))

    return codes.withColumn("approximation", approximation("code"))


def vector_report(vectors: DataFrame) -> DataFrame:
    """Codes of all usable vectors with their errors, the error of all vectors with the same label, and the codebooks' digest."""
    codebooks = train_codebooks(vectors)
    if codebooks is None:
        kinds = T.StructType([vectors.schema["vec_id"], *T._parse_datatype_string("code string, error long, label_error long, codebooks_sha256 string")])
        return vectors.sparkSession.createDataFrame([], kinds)
    codes = stored(encode_vectors(vectors, codebooks), "vector-codes")
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    rows = codes.join(labels, codes["label"].eqNullSafe(labels["same"]))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
