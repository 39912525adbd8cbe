"""Token-id files: texts encoded in document order and stored as wavelet matrices, one per shard.

A shard holds the ids of a run of documents. From the one file a reader gets whole documents, single tokens,
counts and occurrences of a token (see `wavelet.WaveletMatrix`). Shards are stored as rows of Parquet files, so
Spark's committed writes keep them whole when a task is run twice, on any file system that Spark can reach.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketpulse.llm.wavelet import WaveletMatrix
from marketpulse.llm.words import slices

END_ID = 0
SHARD_TOKENS = 1 << 20
SHARDS = "first_id long, shard long, n_tokens long, doc_ids array<long>, lengths array<long>, body binary"

_CACHED_WORDS = 300_000
_SLICE_BYTES = 1 << 22
#: A space between two white-space characters: there a text can't be cut without changing its tokens.
_INSIDE_SPACES = r"[\t-\r \x{85}\p{Z}] [\t-\r \x{85}\p{Z}]"
#: How byte-level tokenizers split a text before they merge bytes; no token crosses such a split.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Encoder:
    """Token ids of many texts. Words come again and again, so each is encoded once and remembered.

    Where a text spells out a special token, it gets that token's id, as the tokenizer has it; with
    `special_tokens=False` it is text like any other.
    """

    def __init__(self, tokenizer_json: str, special_tokens: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        settings = json.loads(tokenizer_json)
        before = settings.get("pre_tokenizer") or {}
        if settings.get("normalizer") or before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
            raise ValueError("only byte-level tokenizers without normalizer and prefix space are supported")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = not special_tokens
        added = [x["content"] for x in settings.get("added_tokens") or () if special_tokens or not x["special"]]
        self._added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.dtype = np.dtype("<u2" if self.bits <= 16 else "<u4")
        (self._break,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words without white space inside, many in one call: a line break always is a token of its own."""
        for at in range(0, len(words), 1000):
            some = words[at : at + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast(["\n".join(some)], add_special_tokens=False)[0].ids, self.dtype)
            ends = np.append(np.flatnonzero(ids == self._break), len(ids)).tolist()
            data, start, size = ids.tobytes(), 0, self.dtype.itemsize
            for x, end in zip(some, ends):
                self._known[x] = data[start * size : end * size]
                start = end + 1

    def _encode(self, pieces: list[str]) -> list[bytes]:
        known = self._known
        table = [known.get(x) for x in pieces]
        for i, x in enumerate(pieces):
            if table[i] is None and self._added and self._added.search(x):
                table[i] = np.array(self.tokenizer.encode(x, add_special_tokens=False).ids, self.dtype).tobytes()
        missing = [i for i, x in enumerate(table) if x is None]
        split = [_SPLIT.findall(pieces[i]) for i in missing]
        new = {x for words in split for x in words if x not in known}
        blank = [x for x in new if x[-1].isspace()]
        for x, found in zip(blank, self.tokenizer.encode_batch_fast(blank, add_special_tokens=False)):
            known[x] = np.array(found.ids, self.dtype).tobytes()
        self._learn([x for x in new if not x[-1].isspace()])
        for i, words in zip(missing, split):
            table[i] = b"".join([known[x] for x in words])
        if len(known) > _CACHED_WORDS:
            for x in new:
                del known[x]
        return table

    def __call__(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids with END_ID after each text, and how many each text has. A null text is an empty one."""
        if not len(text):
            return np.zeros(0, self.dtype), np.zeros(0, np.int64)
        text = pc.fill_null(text.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(text, _INSIDE_SPACES)
        if self._added:
            whole = pc.or_(whole, pc.match_substring_regex(text, self._added.pattern))
        pieces = pc.split_pattern(pc.if_else(whole, "", text), " ")
        counts = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(counts)
        flat = pieces.flatten()
        coded = pc.dictionary_encode(flat)
        heads = pc.if_else(whole, text, flat.take(pa.array(ends - counts))).to_pylist()
        table = self._encode([" " + x for x in coded.dictionary.to_numpy(zero_copy_only=False).tolist()] + heads)
        index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        index[ends - counts] = len(coded.dictionary) + np.arange(len(heads))
        index = np.insert(index, ends, len(table))
        table.append(np.array([END_ID], self.dtype).tobytes())
        taken = pa.array(table, pa.large_binary()).take(pa.array(index))
        sizes = pc.binary_length(taken).to_numpy(zero_copy_only=False) // self.dtype.itemsize
        lengths = np.add.reduceat(sizes, ends - counts + np.arange(len(ends)))
        return np.frombuffer(taken.buffers()[2], self.dtype)[: int(lengths.sum())], lengths


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, special_tokens: bool) -> Encoder:
    """One encoder for all tasks of a worker process, with the words it has learnt."""
    return Encoder(tokenizer_json, special_tokens)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, shard_tokens: int = SHARD_TOKENS, special_tokens: bool = True
) -> None:
    """Encode every text of `docs` and write the shards below `path`, in ascending doc_id order.

    `tokenizer_json` is the content of a tokenizer file of the tokenizers library. Null and empty texts have only
    the end id; a null doc_id comes first; repeated rows are written as often as they come. A text longer than a
    shard has one to itself. Columns other than doc_id and text aren't read. `special_tokens` is that of `Encoder`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value, special_tokens)
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        shard = size = 0

        def close() -> pa.RecordBatch:
            ids, lengths = (np.concatenate([x[k] for x in held]) for k in (1, 2))
            owners = pa.concat_arrays([x[0] for x in held])
            body = WaveletMatrix.build(ids, encode.bits).to_bytes()
            row = [[owners[0].as_py()], [shard], [len(ids)], [owners.to_pylist()], [lengths.tolist()], [body]]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            names = ["first_id", "shard", "n_tokens", "doc_ids", "lengths", "body"]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for low, high in slices(batch.column(1), min(_SLICE_BYTES, 4 * shard_tokens)):
                owners = batch.column(0).slice(low, high - low)
                ids, lengths = encode(batch.column(1).slice(low, high - low))
                held.append((owners, ids, lengths))
                size += len(ids)
                if size >= shard_tokens:
                    yield close()
                    held, size, shard = [], 0, shard + 1
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    shards = ordered.sortWithinPartitions("doc_id").mapInArrow(run, SHARDS)
    shards.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is over the document's ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = WaveletMatrix.from_bytes(batch.column("body")[i].as_buffer().to_pybytes()).decode().astype("<u4")
                lengths = batch.column("lengths")[i].values.to_numpy()
                starts = np.cumsum(lengths) - lengths
                view = memoryview(ids).cast("B")
                sums = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(starts.tolist(), (starts + lengths).tolist())]
                n = len(lengths)
                yield pa.RecordBatch.from_pydict({
                    "first_id": batch.column("first_id").take(pa.array([i] * n, pa.int64())),
                    "shard": np.full(n, batch.column("shard")[i].as_py()),
                    "doc_id": batch.column("doc_ids")[i].values,
                    "within": starts, "n_tokens": lengths, "ids_crc32": np.array(sums, np.int64),
                })

    stored = spark.read.schema(SHARDS).parquet(path)
    before = F.sum("n_tokens").over(Window.orderBy("first_id", "shard")) - F.col("n_tokens")
    index = stored.select("first_id", "shard", before.alias("before"))
    kinds = "first_id long, shard long, doc_id long, within long, n_tokens long, ids_crc32 long"
    rows = stored.select("first_id", "shard", "lengths", "doc_ids", "body").mapInArrow(run, kinds)
    same = rows.first_id.eqNullSafe(index.first_id) & (rows.shard == index.shard)
    start = (F.col("before") + F.col("within")).alias("start")
    return rows.join(index, same).select("doc_id", start, rows.n_tokens, "ids_crc32")


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """How often a token stands in the stored shards, from their rank directories."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = (WaveletMatrix.from_bytes(x.as_buffer().to_pybytes()) for x in batch.column("body"))
            yield pa.RecordBatch.from_pydict({"count": np.array([x.rank(token, x.size) for x in matrices], np.int64)})

    return spark.read.schema(SHARDS).parquet(path).select("body").mapInArrow(run, "count long").agg(F.sum("count")).first()[0] or 0


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token in the stored shards, which aren't decoded for it: doc_id and place in the document, from 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                at = WaveletMatrix.from_bytes(batch.column("body")[i].as_buffer().to_pybytes()).occurrences(token)
                ends = np.cumsum(batch.column("lengths")[i].values.to_numpy())
                owner = np.searchsorted(ends, at, "right")
                places = at - np.append(0, ends)[owner]
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[i].values.take(pa.array(owner)), pa.array(places)], ["doc_id", "place"])

    return spark.read.schema(SHARDS).parquet(path).select("lengths", "doc_ids", "body").mapInArrow(run, "doc_id long, place long")
