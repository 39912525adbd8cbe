"""Similarity join of documents on word shingles with a token-group matrix.

Documents are sets of shingles ("tokens"). The join finds every two sets whose Jaccard similarity reaches 0.8:

1. Tokens are counted over the corpus. A set in which more than a fifth of the tokens occur nowhere else has no
   partner. Any other set keeps its shared tokens and, of these, the rarest few: two similar sets always have one
   of their rarest tokens in common.
2. Similar sets are put into groups: each set is compared with a few leaders: of all sets with the same rare token
   the one with the fewest tokens of its own, most likely the origin of the copies. Sets linked this way form
   groups of bounded size.
3. The token-group matrix holds the union of each group's tokens. Where sets that aren't connected yet share a
   rare token and their sizes and shared tokens allow a similar pair, the overlap of a set with a group's union
   bounds its overlap with every member, so only groups that reach the bound are opened and their members compared.

Copies of one set are a single entry from the start, and groups that are already connected are never compared
with each other, so the work doesn't grow with the square of a group of copies. Tokens travel packed in arrays
of bounded size instead of one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from marketpulse.llm.components import connected_components
from marketpulse.llm.storage import stored
from marketpulse.llm.words import Texts, mix, slices, window_hashes, window_starts

SHINGLE_WORDS = 5
LEADERS = 8
GROUP_SETS = 64

_BUCKET_BYTES = 8 << 20
_SLICE_BYTES = 1 << 20
_NO_ID = np.iinfo(np.int64).min
_TOGETHER = np.uint32(1 << 31)
_PACKED = "bucket int, home long, refs binary, low binary, high binary, weights binary, docs binary, owners binary"


def least_overlap(size):
    """How many tokens of a set of this size a partner must share at least: four fifths, rounded up."""
    return (4 * size + 4) // 5


def similar(both: Column, left: Column, right: Column) -> Column:
    """Jaccard similarity of at least 0.8, in whole numbers."""
    return 100 * both >= 80 * (left + right - both)


def _shingles(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of some texts and the text of each, with repetitions."""
    texts = Texts(text, lower=True)
    words = texts.word_hashes()
    starts, owner = window_starts(texts.first, SHINGLE_WORDS)
    tokens, owners = [window_hashes(words, SHINGLE_WORDS)[starts] if len(starts) else words[:0]], [owner]
    for width in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(np.diff(texts.first) == width)
        if len(short):
            tokens.append(mix(window_hashes(words, width)[texts.first[:-1][short]] + np.uint64(width)))
            owners.append(short)
    return np.concatenate(tokens), np.concatenate(owners).astype(np.uint32)


def _pack(ids: np.ndarray, text: pa.Array, home: int, buckets: int) -> Iterator[tuple]:
    """Rows of _PACKED for some documents: one with the documents, and their tokens by bucket.

    A token that several of the documents have is sent once with its weight; who has it stays with the documents.
    """
    tokens, owner = _shingles(text)
    tokens = (tokens >> np.uint64(48)) % np.uint64(buckets) << np.uint64(48) | tokens & np.uint64((1 << 48) - 1)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    tokens, owner = tokens[new], owner[new]
    sizes = np.bincount(owner, minlength=len(ids))
    keys = np.zeros(len(ids), np.uint64)
    np.add.at(keys, owner, mix(tokens + np.uint64(1)))
    keys = mix(keys + sizes.astype(np.uint64))
    first = np.zeros(len(ids), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    tokens, owner = tokens[first[owner]], owner[first[owner]]

    begins = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1]))) if len(tokens) else np.zeros(0, np.int64)
    weights = np.diff(np.append(begins, len(tokens))).astype(np.uint32)
    several = weights > 1
    refs = owner[begins]
    refs[several] = _TOGETHER | np.arange(several.sum(), dtype=np.uint32)
    shared = np.repeat(several, weights)
    numbers = np.repeat(np.cumsum(several) - 1, weights)[shared].astype(np.uint32)
    docs = np.stack((ids, sizes, keys.view(np.int64), first), axis=1)
    none = b""
    yield home % buckets, home, none, none, none, none, docs.tobytes(), np.stack((numbers, owner[shared])).tobytes()

    unique = tokens[begins]
    bucket = (unique >> np.uint64(48)).astype(np.int64)
    order = np.lexsort((refs, bucket))
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    low, high = (unique & np.uint64(0xFFFFFFFF)).astype(np.uint32), (unique >> np.uint64(32)).astype(np.uint16)
    for b in np.flatnonzero(np.diff(bounds)).tolist():
        part = order[bounds[b] : bounds[b + 1]]
        yield b, home, refs[part].tobytes(), low[part].tobytes(), high[part].tobytes(), weights[part].tobytes(), none, none


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _count(bucket: pd.DataFrame) -> pd.DataFrame:
    """Add up the weights of each token of a bucket, and send tokens that several documents have back home."""
    docs = bucket[bucket.docs.str.len() > 0]
    rest = bucket[bucket.docs.str.len() == 0]
    if rest.empty:
        return docs
    high, low = _joined(rest.high, np.uint16), _joined(rest.low, np.uint32)
    tokens = high.astype(np.uint64) << np.uint64(32) | low
    _, back = np.unique(tokens, return_inverse=True)
    counts = np.bincount(back, _joined(rest.weights, np.uint32)).astype(np.uint32)[back]
    refs, ends = _joined(rest.refs, np.uint32), np.cumsum(rest.refs.str.len() // 4)
    rows = []
    for home, start, end in zip(rest.home, np.append(0, ends[:-1]), ends):
        keep = np.flatnonzero(counts[start:end] > 1) + start
        if len(keep):
            rows.append((rest.bucket.iloc[0], home, *(x[keep].tobytes() for x in (refs, low, high, counts)), b"", b""))
    return pd.concat((docs, pd.DataFrame(rows, columns=bucket.columns)))


def _collect(home: pd.DataFrame) -> pd.DataFrame:
    """Per document of one home: its set's size and key and, if it can have a partner, shared and rarest tokens."""
    meta = home[home.docs.str.len() > 0].iloc[0]
    ids, sizes, keys, _ = np.frombuffer(meta.docs, np.int64).reshape(-1, 4).T
    number, member = np.frombuffer(meta.owners, np.uint32).reshape(2, -1)
    rest = home[home.docs.str.len() == 0]
    refs, low, high, counts = (_joined(rest[c], k) for c, k in (("refs", np.uint32), ("low", np.uint32), ("high", np.uint16), ("weights", np.uint32)))
    buckets = np.repeat(rest.bucket.to_numpy(np.uint64), (rest.refs.str.len() // 4).to_numpy(np.int64))
    tokens = buckets << np.uint64(48) | (high.astype(np.uint64) & np.uint64(0xFFFF)) << np.uint64(32) | low
    together = refs >= _TOGETHER
    place = np.zeros(int(number.max()) + 1 if len(number) else 0, np.int64)
    place[refs[together] - _TOGETHER] = np.flatnonzero(together)
    at = np.concatenate((np.flatnonzero(~together), place[number]))
    owner = np.concatenate((refs[~together], member))
    order = np.lexsort((tokens[at], counts[at], owner))
    at, owner = at[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(len(ids) + 1))
    found = np.diff(bounds)
    active = (found > 0) & (found >= least_overlap(sizes))
    sets: list[bytes | None] = [None] * len(ids)
    rarest: list[np.ndarray | None] = [None] * len(ids)
    for i in np.flatnonzero(active):
        own = tokens[at[bounds[i] : bounds[i + 1]]]
        sets[i] = np.sort(own).tobytes()
        rarest[i] = own[: len(own) - int(least_overlap(sizes[i])) + 1].view(np.int64)
    doc_id = pd.Series(ids, dtype="Int64").mask(ids == _NO_ID)
    return pd.DataFrame({"doc_id": doc_id, "size": sizes, "set_key": keys, "tokens": sets, "rarest": rarest})


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, set_key (equal for equal sets), and for sets that may have a partner (at least one
    document of each) `tokens`, packed and sorted, and `rarest`."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    volume = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(1 << 16, 1 + volume // _BUCKET_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home = TaskContext.get().partitionId() << 32
        kinds = [pa.int32(), pa.int64()] + [pa.binary()] * 6
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for low, high in slices(batch.column(1), _SLICE_BYTES):
                packed = zip(*_pack(ids[low:high], batch.column(1).slice(low, high - low), home, buckets))
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(packed, kinds)], [x.split()[0] for x in _PACKED.split(", ")])
                home += 1

    counted = rows.mapInArrow(run, _PACKED).groupBy("bucket").applyInPandas(_count, _PACKED)
    kinds = "doc_id long, size long, set_key long, tokens binary, rarest array<long>"
    return counted.groupBy("home").applyInPandas(_collect, kinds)


@F.pandas_udf(LongType())
def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """How many tokens two packed sorted sets share."""
    out = np.zeros(len(left), np.int64)
    for i, (a, b) in enumerate(zip(left, right)):
        a, b = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
        if len(a):
            at = np.searchsorted(b, a)
            out[i] = (b[np.minimum(at, len(b) - 1)] == a).sum()
    return pd.Series(out)


@F.pandas_udf(BinaryType())
def _union(tokens: pd.Series) -> bytes:
    return np.unique(_joined(tokens, np.uint64)).tobytes()


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) of sets that are similar."""
    left = sets.select(F.col("set_key").alias("a"), F.col("size").alias("size_a"), F.col("tokens").alias("tokens_a"))
    right = sets.select(F.col("set_key").alias("b"), F.col("size").alias("size_b"), F.col("tokens").alias("tokens_b"))
    sizes = 100 * F.least("size_a", "size_b") >= 80 * F.greatest("size_a", "size_b")
    both = pairs.join(left, "a").join(right, "b").where(sizes).withColumn("both", overlap("tokens_a", "tokens_b"))
    return both.where(similar(F.col("both"), F.col("size_a"), F.col("size_b"))).select("a", "b")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles and component_id, the smallest doc_id reachable over similar documents.

    A text with fewer than five words is one shingle; a null text or one without words has none and is linked
    with nothing. A null doc_id takes part, but never names a component that has another id. Other columns
    aren't read, repeated rows each get a result.
    """
    documents = stored(shingle_sets(docs), "shingle-sets")
    sets = stored(documents.where("tokens is not null").select("set_key", "size", "tokens", "rarest").dropDuplicates(["set_key"]), "sets")

    chosen = F.slice(F.array_sort("rarest"), 1, LEADERS)
    own = (F.col("size") - F.octet_length("tokens") / 8).alias("own")
    near = sets.select("set_key", F.explode(chosen).alias("token"))
    draw = F.struct("own", F.xxhash64("set_key", "token"), "set_key")
    leaders = sets.select("set_key", own, F.explode("rarest").alias("token")).groupBy("token").agg(F.min(draw)["set_key"].alias("b"), F.count("*").alias("sets")).where("sets > 1")
    pairs = near.join(leaders, "token").where("set_key != b").select(F.col("set_key").alias("a"), "b").distinct()
    links = stored(_links(pairs, sets), "leader-links")
    roots = connected_components(links)

    grouped = sets.join(roots, sets.set_key == roots.node, "left").select("set_key", "size", F.coalesce("root", "set_key").alias("root"))
    sizes = grouped.groupBy("root").agg(F.count("*").alias("sets"))
    part = F.pmod(F.xxhash64("set_key"), F.ceil(F.col("sets") / GROUP_SETS)).alias("part")
    groups = stored(grouped.join(sizes, "root").select("set_key", "size", "root", "sets", part), "groups")

    # Similar sets of sizes a and b share at least 4 / 9 * (a + b) tokens. When the rarest of these is at this place
    # of a set, only the tokens from there on can be shared, so b is at most 9 / 4 * their number - a.
    places = sets.select("set_key", "size", F.octet_length("tokens").alias("bytes"), F.posexplode("rarest").alias("at", "token"))
    places = places.select("set_key", "size", "token", (9 * (F.col("bytes") / 8 - F.col("at")) - 4 * F.col("size")).alias("reach"))
    places = places.join(groups.select("set_key", "root", "sets"), "set_key").groupBy("token", "root").agg(
        F.first("sets").alias("sets"), F.min("size").alias("least"), F.max("reach").alias("reach")
    )
    several = places.groupBy("token").agg(F.count("*").alias("roots"), F.min("least").alias("smallest")).where("roots > 1")
    places = places.join(several, "token").where("reach >= 4 * smallest").select("token", "least", "reach", F.struct("sets", "root").alias("group"))
    other = places.select("token", F.col("least").alias("other_least"), F.col("reach").alias("other_reach"), F.col("group").alias("larger"))
    possible = "group < larger and reach >= 4 * other_least and other_reach >= 4 * least"
    meeting = places.join(other, "token").where(possible).select(
        F.col("group.root").alias("asking"), F.col("larger.root").alias("root")
    ).distinct()
    meeting = stored(meeting, "meeting-groups")

    wanted = groups.join(meeting.select("root").distinct(), "root", "left_semi").join(sets.select("set_key", "tokens"), "set_key")
    matrix = wanted.groupBy("root", "part").agg(_union("tokens").alias("union"))
    asking = groups.select(F.col("root").alias("asking"), F.col("set_key").alias("a"), F.col("size").alias("size_a")).join(meeting, "asking")
    bounded = asking.join(matrix, "root").join(sets.select(F.col("set_key").alias("a"), "tokens"), "a")
    opened = bounded.where(overlap("tokens", "union") >= F.floor((4 * F.col("size_a") + 4) / 5)).select("a", "root", "part")
    inside = opened.join(groups.select("root", "part", F.col("set_key").alias("b")), ["root", "part"]).select("a", "b")
    roots = connected_components(links.union(_links(inside, sets)))

    named = documents.where("size > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    named = named.join(roots, named.set_key == roots.node, "left").select("set_key", "first_id", F.coalesce("root", "set_key").alias("root"))
    named = stored(named, "named-sets")
    components = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = named.join(components, "root").select("set_key", "component_id")
    linked = documents.where("size > 0").join(classes, "set_key").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    alone = documents.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.union(alone)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without those that are similar to a document of smaller doc_id in their component.

    All columns stay, whatever they are called; repeated rows with the surviving doc_id are kept.
    """
    copies = similar_documents(docs).where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")
