"""Repeated passages, the manifest and vector codes against plain versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from marketpulse.llm import manifest, substring_dedup, vector_codes

RNG = np.random.default_rng(11)
WORDS = [f"m{i}" for i in range(40)]


def made(length):
    return " ".join(RNG.choice(WORDS, length))


PASSAGE = made(70)
#: Made-up documents with shared passages, one that repeats itself, long runs of one word, null, empty and blank ones.
TEXTS = [
    made(200), f"{made(50)} {PASSAGE} {made(30)}", f"{PASSAGE.replace(' ', '  ')}\n{made(10)}", " ".join(PASSAGE.split()[:19]), None, "", " \t\n ",
    "la " * 60, "na la " + "la " * 45 + "end", f"{made(40)} " * 3, " ".join(PASSAGE.split()[3:40] + ["new"] + PASSAGE.split()[41:]), "la " * 60,
    "ab cd " * 30, PASSAGE.upper(), made(5_000), "é ñ " * 20,
]


def kept_words(texts, width):
    """Texts by ascending id, each without the words that a window seen earlier covers."""
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - width + 1):
            window = tuple(words[at : at + width])
            gone |= set(range(at, at + width)) if window in seen else set()
            seen.add(window)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize("width", [20, 12])
def test_repeated_passages_match_a_plain_search(spark, width):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, symbol string, start int")
    found = {r.doc_id: tuple(r)[1:] for r in substring_dedup.drop_repeated_passages(docs, width).collect()}
    assert found == dict(enumerate(kept_words(TEXTS, width)))


def test_copies_with_one_id_and_rows_without_id_stay_whole(spark):
    rows = [(None, PASSAGE), (1, PASSAGE), (1, PASSAGE), (2, PASSAGE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in substring_dedup.drop_repeated_passages(docs).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 70)]
    assert substring_dedup.drop_repeated_passages(docs.where("false")).count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def way(tree, at):
    """The digests left and right of a leaf's way to the root."""
    out = []
    for nodes in tree[:-1]:
        run = at // 16 * 16
        out.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 16])))
        at //= 16
    return out


def test_manifest_proofs_match_plain_trees(spark):
    """Sources of 1, 17, 300 and 16 documents, one of them null, and 20 of a single document each."""
    sources = [None] * 17 + ["b"] * 300 + ["é"] + ["B"] * 16 + [f"s{i}" for i in range(20)]
    rows = [(i * 7 % 1000, s, None if i % 5 else "en", i, None if i % 11 == 0 else f"Text {i}" * (i % 3)) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[1], []).append((row[0], sha("".join(map(field, row)))))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: levels([leaf for _, leaf in trees[s]]) for s in order}
    top = levels([built[s][-1][0] for s in order])

    tree = manifest.build_manifest(manifest.leaf_digests(docs))
    assert tree.root == top[-1][0]
    received = manifest.leaf_digests(docs.replace("Text 7", "text 7", "text"))
    found = {r.doc_id: r for r in manifest.prove(tree, received).collect()}
    for number, source in enumerate(order):
        for at, (doc_id, leaf) in enumerate(trees[source]):
            row, beside = found.pop(doc_id), way(built[source], at) + way(top, number)
            assert (row.leaf, row.subroot, row.siblings) == (leaf, built[source][-1][0], "".join(a + b for a, b in beside))
            assert (row.folded_root == tree.root) == (doc_id != 49)
    assert not found


def test_manifest_proves_some_documents_and_handles_odd_tables(spark):
    docs = spark.createDataFrame([(i, "a", "en", 1, "t") for i in range(400)], "doc_id long, source string, lang string, n_chars long, text string")
    tree = manifest.build_manifest(manifest.leaf_digests(docs))
    found = manifest.prove(tree, manifest.leaf_digests(docs.where("doc_id in (3, 399)"))).collect()
    assert sorted(r.doc_id for r in found) == [3, 399] and {r.folded_root for r in found} == {tree.root}

    empty = manifest.build_manifest(manifest.leaf_digests(docs.where("false")))
    assert empty.root is None and manifest.prove(empty, manifest.leaf_digests(docs)).count() == 0
    one = docs.where("doc_id = 3")
    twice = manifest.build_manifest(manifest.leaf_digests(one.union(one)))
    assert {r.folded_root for r in manifest.prove(twice, manifest.leaf_digests(one)).collect()} == {twice.root}
    lone = manifest.build_manifest(manifest.leaf_digests(one))
    assert [(r.siblings, r.folded_root == lone.root == r.leaf) for r in manifest.prove(lone, manifest.leaf_digests(one)).collect()] == [("", True)]


def plain_codes(vectors, entries, rounds):
    books = vectors[:entries].transpose(1, 0, 2).copy()

    def nearest():
        distances = ((vectors[:, :, None] - books[None]) ** 2).sum(3)
        return distances.argmin(2), distances.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = nearest()
        for part in range(books.shape[0]):
            for entry in range(books.shape[1]):
                own = vectors[codes[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    return *nearest(), books


def test_vector_codes_match_plain_search(spark):
    """Random vectors with copies, ties and unusable rows."""
    rows = [(i, x.tolist(), int(i % 3) if i % 4 else None) for i, x in enumerate(RNG.normal(0, 0.2, (500, 16)).astype(np.float32))]
    rows += [(500 + i, rows[0][1], 1) for i in range(40)]
    bad = [(900, None, 1), (901, [], 1), (902, [0.1] * 15 + [None], 1), (903, [float("nan")] * 16, 1), (904, [float("inf")] + [0.0] * 15, 1)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int").repartition(3)
    ints = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(int).reshape(len(rows), 4, 4)
    codes, errors, books = plain_codes(ints, 256, 4)
    labels = {label: sum(int(e) for e, r in zip(errors, rows) if r[2] == label) for label in (0, 1, 2, None)}
    digest = sha(",".join(map(str, books.reshape(-1).tolist())))
    found = {r.vec_id: tuple(r)[1:] for r in vector_codes.vector_report(table).collect()}
    assert found == {r[0]: (codes[i].astype(np.uint8).tobytes().hex(), int(errors[i]), labels[r[2]], digest) for i, r in enumerate(rows)}
    assert vector_codes.vector_report(table.where("vec_id >= 900")).collect() == []


def test_vector_codes_name_close_vectors(spark):
    rows = [(i, x.tolist(), 0) for i, x in enumerate(RNG.normal(0, 0.2, (20, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    books = vector_codes.train_codebooks(table)
    for row in vector_codes.decode_vectors(vector_codes.encode_vectors(table, books), books).collect():
        assert np.abs(np.array(row.approximation) - rows[row.vec_id][1]).max() <= 1 / 1024
