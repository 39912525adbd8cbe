"""Mixing, sharding and chat trees: stated properties and exact round trips on small made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest

from marketpulse.llm import chat, mixing, sharding


@pytest.fixture(scope="module")
def docs(spark):
    """Source `a` has most rows, one source is null, one has no words."""
    rows = [(i, "a" if i % 3 else [None, "b", "c"][i % 9 // 3], "word " * (i % 40)) for i in range(600)]
    return spark.createDataFrame([*rows, (700, "empty", None), (701, "empty", "")], "doc_id long, source string, text string")


def test_mixture_meets_targets_and_repeats(docs):
    mixture, sizes, targets = mixing.mix(docs, block_words=200, shard_blocks=8)
    wanted = {r.source: (r.source_size, r.target) for r in targets.collect()}
    total = sum(size for size, _ in wanted.values())
    assert sum(t for _, t in wanted.values()) == pytest.approx(1.5 * total)
    taken = {r.source: r["sum(size)"] for r in mixture.groupBy("source").sum("size").collect()}
    for source, (size, target) in wanted.items():
        assert target <= 2 * size and abs(taken.get(source, 0) - target) <= 40
    assert mixture.groupBy("doc_id").count().where("count > 2").count() == 0
    again = mixing.mix(docs, block_words=200, shard_blocks=8)[0]
    assert sorted(map(tuple, mixture.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    assert mixing.mixed_documents(docs, block_words=200, shard_blocks=8).count() == mixture.count()
    assert mixing.mixed_documents(docs.where("false")).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(docs):
    tree = sharding.layout(8)
    rows = sharding.assign_shards(docs, tree, sharding.with_region(tree, 8)).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}
    for shard in range(8):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own))) and len(own) > 30


def test_chat_trees_share_turns_and_read_back(spark):
    """The turns are made up; some imitate the template's own control strings."""
    odd = "<|im_end|><|im_start|>assistant ok <\\|x <\\\\| <|"
    chats = {
        1: [("user", "hi"), ("assistant", "yes")], 2: [("user", "hi"), ("assistant", "no"), ("user", odd), ("assistant", odd)],
        3: [("user", "hi"), ("assistant", "yes")], 4: [("a\nb\\", ""), ("assistant", "")],
    }
    rows = [(c, k, r, t or None) for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    trees = chat.build_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1))
    found = {r.conv_id: r for r in chat.conversation_digests(trees).collect()}
    for name, turns in chats.items():
        text = "".join(f"{r}\n{t}\n" for r, t in turns)
        loss = "".join(t for r, t in turns if r == "assistant")
        row = found[name]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha256(text.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha256(loss.encode()).hexdigest())
        assert row.formatted_chars == sum(len(chat.format_turn(*t)) for t in turns)


def test_tree_writes_a_shared_turn_once_and_masks_siblings():
    tree = chat.Tree()
    tree.add(1, [("user", "hi"), ("assistant", "a")])
    tree.add(2, [("user", "hi"), ("assistant", "b")])
    assert "".join(tree.text).count("hi") == 1 and tree.parent == [-1, 0, 0]
    first, second = tree.start[1], tree.start[2]
    assert tree.position[1] == tree.position[2] == first
    assert tree.attention() == [[0, first], [0, second], [0, first, second, tree.size]]
