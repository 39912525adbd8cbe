"""Chat formatting: conversations merged into prefix trees, with masks and attention intervals.

Conversations that begin with the same turns share the nodes of these turns. A tree is written depth-first, each
node's tokens once, with a position id per token (its distance from the root along the conversation, not in the
tree) and, per node, the intervals of earlier tokens it may attend to: its ancestors and itself. Trained so, a
conversation gives the same result as if it stood alone.

Conversations are sorted by their turns, which puts shared beginnings next to each other, and trees are cut
where they get too long; a first turn common to very many conversations is then repeated once per tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
TREE_CHARS = 1 << 16
TREE_CONVERSATIONS = 1 << 12

TREES = (
    "text string, node_start array<int>, node_parent array<int>, node_position array<int>, "
    "loss_start array<int>, loss_end array<int>, conv_id array<long>, conv_node array<int>, attention array<array<int>>"
)

_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    r"""Put one more backslash into everything that looks like the start of a control string: `<|` to `<\|`."""
    return _MARK.sub(lambda m: f"<\\{m[1]}|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: f"<{m[1]}|", text)


def format_turn(role: str, text: str) -> str:
    role = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{START}{escape(role)}\n{escape(text)}{END}\n"


def parse_turn(turn: str) -> tuple[str, str]:
    """The role and text of a formatted turn."""
    role, _, text = turn.removeprefix(START).removesuffix(f"{END}\n").partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(text)


@dataclass
class Tree:
    """The nodes of one tree in depth-first order. Places and positions count characters."""

    text: list[str] = field(default_factory=list)
    size: int = 0
    start: list[int] = field(default_factory=list)
    parent: list[int] = field(default_factory=list)
    position: list[int] = field(default_factory=list)
    loss: list[tuple[int, int]] = field(default_factory=list)
    conversations: list[tuple[int | None, int]] = field(default_factory=list)
    path: list[tuple[tuple[str, str], int]] = field(default_factory=list)

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        """Add a conversation that sorts after all earlier ones, so it can only share the latest path."""
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            above = self.path[-1][1] if self.path else -1
            position = self.position[above] + self._length(above) if self.path else 0
            written = format_turn(*turn)
            if turn[0] == LEARNED_ROLE:
                begin = self.size + len(format_turn(turn[0], "")) - len(END) - 1
                self.loss.append((begin, self.size + len(written) - len(END) - 1))
            else:
                self.loss.append((self.size, self.size))
            self.path.append((turn, len(self.start)))
            self.start.append(self.size)
            self.parent.append(above)
            self.position.append(position)
            self.text.append(written)
            self.size += len(written)
        self.conversations.append((conv_id, self.path[-1][1]))

    def _length(self, node: int) -> int:
        return len(self.text[node])

    def attention(self) -> list[list[int]]:
        """Per node the intervals [start, end, start, end, ...] it may attend to; neighbours are joined."""
        out: list[list[int]] = []
        for node, above in enumerate(self.parent):
            spans = list(out[above]) if above >= 0 else []
            if spans and spans[-1] == self.start[node]:
                spans[-1] += self._length(node)
            else:
                spans += [self.start[node], self.start[node] + self._length(node)]
            out.append(spans)
        return out


def build_trees(conversations: DataFrame, tree_chars: int = TREE_CHARS) -> DataFrame:
    """One row per tree (see TREES) from rows of (conv_id, turn, role, text).

    Turns are ordered by turn (null first), then role and text, so repeated turn numbers have a fixed order.
    A null role or text is an empty one, a null conv_id is a conversation like any other, repeated rows are kept,
    and other columns aren't read. A conversation always stays in one tree.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.select(F.col("conv_id").cast("long"), turn.alias("row"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    turns = F.transform("rows", lambda r: F.struct(r.role.alias("role"), r.text.alias("text"))).alias("turns")
    order = F.transform(F.slice("turns", 1, 4), lambda r: F.xxhash64(r.role, r.text)).alias("beginning")
    near = whole.select("conv_id", turns).select("*", order).repartitionByRange("beginning", "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree()
        for batch in batches:
            ids = batch.column("conv_id").to_pylist()
            for conv_id, turns in zip(ids, batch.column("turns")):
                if tree.size > tree_chars or len(tree.conversations) >= TREE_CONVERSATIONS:
                    yield _row(tree)
                    tree = Tree()
                tree.add(conv_id, [(t["role"].as_py(), t["text"].as_py()) for t in turns])
        if tree.conversations:
            yield _row(tree)

    return near.sortWithinPartitions("beginning", "turns", "conv_id").select("conv_id", "turns").mapInArrow(run, TREES)


def _row(tree: Tree) -> pa.RecordBatch:
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    ids, nodes = zip(*tree.conversations)
    begins, ends = zip(*tree.loss)
    columns = [
        pa.array(["".join(tree.text)]), pa.array([tree.start], ints), pa.array([tree.parent], ints), pa.array([tree.position], ints),
        pa.array([begins], ints), pa.array([ends], ints), pa.array([ids], longs), pa.array([nodes], ints),
        pa.array([tree.attention()], pa.list_(ints)),
    ]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in TREES.split(", ")])


def read_conversation(tree: dict, node: int) -> Iterator[tuple[str, str]]:
    """The turns from the root to a node: the formatted text and what of it is under the loss mask."""
    path = []
    while node >= 0:
        path.append(node)
        node = tree["node_parent"][node]
    ends = [*tree["node_start"][1:], len(tree["text"])]
    for n in reversed(path):
        yield tree["text"][tree["node_start"][n] : ends[n]], unescape(tree["text"][tree["loss_start"][n] : tree["loss_end"][n]])


def conversation_digests(trees: DataFrame) -> DataFrame:
    """Per conversation, read back from its tree: turns, characters and checksums of its text and loss mask."""
    kinds = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in kinds.split(", ")]
        for batch in batches:
            for tree in batch.to_pylist():
                rows = []
                for conv_id, node in zip(tree["conv_id"], tree["conv_node"]):
                    written, learned = zip(*read_conversation(tree, node))
                    turns = "".join(f"{role}\n{text}\n" for role, text in map(parse_turn, written))
                    loss = "".join(learned)
                    rows.append((
                        conv_id, len(written), sha256(turns.encode("utf-8", "surrogatepass")).hexdigest(), len(loss),
                        sha256(loss.encode("utf-8", "surrogatepass")).hexdigest(), sum(map(len, written)),
                    ))
                columns = [pa.array(x, pa.string() if n.endswith("256") else pa.int64()) for n, x in zip(names, zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, names)

    parts = ("text", "node_start", "node_parent", "loss_start", "loss_end", "conv_id", "conv_node")
    return trees.select(*parts).mapInArrow(run, kinds)
