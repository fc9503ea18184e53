"""Prefix trie of conversations: which openings they share, and how much text storing these once would save.

Conversations are range-partitioned by their turns, so that those with equal openings lie together and an
opening shared by a third of them still spreads over many tasks. Each task builds a z-fast trie. Runs of turns
without a branch are one compacted node, found in a hash table by its handle: the prefix whose length has the
most trailing zero bits within the node. A fat binary search over these handles finds where a
conversation leaves the trie with about as many look-ups as its length has bits, which pays for long ones.

Conversations are inserted in batches. Subtrees that the sorted input has passed are expanded into one row
per turn and dropped, so a task holds a batch and little more. Nodes on the two borders of a partition
may go on in its neighbours; these few are added up at the end, in order. Texts stay behind: only 16 bytes
per turn are shuffled. The digests of one conversation must fit into a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.rows import stored
from reelhouse.session import ship_with_tasks

ID = "conv_id"
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
#: Ids in one piece of a border node's list of conversations.
_PIECE = 1000

_FIELDS = [(ID, pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("ends_sha256", pa.string())]
#: `key` and `parent_key` name nodes whose children were expanded earlier; `part` and `place` order those on the
#: borders of a partition, whose `size` and `ends` are still to be summed up.
_BORDER = [("key", pa.binary()), ("parent_key", pa.binary()), ("part", pa.int64()), ("place", pa.int64()), ("size", pa.int64()), ("ends", pa.binary())]
_SCHEMA = pa.schema(_FIELDS + _BORDER)
_DDL = ", ".join(f"{f.name} {({'int64': 'long'}).get(str(f.type), str(f.type))}" for f in _SCHEMA)


def gathered_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation, (conv_id, turns), from rows of (conv_id, turn, role, text).

    Turns are in ascending order, null first; equal ones are ordered by role and text. Null roles and texts become empty.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(ID).agg(turns.alias("turns"))


def two_fattest(low: int, high: int) -> int:
    """The number above `low` and up to `high` with the most trailing zero bits."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Node:
    """A compacted node: turns `top` + 1 to `depth` of all conversations that pass through it."""

    __slots__ = ("parent", "top", "keys", "sizes", "children", "ends", "members", "least", "kids", "leaves", "saved")

    def __init__(self, parent: _Node | None, keys: list[bytes], sizes: list[int]):
        self.parent, self.top, self.keys, self.sizes = parent, parent.depth if parent else -1, keys, sizes
        self.children: dict[bytes, _Node] = {}
        self.ends: list[int] = []
        # Sums over the subtrees that were expanded already.
        self.members, self.least, self.kids, self.leaves, self.saved = 0, None, 0, 0, 0

    @property
    def depth(self) -> int:
        return self.top + len(self.keys)

    def include(self, members: int, least: int | None) -> None:
        self.members += members
        if least is not None:
            self.least = least if self.least is None else min(self.least, least)


class ZFastTrie:
    """Conversations as sequences of prefix keys: `path[d]` stands for the first d turns."""

    def __init__(self):
        self.root = _Node(None, [b""], [0])
        self.handles: dict[bytes, _Node] = {}

    def _handle(self, node: _Node) -> bytes:
        return node.keys[two_fattest(node.top, node.depth) - node.top - 1]

    def exit_node(self, path: list[bytes]) -> _Node:
        """The node at which the conversation ends or leaves the trie."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.depth < len(path) and path[found.depth] == found.keys[-1]:
                node, low = found, found.depth
            else:
                return found
        return node.children.get(path[node.depth + 1], node) if node.depth + 1 < len(path) else node

    def insert(self, path: list[bytes], sizes: list[int]) -> _Node:
        """The node that ends with the conversation, made if need be; `sizes[d]` belongs to turn d."""
        node = self.exit_node(path)
        low, high = 0, min(len(node.keys), len(path) - 1 - node.top)
        while low < high:  # keys agree up to the point of exit and nowhere after it
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.keys[middle - 1] == path[node.top + middle] else (low, middle - 1)
        if low < len(node.keys):
            node = self._split(node, low)
        if node.depth + 1 < len(path):
            leaf = _Node(node, path[node.depth + 1 :], sizes[node.depth + 1 :])
            node.children[leaf.keys[0]] = self.handles[self._handle(leaf)] = leaf
            node = leaf
        return node

    def _split(self, node: _Node, at: int) -> _Node:
        """A new node with the first `at` turns of the node, above what is left of it."""
        del self.handles[self._handle(node)]
        upper = _Node(node.parent, node.keys[:at], node.sizes[:at])
        node.parent.children[upper.keys[0]] = upper
        node.parent, node.top, node.keys, node.sizes = upper, upper.depth, node.keys[at:], node.sizes[at:]
        upper.children[node.keys[0]] = node
        for changed in (upper, node):
            self.handles[self._handle(changed)] = changed
        return upper

    def remove(self, node: _Node) -> None:
        del self.handles[self._handle(node)], node.parent.children[node.keys[0]]


_NONE = hashlib.sha256().hexdigest()


def _joined(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def _expand(trie: ZFastTrie, top: _Node) -> Iterator[tuple]:
    """Rows of a finished subtree, from its leaves up; its sums go to the node above, which stays."""
    order, todo = [], [top]
    while todo:
        order.append(node := todo.pop())
        todo.extend(node.children.values())
    # Rows of earlier batches know these nodes by key only.
    named = {id(node): node.keys[-1] for node in order if node.kids}
    no_border = (None,) * (len(_BORDER) - 1)
    waiting = {}  # rows whose parent's smallest conversation is not known yet
    for node in reversed(order):
        node.include(len(node.ends), min(node.ends, default=None))
        for row in waiting.pop(id(node), ()):
            yield (*row[:2], node.least, *row[3:], *no_border)
        kids, ends, key = node.kids, hashlib.sha256(_joined(node.ends)).hexdigest(), named.get(id(node))
        node.leaves = node.leaves or 1
        for depth in range(node.depth, node.top, -1):
            node.saved += (node.members - 1) * node.sizes[depth - node.top - 1]
            row = (node.least, depth, node.least, node.members, kids, node.leaves, node.saved, ends, key)
            kids, ends, key = 1, _NONE, None
            if depth > node.top + 1:
                yield (*row, *no_border)
        above = node.parent
        above.include(node.members, node.least)
        above.kids, above.leaves, above.saved = above.kids + 1, above.leaves + node.leaves, above.saved + node.saved
        trie.remove(node)
        if node is top:
            yield (*row[:2], None, *row[3:], above.keys[-1], *no_border[1:])
        else:
            waiting.setdefault(id(above), []).append(row)


def _open_nodes(trie: ZFastTrie, borders: set[bytes]) -> list[_Node]:
    """The nodes on the borders, parents first and in the order of the input."""
    found, todo = [], [trie.root]
    while todo:
        found.append(node := todo.pop())
        todo.extend(child for child in reversed(node.children.values()) if child.keys[-1] in borders)
    return found


def _border_rows(trie: ZFastTrie, borders: set[bytes], part: int) -> Iterator[tuple]:
    nodes = _open_nodes(trie, borders)
    for node in reversed(nodes):
        node.include(len(node.ends), min(node.ends, default=None))
        if node.parent:
            node.parent.include(node.members, node.least)
    place = 0
    for node in nodes:
        for i, (key, size) in enumerate(zip(node.keys, node.sizes), 1):
            last = i == len(node.keys)
            sums = (node.kids, node.leaves, node.saved) if last else (0, 0, 0)
            yield (node.least, node.top + i, None, node.members, *sums, None, key, None, part, place, size, None)
            place += 1
        for i in range(0, len(node.ends), _PIECE):
            yield (None, node.depth, None, 0, 0, 0, 0, None, key, None, part, place, size, _joined(node.ends[i : i + _PIECE]))
            place += 1


def _batches(rows: Iterator[tuple], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([list(c) for c in zip(*held)], schema=_SCHEMA)
            held = []
    if held:
        yield pa.record_batch([list(c) for c in zip(*held)], schema=_SCHEMA)


def _task_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the trie of one partition, whose conversations come sorted by turns and id."""

    def rows():
        trie, first, turns, node, path = ZFastTrie(), None, None, None, None
        for batch in batches:
            for conv_id, digests, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                if digests != turns:
                    turns, path = digests, [b""]
                    for digest in digests:
                        path.append(hashlib.md5(path[-1] + digest).digest())
                    node = trie.insert(path, [0, *sizes])
                    first = first or path
                node.ends.append(conv_id)
            borders = {*(first or ()), *(path or ())}
            for kept in _open_nodes(trie, borders):
                for child in [c for c in kept.children.values() if c.keys[-1] not in borders]:
                    yield from _expand(trie, child)
        if first:
            yield from _border_rows(trie, {*first, *path}, TaskContext.get().partitionId())

    return _batches(rows())


def _joined_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final rows of the border nodes of all partitions, which come in order; only one path is held."""

    def rows():
        path = []  # per depth: key, size, id, members, children, leaves, saved, hash of the ends, what comes before the next of them

        def close(depth):
            while len(path) > depth:
                key, size, least, members, kids, leaves, saved, ends, _ = path.pop()
                leaves, saved = leaves or 1, saved + (members - 1) * size
                above = path[-1] if path else None
                if above:
                    above[4], above[5], above[6] = above[4] + 1, above[5] + leaves, above[6] + saved
                yield (least, len(path), None, members, kids, leaves, saved, ends.hexdigest(), key, above and above[0], *(None,) * 4)

        for batch in batches:
            for r in batch.to_pylist():
                depth = r["depth"]
                if len(path) == depth or path[depth][0] != r["key"]:
                    yield from close(depth)
                    path.append([r["key"], r["size"], r[ID], 0, 0, 0, 0, hashlib.sha256(), b""])
                node = path[depth]
                if r[ID] is not None:
                    node[2] = min(node[2], r[ID])
                for i, count in enumerate(COUNTS, 3):
                    node[i] += r[count]
                if r["ends"]:
                    node[7].update(node[8] + r["ends"])
                    node[8] = b","
        yield from close(0)

    return _batches(rows())


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (depth 0) on.

    `conversations` has a conv_id and `turns`, an array of (role, text) without nulls. Columns: conv_id, the
    smallest conversation that starts so; depth, in turns; parent_conv_id, that of the opening without its
    last turn (null at the root); n_convs; n_children and n_leaves, openings one turn longer and longest ones;
    saved_tokens, bytes saved below and including this opening if each turn were stored once; ends_sha256,
    SHA-256 of the ids of the conversations that end here, comma-joined. Conversations without turns end
    at the root. Those without an id cannot be named and are left out. An empty table gives none.
    """
    digests = F.transform("turns", lambda t: F.unhex(F.md5(F.concat(F.char_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))))
    sizes = F.transform("turns", lambda t: F.octet_length(t["text"]))
    named = conversations.filter(F.col(ID).isNotNull())
    paths = stored(named.select(F.col(ID).cast("long"), digests.alias("path"), sizes.alias("sizes")))
    nodes = stored(paths.repartitionByRange("path", ID).sortWithinPartitions("path", ID).mapInArrow(_task_nodes, _DDL))

    # At most two paths per partition.
    borders = stored(nodes.filter("place IS NOT NULL").repartition(1).sortWithinPartitions("part", "place").mapInArrow(_joined_borders, _DDL))
    inner = nodes.filter("place IS NULL")
    names = borders.union(inner.filter("key IS NOT NULL")).select(F.col("key").alias("parent_key"), F.col(ID).alias("_parent"))
    below = inner.filter("parent_key IS NOT NULL").union(borders).join(names, "parent_key", "left").withColumn("parent_conv_id", F.col("_parent"))
    columns = [name for name, _ in _FIELDS]
    return inner.filter("parent_key IS NULL").select(*columns).union(below.select(*columns))


ship_with_tasks(__name__)
