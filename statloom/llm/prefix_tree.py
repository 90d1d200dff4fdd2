"""The tree of common beginnings of conversations: who shares which first turns, and how many tokens that saves.

Every turn is named by a digest, so texts are moved once, to put turns in order. Conversations are
then range-sorted by their turns and cut into shards of neighbours. A hot conversation, or a first turn that very many share, is thereby
split over shards. Each shard numbers its turns in a dictionary, builds a ternary search tree over the numbers, inserting medians
first to keep it balanced, and adds up members, leaves and savings in one pass from the last node back.

Only nodes on the first and last path of a shard can go on in its neighbours. Each shard knows how deep it does, and counts
such a node's children, leaves and text only where no other shard does, so the parts of a node simply add up.
"""

import hashlib
import os
from collections import namedtuple
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.words import if_small
from statloom.session import ensure_checkpoint_dir

#: Bytes that name a turn: a digest of role and text, and the text's length.
DIGEST, SIZE = 16, 4
CODE = DIGEST + SIZE
#: Conversations in a shard, as a power of two.
SHARD_BITS = 16
#: Members in a piece of the list that is hashed for a node found in several shards.
PIECE = 1000

NODES = ("node string, parent string, shard bigint, depth bigint, conv_id {kind}, parent_conv_id {kind}, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, ends array<string>")
Row = namedtuple("Row", [field.split()[0] for field in NODES.split(", ")])


def encode_turns(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, place, code) for every turn: its place in its conversation, from 0, and a code of role and text.

    Turns are ordered by ``order``, null first; turns at the same place by role and text. A null role or text is an
    empty one. Repeated rows are turns of their own.
    """
    rows = turns.select(F.col(key).alias("conv_id"), F.col(order).alias("at"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text"))
    size = F.octet_length("text")
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("at").asc_nulls_first(), "role", "text")
    return rows.select("conv_id", (F.row_number().over(ordered) - 1).alias("place"),
                       F.concat(digest, F.lpad(F.hex(size), 2 * SIZE, "0")).alias("code"))


class TernaryTree:
    """A ternary search tree over sequences of numbers. Node 0 is the root, and every other node follows its parent."""

    def __init__(self):
        self.number, self.parent, self.depth = [None], [None], [0]
        self.next, self.lower, self.higher = [None], [None], [None]

    def _add(self, number: int, parent: int) -> int:
        self.number.append(number)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for link in (self.next, self.lower, self.higher):
            link.append(None)
        return len(self.number) - 1

    def insert(self, numbers: list[int]) -> list[int]:
        """The nodes from the root to the end of a sequence, which are added where they are missing."""
        path = [0]
        for number in numbers:
            link, at = self.next, path[-1]
            while link[at] is not None:
                at = link[at]
                if number == self.number[at]:
                    break
                link = self.lower if number < self.number[at] else self.higher
            else:
                link[at] = at = self._add(number, path[-1])
            path.append(at)
        return path


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle one before those on either side."""
    parts = [(0, n)]
    for low, high in parts:
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(low, middle), (middle + 1, high)]


def shard_nodes(shard: int, members: dict[bytes, list], before: int, after: int) -> Iterator[Row]:
    """The nodes of one shard, from the conversations that each distinct sequence has.

    The first ``before`` turns of the first sequence are also in the shard before, and the first ``after`` turns of the last one
    in the next; -1 stands for no such shard. Nodes found in several shards get a name, others are complete.
    """
    paths = list(members)
    turns = [[path[i : i + CODE] for i in range(0, len(path), CODE)] for path in paths]
    codes = sorted({code for codes in turns for code in codes})
    numbers = {code: number for number, code in enumerate(codes)}
    tree, routes = TernaryTree(), {}
    for i in medians_first(len(paths)):
        routes[i] = tree.insert([numbers[code] for code in turns[i]])
    size = len(tree.number)
    convs, least, ends = [0] * size, [None] * size, {}
    for i, path in enumerate(paths):
        own = members[path]
        for node in routes[i]:
            convs[node] += len(own)
            if least[node] is None or own[0] < least[node]:
                least[node] = own[0]
        ends[routes[i][-1]] = own
    earlier, later = routes[0][: before + 1], routes[len(paths) - 1][: after + 1]
    names = {}
    for path, route in ((paths[0], earlier), (paths[-1], later)):
        names |= {node: hashlib.md5(path[: CODE * depth]).hexdigest() for depth, node in enumerate(route)}
    earlier, later = set(earlier), set(later)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in reversed(range(size)):
        tokens = int.from_bytes(codes[tree.number[node]][DIGEST:]) if node else 0
        saved[node] += (convs[node] - (node not in earlier)) * tokens
        if tree.next[node] is None:
            leaves[node] += node not in later
        parent = tree.parent[node]
        if node:
            children[parent] += node not in earlier
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    for node in range(size):
        parent, own = tree.parent[node], [str(c) for c in ends.get(node, [])]
        name, above = names.get(node), names.get(parent)
        pieces = [",".join(own[i : i + PIECE]) for i in range(0, len(own), PIECE)] if name else None
        digest = None if name else hashlib.sha256(",".join(own).encode()).hexdigest()
        yield Row(name, above, shard, tree.depth[node], least[node], None if above or parent is None else least[parent], convs[node],
                  children[node], leaves[node], saved[node], digest, pieces)


def hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, ends_sha256) of sorted (node, piece) rows, holding one piece at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, piece in zip(batch["node"].to_pylist(), batch["piece"], strict=True):
            if name != node:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = name, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.as_py().encode())
        if done:
            yield pa.record_batch([pa.array(c, pa.string()) for c in zip(*done, strict=True)], ["node", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_tree(coded: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree of common beginnings: one for each distinct sequence of first turns.

    ``coded`` comes from ``encode_turns``. ``conversations`` may name all conversations (conv_id), so that those without turns count at
    the root. Returns for each node: ``conv_id``, the smallest member, a member being a conversation that starts with the
    node's turns; ``depth`` in turns, 0 for the root; ``parent_conv_id``, null for the root; ``n_convs`` members; ``n_children``;
    ``n_leaves``, the childless nodes below or at it; ``saved_tokens``, the bytes of text that needn't be stored or computed again
    below or at it; ``ends_sha256``, a digest of the members that end there. No conversations give no nodes.
    """
    spark = coded.sparkSession
    ensure_checkpoint_dir(spark)
    rows = coded.select("conv_id", "place", "code")
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    turn = F.when(F.col("code").isNotNull(), F.struct("place", "code"))
    paths = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.code", "")).alias("path"))
    laid_out = (paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                .withColumn("shard", F.shiftright(F.monotonically_increasing_id(), SHARD_BITS)).checkpoint())

    shared = F.udf(lambda a, b: -1 if a is None or b is None else len(os.path.commonprefix([bytes(a), bytes(b)])) // CODE, "int")
    order = Window.orderBy("shard")
    borders = (laid_out.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
               .select("shard", "first", F.lag("last").over(order).alias("earlier")).select("shard", shared("first", "earlier").alias("depth")))
    # Two numbers for each shard of some 65,000 conversations.
    before = {r.shard: r.depth for r in borders.collect()}
    shards = sorted(before)
    following = {shard: before[after] for shard, after in zip(shards, shards[1:], strict=False)}
    depths = spark.sparkContext.broadcast((before, following))
    schema = NODES.format(kind=dict(coded.dtypes)["conv_id"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, following = depths.value
        shard, members, key = None, {}, None

        def nodes() -> Iterator[pa.RecordBatch]:
            found = list(shard_nodes(shard, members, before[shard], following.get(shard, -1))) if members else []
            for start in range(0, len(found), 10_000):
                columns = dict(zip(Row._fields, zip(*found[start : start + 10_000], strict=True), strict=True))
                kinds = {"node": pa.string(), "parent": pa.string(), "conv_id": key, "parent_conv_id": key, "ends_sha256": pa.string(), "ends": pa.list_(pa.string())}
                yield pa.record_batch([pa.array(c, kinds.get(name, pa.int64())) for name, c in columns.items()], list(columns))

        for batch in batches:
            key = batch.schema.field("conv_id").type
            for conv, path, at in zip(*(batch[c].to_pylist() for c in ("conv_id", "path", "shard")), strict=True):
                if at != shard:
                    yield from nodes()
                    shard, members = at, {}
                members.setdefault(path, []).append(conv)
        yield from nodes()

    found = laid_out.mapInArrow(build, schema).checkpoint()
    parts = found.where(F.col("node").isNotNull())
    pieces = parts.select("node", "shard", F.posexplode("ends").alias("at", "piece"))
    ends = pieces.repartition("node").sortWithinPartitions("node", "shard", "at").select("node", "piece").mapInArrow(
        hashed_ends, "node string, ends_sha256 string")
    merged = parts.groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).join(ends, "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")).checkpoint()
    whole = found.where(F.col("node").isNull())
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = whole.where(F.col("parent").isNotNull()).drop("parent_conv_id").unionByName(merged, allowMissingColumns=True)
    parents = if_small(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    return whole.where(F.col("parent").isNull()).select(columns).unionByName(below.join(parents, "parent", "left").select(columns))
