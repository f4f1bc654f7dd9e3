"""The trie of conversation prefixes: who shares which first turns, and what storing them once would save.

Conversations are range-sorted by their turns, so that a node's members stand together and
most nodes lie within one shard. Only the paths that lead from one shard into the next can
have members in several. These paths form a small skeleton, which every task gets; each
task finishes all other nodes of its shard in one pass and gives the skeleton's nodes in
parts, which are then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby, pairwise
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagehand.llm.tables import rows, sql_type
from stagehand.session import checkpoint_root, stored

#: Bytes of a path for each turn: 16 of a digest of role and text, 8 of the text's length.
STEP = 24
BATCH = 10_000


def step(role: str, text: str) -> Column:
    """One turn of a path in hexadecimal digits."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text), 256)
    return F.concat(F.left(digest, F.lit(32)), F.lpad(F.hex(F.octet_length(text).cast("bigint")), 16, "0"))


def shared_steps(a: bytes, b: bytes) -> int:
    """How many turns two paths share from the start."""
    n = min(len(a), len(b)) // STEP
    if a[: n * STEP] == b[: n * STEP]:
        return n
    return next(i for i in range(n) if a[i * STEP : (i + 1) * STEP] != b[i * STEP : (i + 1) * STEP])


class Node:
    """A node whose members are being read. Its own row is finished when the first path outside it comes."""

    def __init__(self, depth: int, size: int, key: object | None, new: bool):
        self.depth = depth
        self.size = size  # bytes of its last text
        self.key = key  # digest of its path if it belongs to the skeleton
        self.new = new  # no earlier shard has members
        self.first = None  # smallest member
        self.members = self.children = self.leaves = self.saved = 0
        self.has_child = False
        self.ends: list = []
        self.waiting: list[list] = []  # rows of finished children, which lack only this node's smallest member

    def add(self, members: int, first: object) -> None:
        self.members += members
        self.first = first if self.first is None else min(self.first, first)


def walk(paths: Iterable[tuple[bytes, int]], before: bytes | None, after: bytes | None) -> Iterator[list]:
    """Rows of the nodes of one shard, from its sorted ``(path, conv_id)``.

    ``before`` and ``after`` are the skeleton's paths at the shard's borders: what its first path
    shares with the last one before it, and its last path with the next one; None at the ends.
    """
    stack: list[Node] = []
    last = b""

    def close(goes_on: bool = False) -> Iterator[list]:
        node = stack.pop()
        parent = stack[-1] if stack else None
        node.leaves += not (goes_on or node.has_child)
        node.saved += node.size * (node.members - node.new)
        for row in node.waiting:
            row[2] = node.first
            yield row
        if parent:
            parent.add(node.members, node.first)
            parent.leaves += node.leaves
            parent.saved += node.saved
        row = [node.first, node.depth, None, node.members, node.children, node.leaves, node.saved]
        above = parent and parent.key and parent.key.digest()
        ends = ",".join(map(str, node.ends))
        if node.key:
            yield [*row, None, node.key.digest(), above, ends]
        else:
            row += [hashlib.sha256(ends.encode()).hexdigest(), None, above, None]
            if above:
                yield row
            else:
                parent.waiting.append(row)

    for path, conv in paths:
        while len(stack) > shared_steps(last, path) + 1:
            yield from close()
        known = -1 if before is None else shared_steps(before, path)
        skeleton = max(known, -1 if after is None else shared_steps(after, path), 0)
        for depth in range(len(stack), len(path) // STEP + 1):
            turn, key = path[(depth - 1) * STEP : depth * STEP] if depth else b"", None
            if depth <= skeleton:
                key = stack[-1].key.copy() if depth else hashlib.blake2b(digest_size=16)
                key.update(turn)
            if stack:
                stack[-1].has_child = True
                stack[-1].children += depth > known
            stack.append(Node(depth, int.from_bytes(turn[16:]), key, depth > known))
        stack[-1].add(1, conv)
        stack[-1].ends.append(conv)
        last = path
    while stack:
        yield from close(after is not None and len(stack) - 1 <= shared_steps(after, last))


def added_up(parts: Iterable[tuple]) -> Iterator[list]:
    """The skeleton's nodes from their parts, which stand together in the order of the shards."""
    for _, group in groupby(parts, lambda part: part[8]):
        total, ends, started = None, hashlib.sha256(), False
        for part in group:
            if total is None:
                total = [*part]
            else:
                total[0] = min(total[0], part[0])
                total[3:7] = map(add, total[3:7], part[3:7])
            if part[10]:
                ends.update((b"," if started else b"") + part[10].encode())
                started = True
        yield [*total[:7], ends.hexdigest(), total[8], total[9], None, None]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of ``turns(conv_id, turn, role, text)``.

    ``conv_id`` is the smallest member, a conversation that starts with the node's turns, and
    ``depth`` the number of these turns; both together name a node. ``parent_conv_id`` is the
    parent's smallest member, null for the root, which every conversation starts with. ``n_convs``
    counts members, ``n_children`` and ``n_leaves`` nodes below. ``saved_tokens`` is the number of
    UTF-8 bytes of text in the node's subtree that needn't be stored or computed again, and
    ``ends_sha256`` a digest of the members that have no further turn.

    Turns stand in the order of ``turn``, null first; equal ones in a fixed order that depends
    on what they say. Repeated rows are turns of their own. Null roles and texts are empty. Rows without a
    ``conv_id`` belong to no conversation. Ids in ``conversations(conv_id)`` count even without
    any turn. Without conversations there is no root. One conversation's path, 24 bytes a turn, must fit into a row.
    """
    spark, id_type = turns.sparkSession, sql_type(turns, "conv_id")
    steps = turns.select("conv_id", F.struct("turn", step("role", "text").alias("step")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    paths = (
        steps.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step"))["step"].alias("steps"))
        .select(F.unhex(F.array_join("steps", "")).alias("path"), "conv_id")
    )
    checkpoint_root(spark)
    sharded = (
        paths.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .withColumn("shard", F.spark_partition_id())
        .checkpoint()  # keeps the order and the shards
    )
    ends = sharded.groupBy("shard").agg(F.min("path"), F.max("path")).sort("shard").collect()
    borders = [bytes(b[1][: shared_steps(a[2], b[1]) * STEP]) for a, b in pairwise(ends)]
    around = zip([None, *borders], [*borders, None], strict=True)
    skeleton = spark.sparkContext.broadcast({e["shard"]: edges for e, edges in zip(ends, around, strict=False)})

    schema = (
        f"conv_id {id_type}, depth bigint, parent_conv_id {id_type}, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string, node binary, parent binary, ends string, shard int"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def batches(found: Iterator[list]) -> Iterator[pa.RecordBatch]:
        for part in batched(found, BATCH):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*part), arrow_schema, strict=True)], schema=arrow_schema
            )

    def nodes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = chain.from_iterable(map(rows, parts))
        for shard, members in groupby(read, lambda row: row[2]):
            found = walk(((path, conv) for path, conv, _ in members), *skeleton.value[shard])
            yield from batches([*row, shard] for row in found)

    def whole(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches(added_up(chain.from_iterable(map(rows, parts))))

    found = stored(sharded.mapInArrow(nodes, schema), "trie-nodes")
    parts = found.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard")
    joints = stored(parts.mapInArrow(whole, schema), "trie-skeleton")
    below = found.where("node IS NULL AND parent IS NOT NULL").unionByName(joints).drop("parent_conv_id")
    parents = joints.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    finished = found.where("node IS NULL AND parent IS NULL")
    columns = arrow_schema.names[:8]
    return finished.select(columns).unionByName(below.join(parents, "parent", "left").select(columns))
