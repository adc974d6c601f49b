"""A Merkle manifest of a table: one digest for all rows, and a proof for each row.

Rows are the leaves of one tree per group, in order of their ids; the groups'
subroots, in order of the groups, are the leaves of a last tree.  While a
level has several nodes, every two consecutive ones become the SHA-256 of their
hexadecimal digests; a last one without a partner is hashed alone.

The trees are built by time-forward processing.  A node's label is its level
and place, and digests are messages to later labels.  Within a block of
``BLOCK`` leaves a priority queue delivers children's digests to their parent;
a sweep back over the labels then delivers to every node the siblings on its
way up.  Between blocks Spark's sorted shuffle is the queue: the blocks' roots
are the next level's leaves, so ever smaller tables follow, each written to
the shared work folder, and no task holds more than one block at a time.
A leaf's proof is its block's part followed by the suffix of the block's root.

Null ids come first, equal ids in order of their digests; each stays a leaf of
its own.  A null group comes before all others.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.ordering import number_rows
from tillroll.session import fresh_folder

LEVELS = 12
BLOCK = 1 << LEVELS

#: Sides in a proof: the sibling stands left or right of the node, or the node has none.
LEFT, RIGHT, ALONE = "l", "r", "-"


def digest_of(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; null as ``-``."""
    texts = [x.cast("string") for x in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def block_tree(leaves: list[str], levels: int) -> tuple[str, list[str], list[str]]:
    """The node ``levels`` above the leaves, and each leaf's siblings and their sides up to there."""
    queue = [(0, place, digest) for place, digest in enumerate(leaves)]
    runs = []
    while queue[0][0] < levels:
        level, place, digest = heappop(queue)
        run = [digest]
        if queue and queue[0][:2] == (level, place + 1):
            run.append(heappop(queue)[2])
        runs.append((level, place, run))
        heappush(queue, (level + 1, place // 2, digest_of(*run)))
    suffixes = {(levels, 0): ("", "")}
    for level, place, run in reversed(runs):
        siblings, sides = suffixes.pop((level + 1, place // 2))
        if len(run) == 1:
            suffixes[level, place] = siblings, ALONE + sides
        else:
            suffixes[level, place] = run[1] + siblings, RIGHT + sides
            suffixes[level, place + 1] = run[0] + siblings, LEFT + sides
    proofs = [suffixes[0, place] for place in range(len(leaves))]
    return queue[0][2], [x for x, _ in proofs], [x for _, x in proofs]


def _block_proofs(nodes: DataFrame) -> DataFrame:
    """Add each node's block, its part of the proof, and the block's ``top`` digest.

    ``nodes`` has group_no, place, n_nodes (of the group) and digest; other
    columns stay.  A group of one block is built up to its root.
    """
    names = nodes.columns

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            block = pa.Table.from_batches(parts).combine_chunks()
            total = block.column("n_nodes")[0].as_py()
            levels = LEVELS if total > BLOCK else (total - 1).bit_length()
            top, proofs, sides = block_tree(block.column("digest").to_pylist(), levels)
            found = block.to_batches()[0]
            return pa.RecordBatch.from_arrays(
                [*found.columns, pa.array(proofs), pa.array(sides), pa.array([top] * len(proofs))], [*found.schema.names, "proof", "sides", "top"])

        waiting: list[pa.RecordBatch] = []
        key = None
        for batch in (x for x in batches if x.num_rows):
            keys = list(zip(batch.column("group_no").to_pylist(), batch.column("block").to_pylist(), strict=True))
            at = 0
            while at < len(keys):
                end = at
                while end < len(keys) and keys[end] == keys[at]:
                    end += 1
                if waiting and keys[at] != key:
                    yield finished(waiting)
                    waiting = []
                key = keys[at]
                waiting.append(batch.slice(at, end - at))
                at = end
        if waiting:
            yield finished(waiting)

    blocks = nodes.withColumn("block", F.shiftright("place", LEVELS))
    schema = T.StructType([*blocks.schema.fields, *(T.StructField(x, T.StringType()) for x in ("proof", "sides", "top"))])
    return blocks.select(*names, "block").repartition("group_no", "block").sortWithinPartitions("group_no", "place").mapInArrow(build, schema)


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    at = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(at)
    return df.sparkSession.read.schema(df.schema).parquet(at)


def prove(leaves: DataFrame) -> DataFrame:
    """Add to every leaf its group's ``subroot`` and its ``proof`` and ``sides`` up to there.

    ``leaves`` has group_no, place (from 0 in its group), n_nodes (leaves of
    the group) and digest; other columns stay.
    """
    found = _stored(_block_proofs(leaves), "manifest_blocks")
    above = found.where(F.col("n_nodes") > BLOCK).groupBy("group_no", "block").agg(
        F.first("top").alias("digest"), F.first(F.ceil(F.col("n_nodes") / BLOCK)).cast("long").alias("n_nodes"))
    if above.isEmpty():
        return found.select(*leaves.columns, "proof", "sides", F.col("top").alias("subroot"))
    above = prove(above.withColumnRenamed("block", "place")).select(
        "group_no", F.col("place").alias("block"), F.col("proof").alias("_proof"), F.col("sides").alias("_sides"), "subroot")
    none = F.lit("")
    return found.join(above, ["group_no", "block"], "left").select(
        *leaves.columns, F.concat("proof", F.coalesce("_proof", none)).alias("proof"), F.concat("sides", F.coalesce("_sides", none)).alias("sides"),
        F.coalesce("subroot", "top").alias("subroot"))


def merkle_manifest(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", digest_col: str = "leaf") -> DataFrame:
    """The rows with ``subroot``, ``root``, ``proof`` (siblings' digests from the leaf up) and ``sides``.

    ``sides`` has a letter per level: the sibling stands left (l) or right (r),
    or there is none (-).
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    packed = rows.select(group.alias("_group"), F.col(id_col).alias("_order"), F.col(digest_col).alias("digest"), F.struct(*rows.columns).alias("row"))
    placed = number_rows(packed, ["_group"], [F.col("_order"), F.col("digest")], "place")
    placed = placed.withColumn("place", F.col("place") - 1)
    groups = _stored(placed.groupBy("_group").agg(F.count("*").alias("n_nodes")), "manifest_groups")
    numbered = _stored(number_rows(groups.withColumn("_all", F.lit(0)), ["_all"], [F.col("_group")], "group_no"), "manifest_groups")
    leaves = placed.join(numbered.select("_group", "group_no", "n_nodes"), "_group").select("group_no", "place", "n_nodes", "digest", "row")
    proved = prove(leaves)
    tops = proved.where("place = 0").select(
        F.lit(0).cast("long").alias("group_no"), (F.col("group_no") - 1).alias("place"),
        F.lit(numbered.count()).cast("long").alias("n_nodes"), F.col("subroot").alias("digest"))
    last = prove(tops).select((F.col("place") + 1).alias("group_no"), F.col("proof").alias("_proof"), F.col("sides").alias("_sides"),
                              F.col("subroot").alias("root"))
    return proved.join(last, "group_no").select(
        "row.*", "subroot", "root", F.concat("proof", "_proof").alias("proof"), F.concat("sides", "_sides").alias("sides"))


def folded(leaf: Column, proof: Column, sides: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    start = F.struct(leaf.alias("digest"), F.lit(1).alias("at"))

    def step(state: Column, side: Column) -> Column:
        sibling, digest = F.substring(proof, state["at"], F.lit(64)), state["digest"]
        text = F.when(side == LEFT, F.concat(sibling, digest)).when(side == RIGHT, F.concat(digest, sibling)).otherwise(digest)
        return F.struct(F.sha2(text, 256).alias("digest"), (state["at"] + F.when(side == ALONE, 0).otherwise(64)).alias("at"))

    return F.aggregate(F.filter(F.split(sides, ""), lambda x: x != ""), start, step, lambda x: x["digest"])


def tamper_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the manifest of all documents, add 1 to ``n_chars`` of about every seventh, and verify each row by its proof."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    digest = lambda n_chars: row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])
    rows = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), digest(changed).alias("claimed"))
    return merkle_manifest(rows).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
        folded(F.col("claimed"), F.col("proof"), F.col("sides")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
