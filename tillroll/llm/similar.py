"""Join texts whose sets of five-word shingles are similar, with Bayesian pruning.

Equal texts form a class, and only one text of each class is compared.
Classes that agree on all MinHash values of a band are candidates.  A
candidate's MinHash values are compared some at a time, and it is dropped when
the posterior probability that its similarity reaches the threshold is below
``TOLERANCE``; what is left is verified on the whole shingle sets.

A bucket with up to ``ALL_PAIRS`` classes gives all its pairs as rows.  Larger
buckets are merged into crowds: those with the same hub, the class that shares
most buckets with others, are one crowd.  A crowd is dealt into blocks, and
tasks compare every two blocks as matrices.  They count every link but return
only as many as hold the blocks together, so no row is made for each pair.

Null texts and texts without words are similar to nothing and form classes of
their own.  Rows with equal ids are one document.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import map_slices, texts_of
from tillroll.llm.components import connected_components
from tillroll.llm.shingles import mixed, shingle_hashes
from tillroll.session import fresh_folder

THRESHOLD = 0.8
TOLERANCE = 1e-4
HASHES, BAND, STEP = 128, 4, 32
ALL_PAIRS = 16
BLOCK_TEXTS, BLOCK_CHARS = 512, 8 << 20
MATRIX_COLUMNS = 4096

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, HASHES, np.uint32)

SIGNED = "doc_id long, digest string, signature binary"


def signatures(texts: list[str]) -> np.ndarray:
    """The MinHash values of each text; texts without words have the largest value throughout."""
    shingles, ends = shingle_hashes(texts)
    counts = np.diff(ends, prepend=0)
    found = np.full((len(texts), HASHES), 0xFFFFFFFF, np.uint32)
    if len(shingles):
        low, starts = shingles.astype(np.uint32), (ends - counts)[counts > 0]
        for k in range(HASHES):
            found[counts > 0, k] = np.minimum.reduceat(low * FACTORS[k] + OFFSETS[k], starts)
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """A key for each band of each signature."""
    bands = found.reshape(len(found), -1, BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(BAND):
        keys = mixed(keys * np.uint64(31) + bands[:, :, k] + np.uint64(1))
    return keys.astype(np.int64)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After each step of values, the fewest equal ones with which a pair stays; any similarity is as likely beforehand."""
    def reaches(equal: int, seen: int) -> float:
        return sum(comb(seen + 1, k) * threshold**k * (1 - threshold) ** (seen + 1 - k) for k in range(equal + 1))

    return [next(k for k in range(seen + 1) if reaches(k, seen) >= tolerance) for seen in range(STEP, HASHES + 1, STEP)]


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    at = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(at)
    return df.sparkSession.read.schema(df.schema).parquet(at)


def candidates(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (a < b) of classes that share a small bucket, and the members (hub, rep) of each crowd."""
    def keys(batch: pa.RecordBatch) -> dict:
        found = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, HASHES)
        bands = band_keys(found)
        return {"rep": np.repeat(batch.column(0).to_numpy(), bands.shape[1]), "bucket": bands.ravel()}

    spark = classes.sparkSession
    rows = map_slices(classes.select("rep", "signature"), keys, spark.createDataFrame([], "rep long, bucket long").schema)
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = _stored(rows.join(sizes, "bucket"), "buckets")
    small = shared.where(F.col("n") <= ALL_PAIRS).select("bucket", "rep")
    pairs = small.withColumnRenamed("rep", "a").join(small.withColumnRenamed("rep", "b"), "bucket").where("a < b").select("a", "b")
    large = shared.where(F.col("n") > ALL_PAIRS)
    weight = large.groupBy("rep").agg(F.sum("n").alias("weight"))
    hubs = large.join(weight, "rep").groupBy("bucket").agg(F.max(F.struct("weight", "rep"))["rep"].alias("hub"))
    return pairs.distinct(), _stored(large.join(hubs, "bucket").select("hub", "rep").distinct(), "crowds")


def pruned_pairs(pairs: DataFrame, classes: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """The pairs that can still reach the threshold after their MinHash values were compared step by step.

    Pairs with a common crowd (``hubs`` of the classes) are left to it.
    """
    least = least_matches(threshold, tolerance)

    def prune(batch: pa.RecordBatch) -> dict:
        one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, HASHES) for k in (2, 3))
        left, equal = np.arange(batch.num_rows), np.zeros(batch.num_rows, int)
        for step, enough in enumerate(least):
            some = slice(step * STEP, (step + 1) * STEP)
            equal = equal + (one[left, some] == other[left, some]).sum(1)
            left, equal = left[equal >= enough], equal[equal >= enough]
        return {"a": batch.column(0).take(pa.array(left)), "b": batch.column(1).take(pa.array(left))}

    side = lambda x: classes.select(F.col("rep").alias(x), F.col("signature").alias(f"signature_{x}"), F.col("hubs").alias(f"hubs_{x}"))
    apart = ~F.coalesce(F.arrays_overlap("hubs_a", "hubs_b"), F.lit(False))
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(apart).select("a", "b", "signature_a", "signature_b")
    return map_slices(both, prune, pairs.schema)


def verified_links(pairs: DataFrame, texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs with their exact ``similarity``, at least the threshold; ``texts`` has doc_id and text."""
    def verify(batch: pa.RecordBatch) -> dict:
        values = []
        hashes, ends = shingle_hashes(texts_of(batch, "text_a") + texts_of(batch, "text_b"))
        sets = [np.unique(x) for x in np.split(hashes, ends[:-1])]
        for one, other in zip(sets[: batch.num_rows], sets[batch.num_rows :], strict=True):
            shared = len(np.intersect1d(one, other, assume_unique=True))
            values.append(shared / max(1, len(one) + len(other) - shared))
        return {"a": batch.column(0), "b": batch.column(1), "similarity": values}

    side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    schema = pairs.sparkSession.createDataFrame([], "a long, b long, similarity double").schema
    return map_slices(both, verify, schema).where(F.col("similarity") >= threshold)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    values, column, owners = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    place = np.cumsum(owners > 1) - 1
    kept = owners[column] > 1
    row, column = row[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        some = slice(*np.searchsorted(column, [first, first + MATRIX_COLUMNS]))
        has = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        has[row[some], column[some] - first] = 1
        total += has @ has.T
    total[np.diag_indices(len(sets))] = [len(x) for x in sets]
    return total


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric matrix of links, the linked node from which it is first reached, or -1."""
    reached_from, left = np.full(len(linked), -1), np.ones(len(linked), bool)
    for root in range(len(linked)):
        waiting = [root] if left[root] else []
        left[root] = False
        while waiting:
            node = waiting.pop()
            new = np.flatnonzero(linked[node] & left)
            left[new], reached_from[new] = False, node
            waiting += new.tolist()
    return reached_from


def crowd_links(crowds: DataFrame, classes: DataFrame, texts: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """Per member and pair of blocks: its number of links ``n``, and one link (b, similarity) unless others lead to it.

    A pair with several common crowds is counted in the one with the least hub.
    """
    least = least_matches(threshold, tolerance)
    schema = "a long, b long, similarity double, n long"

    def compare(table: pa.Table) -> pa.Table:
        hub, blocks = table["hub"][0].as_py(), table["block"].to_numpy()
        one_block = table["i"][0] == table["j"][0]
        left = ~np.eye(len(blocks), dtype=bool) if one_block else blocks[:, None] != blocks
        earlier = [np.array([x for x in hubs if x < hub], np.int64) for hubs in table["hubs"].to_pylist()]
        if any(map(len, earlier)):
            left &= (shared_counts(earlier) == 0) | np.eye(len(blocks), dtype=bool)
        found = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
        equal = np.zeros(left.shape, np.uint8)
        for step, enough in enumerate(least):
            for k in range(step * STEP, (step + 1) * STEP):
                equal += found[:, k, None] == found[:, k]
            left &= equal >= enough
            if not left.any():
                break
        some = np.flatnonzero(left.any(1))
        if not len(some):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64()), "n": pa.array([], pa.int64())})
        hashes, ends = shingle_hashes([x or "" for x in table["text"].take(pa.array(some)).to_pylist()])
        shared = shared_counts([np.unique(x) for x in np.split(hashes, ends[:-1])]).astype(np.float64)
        sizes = np.diag(shared)
        similarity = shared / np.maximum(1, sizes[:, None] + sizes - shared)
        linked = left[np.ix_(some, some)] & (similarity >= threshold)
        source, reps = spanning_links(linked), table["rep"].to_numpy()[some]
        return pa.table({"a": reps, "b": pa.array(reps[source], mask=source < 0), "similarity": similarity[np.arange(len(some)), source],
                         "n": linked.sum(1).astype(np.int64)})

    details = crowds.select("rep").distinct().join(classes.select("rep", "signature", "hubs"), "rep").join(
        texts.select(F.col("doc_id").alias("rep"), "text"), "rep")
    sizes = crowds.join(details.select("rep", F.length("text").alias("chars")), "rep").groupBy("hub").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).alias("blocks"))
    dealt = crowds.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    both = dealt.select("hub", "rep", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).join(details, "rep")
    return both.groupBy("hub", "i", "j").applyInArrow(compare, schema).where("n > 0")


def join_similar(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Membership and links.

    Membership has one row per document: ``doc_id``, ``text_id`` (the least
    document with the same text), ``class_id`` (the least document that links
    lead to) and ``n_links`` (all links of its text to other texts).  Links are
    pairs of ``text_id`` with their exact ``similarity``; of a crowd's links,
    there are only as many as hold its classes together.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = spark.createDataFrame([], SIGNED).schema

    def sign(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0), "digest": batch.column(1), "signature": [x.tobytes() for x in signatures(texts_of(batch))]}

    signed = map_slices(texts.select("doc_id", F.md5("text").alias("digest"), "text"), sign, schema)
    empty = np.full(HASHES, 0xFFFFFFFF, np.uint32).tobytes()
    signed = _stored(signed, "signatures")
    wordless = F.col("digest").isNull() | (F.col("signature") == F.lit(empty))
    classes = _stored(signed.where(~wordless).groupBy("digest").agg(F.min(F.struct("doc_id", "signature")).alias("first")).select(
        "digest", F.col("first.doc_id").alias("rep"), F.col("first.signature").alias("signature")), "classes")
    whole = texts.dropDuplicates(["doc_id"]) if _repeats(texts) else texts
    near, crowds = candidates(classes)
    in_crowds = crowds.groupBy("rep").agg(F.collect_set("hub").alias("hubs"))
    placed = classes.select("rep", "signature").join(in_crowds, "rep", "left")
    pairs = _stored(pruned_pairs(near, placed, threshold), "pairs")
    listed = _stored(verified_links(pairs, whole, threshold), "links")
    crowded = _stored(crowd_links(crowds, placed, whole, threshold), "crowd_links")
    links = listed.union(crowded.where("b IS NOT NULL").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity").distinct())
    groups = connected_components(links).withColumnRenamed("node", "rep")
    counts = listed.select(F.explode(F.array("a", "b")).alias("rep"), F.lit(1).cast("long").alias("n")).union(
        crowded.select("a", "n")).groupBy("rep").agg(F.sum("n").alias("n_links"))
    named = classes.select("digest", "rep").join(counts.join(groups, "rep", "left"), "rep", "left")
    members = signed.select("doc_id", F.when(~wordless, F.col("digest")).alias("digest")).join(named, "digest", "left")
    return members.select("doc_id", F.coalesce("rep", "doc_id").alias("text_id"), F.coalesce("component", "rep", "doc_id").alias("class_id"),
                          F.coalesce("n_links", F.lit(0)).alias("n_links")), links


def _repeats(texts: DataFrame) -> bool:
    """Whether a document id occurs twice."""
    return not texts.groupBy("doc_id").count().where("count > 1").isEmpty()


def one_of_each(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates of a kept one: the least id of each class stays, and rows without an id."""
    members, _ = join_similar(docs, threshold, id_col, text_col)
    dropped = members.where("doc_id != class_id").select(F.col("doc_id").alias(id_col))
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return join_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))[0]
