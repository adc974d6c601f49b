"""The Merkle manifest against trees built by plain loops."""

import hashlib
import zlib

import pytest

from tillroll.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf its siblings' digests from the leaf up."""
    nodes, proofs = [(x, [k]) for k, x in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 2):
            run = nodes[k : k + 2]
            for one, other in (run, run[::-1]) if len(run) == 2 else ():
                for leaf in one[1]:
                    proofs[leaf].append(other[0])
            above.append((sha("".join(x for x, _ in run)), [leaf for _, part in run for leaf in part]))
        nodes = above
    return nodes[0][0], proofs


def plain_leaf(row, more=0):
    values = [row["doc_id"], row["source"], row["lang"], None if row["n_chars"] is None else row["n_chars"] + more, row["text"]]
    return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda x: x["doc_id"]):
        groups.setdefault(row["lang"], []).append(row)
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: plain_tree([plain_leaf(r) for r in groups[x]]) for x in order}
    root, above = plain_tree([trees[x][0] for x in order])
    return {row["doc_id"]: (plain_leaf(row), trees[x][0], root, sha("".join(proof + above[k])))
            for k, x in enumerate(order) for row, proof in zip(groups[x], trees[x][1], strict=True)}


@pytest.mark.parametrize("levels", [1, 2, manifest.LEVELS])
def test_report_matches_plain_trees(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 1 << levels)
    langs = ["en"] * 21 + ["é"] * 4 + ["zz"] + [None] * 5 + [""] * 2
    rows = [{"doc_id": 7 * k % 33, "text": None if k % 9 == 0 else "naïve 漢 " * k, "lang": lang, "source": None if k == 3 else f"s{k}",
             "n_chars": None if k % 5 == 0 else k, "row": 1, "place": 2, "digest": "x"} for k, lang in enumerate(langs)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row int, place int, digest string").repartition(
        3).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.tamper_check(spark, str(tmp_path)).collect()
    assert {x.doc_id: (x.leaf, x.subroot, x.root, x.proof_sha256) for x in found} == plain_manifest(rows)
    changed = {x["doc_id"] for x in rows if zlib.crc32(str(x["doc_id"]).encode()) % 7 == 0 and x["n_chars"] is not None}
    assert {x.doc_id for x in found if not x.verified} == changed != set()
    assert all((x.folded_root == x.root) == x.verified and len(x.folded_root) == 64 for x in found)


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    digests = lambda df: df.withColumn("leaf", manifest.row_digest([df.doc_id, df.text]))
    found = manifest.merkle_manifest(digests(odd_docs)).collect()
    assert len(found) == odd_docs.count() and len({x.root for x in found}) == 1
    assert {len(x.sides) for x in found} == {4} and {len(x.proof) % 64 for x in found} == {0}
    assert manifest.merkle_manifest(digests(no_docs)).collect() == []
