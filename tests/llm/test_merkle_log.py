"""Manifests against trees built level by level, and proofs of changed rows."""

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import merkle_log
from ledgerline.llm.merkle_log import append_nodes, folded, manifest_proofs, position, row_digest, siblings, siblings_digest, write_manifest


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root of a list of digests, and the siblings of each, level by level."""
    above = [[] for _ in nodes]
    members = [[place] for place in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(first, min(first + 3, len(nodes))) for first in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    above[leaf] += [nodes[other] for other in run if other != node]
        nodes = [_h(*(nodes[node] for node in run)) for run in runs]
        members = [[leaf for node in run for leaf in members[node]] for run in runs]
    return nodes[0], above


def _manifest(rows):
    """(key, group, digest) rows as {key: (leaf, subroot, root, digest of the proof)}, built in memory."""
    groups = {}
    for key, group, digest in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, digest))
    ordered = sorted(groups, key=lambda group: (group is not None, (group or "").encode()))
    trees = [_tree([digest for *_, digest in sorted(groups[group])]) for group in ordered]
    root, above = _tree([subroot for subroot, _ in trees])
    return sorted(
        (str(key), digest, subroot, root, _h(*proof, *beyond))
        for group, (subroot, proofs), beyond in zip(ordered, trees, above, strict=True)
        for (_, key, digest), proof in zip(sorted(groups[group]), proofs, strict=True)
    )


def test_positions_in_completion_order():
    for leaves in (1, 2, 3, 4, 9, 10, 26, 27, 40, 80):
        digests = [_h(str(place)) for place in range(leaves)]
        levels = next(level for level in range(9) if 3**level >= leaves)
        log = append_nodes(digests, levels)
        root, above = _tree(digests)
        assert log[-1] == root and position(leaves, levels) + levels == len(log) - 1
        for place, proof in enumerate(above):
            steps = siblings(log, place, leaves, levels)
            assert log[position(place + 1, levels)] == digests[place]
            assert [digest for step in steps for digest in step["others"]] == proof


@pytest.mark.parametrize("levels", [2, 8])
def test_manifest_of_documents(spark, data_root, tmp_path, monkeypatch, levels):
    """Small builders need several passes; the trees stay the same."""
    monkeypatch.setattr(merkle_log, "LEVELS", levels)
    monkeypatch.setattr(merkle_log, "BLOCK", 3**levels)
    documents = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    path = str(tmp_path / "manifest")
    root = write_manifest(documents.select("doc_id", "source"), path, F.sha2(F.col("doc_id").cast("string"), 256))
    proofs = manifest_proofs(spark, path)
    found = proofs.select("row.doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")), folded(F.col("leaf"), F.col("proof")).alias("folded"))
    found = found.collect()
    expected = _manifest([(row["doc_id"], row["source"], _h(str(row["doc_id"]))) for row in documents.collect()])
    assert sorted((str(row[0]), *row[1:5]) for row in found) == expected
    assert {row["folded"] for row in found} == {root}
    changed = proofs.where(folded(F.sha2(F.lit("another row"), 256), F.col("proof")) == F.lit(root))
    assert changed.count() == 0


def test_odd_rows(spark, tmp_path):
    """Null and empty groups, null and repeated keys, equal rows, and columns named like the manifest's own."""
    rows = [(1, None, "a"), (2, "", "b"), (None, "", "c"), (2, "", "b"), (2, "", "d"), (3, "é", None), (4, "z", "e"), (None, None, "f")]
    df = spark.createDataFrame(rows, "doc_id long, source string, tree string").withColumn("place", F.lit("x")).withColumn("digest", F.lit(1))
    path = str(tmp_path / "manifest")
    write_manifest(df, path, row_digest(F.col("doc_id"), F.col("tree")))
    found = manifest_proofs(spark, path).select("row.*", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof")).collect()

    def written(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    expected = _manifest([(key, group, _h(written(key), written(text))) for key, group, text in rows])
    assert sorted((str(row["doc_id"] or 0), row["leaf"], row["subroot"], row["root"], row["proof"]) for row in found) == expected
    assert {row["place"] for row in found} == {"x"}
    assert write_manifest(df.limit(0), str(tmp_path / "empty"), F.lit("")) is None
    assert manifest_proofs(spark, str(tmp_path / "empty")).count() == 0
