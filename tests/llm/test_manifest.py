"""The manifest against trees built node by node in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shoplens.llm.manifest import build_manifest, root_from, row_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def top_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows(spark):
    """Groups of 700, 64, 9 and 1 rows and one without a name; ids that are NULL or repeat."""
    sizes = {"b": 700, "a:1": 64, "é": 9, "z": 1, None: 8}
    made = [(None if n == 3 else n // 2, group, f"{n % 5}") for group, size in sizes.items() for n in range(size)]
    docs = spark.createDataFrame(made, "id long, part string, tree string").repartition(5)
    return docs.withColumn("own", row_digest(F.col("id"), F.col("part"), F.col("tree")))


def test_proofs_lead_to_the_root(rows):
    proofs = build_manifest(rows, "own", group="part", order="id", carried=["tree"])
    checked = proofs.withColumn("reached", root_from(F.col("leaf"), F.col("proof"))).withColumn("forged", root_from(F.sha2("leaf", 256), F.col("proof")))
    found = checked.collect()
    groups = {}
    for row in sorted(rows.collect(), key=lambda r: (r.id is not None, r.id or 0, r.own)):
        groups.setdefault(row.part, []).append(row.own)
    subroots = {group: top_of(leaves) for group, leaves in groups.items()}
    root = top_of([subroots[g] for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))])
    assert sorted(r.leaf for r in found) == sorted(r.own for r in rows.collect())
    assert all(r.root == root == r.reached and r.forged != root and r.subroot == subroots[r.part] for r in found)
    assert {(r.id, r.part, r.tree) for r in found} == {(r.id, r.part, r.tree) for r in rows.collect()}


def test_values_cannot_be_shifted_between_columns(spark):
    row = spark.sql("select 'é' as a, '' as b, cast(null as string) as c, 12 as d")
    assert row.select(row_digest(*map(F.col, "abcd"))).first()[0] == digest("2:é", "0:", "-", "2:12")


def test_single_and_missing_rows(rows):
    alone = build_manifest(rows.where("part = 'z'"), "own", group="part", order="id").first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == []
    assert build_manifest(rows.limit(0), "own", group="part", order="id").count() == 0
