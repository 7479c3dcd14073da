"""Hash trees over records against a direct construction, on records made up for these tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.manifest import check_records, record_digest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of some leaves, and the siblings left and right on each leaf's way up."""
    nodes, ways = leaves, [[] for _ in leaves]
    places = list(range(len(leaves)))
    while len(nodes) > 1:
        for way, at in zip(ways, places, strict=True):
            first = at // 3 * 3
            way.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 3])))
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        places = [at // 3 for at in places]
    return nodes[0], ways


def expected(records: list[tuple]) -> list[tuple]:
    groups = sorted({r[1] for r in records}, key=lambda name: (name is not None, (name or "").encode()))
    own = {g: sorted((r for r in records if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in groups}
    trees = {g: tree([r[2] for r in own[g]]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    rows = []
    for g, upper in zip(groups, above, strict=True):
        for (doc, _, leaf, claim), way in zip(own[g], trees[g][1], strict=True):
            folded = claim
            for left, right in way + upper:
                folded = digest(left + folded + right)
            proof = digest("".join(left + right for left, right in way + upper))
            rows.append((doc, leaf, trees[g][0], root, proof, folded, folded == root))
    return rows


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_trees_of_all_sizes_equal_a_direct_construction(spark, levels):
    rng, doc, records = random.Random(levels), 0, []
    sizes = {None: 2, "": 1, "B": 40, "b": 3, "é": 4, "z": 10, "𝄞": 1, "￿": 1}
    for group, size in sizes.items():
        for _ in range(size):
            doc += rng.randint(1, 9)
            leaf = digest(f"record {doc}")
            records.append((doc if size != 3 else None, group, leaf, leaf if rng.random() < 0.5 else digest("changed")))
    records.append(records[5])
    rng.shuffle(records)
    frame = spark.createDataFrame(records, "doc_id long, source string, leaf string, claim string").repartition(5)
    found = [tuple(row) for row in check_records(frame, levels).collect()]
    assert sorted(found, key=repr) == sorted(expected(records), key=repr)


def test_a_single_record_and_none(spark):
    schema = "doc_id long, source string, leaf string, claim string"
    assert [tuple(r) for r in check_records(spark.createDataFrame([(1, None, "aa", "ab")], schema)).collect()] == [
        (1, "aa", "aa", "aa", digest(""), "ab", False)
    ]
    assert check_records(spark.createDataFrame([], schema)).count() == 0


def test_record_digests_name_lengths_in_bytes(spark):
    frame = spark.createDataFrame([(7, "é\n", None)], "a long, b string, c string")
    found = frame.select(record_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert found == digest("1:73:é\n-")
