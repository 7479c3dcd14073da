"""A line or passage in a third of all documents: Spark splits the join that meets it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import substring_dedup
from ledgerflow.llm.line_dedup import repeated_lines
from ledgerflow.llm.substring_dedup import repeated_passages
from ledgerflow.llm.tables import keep

# Adaptive execution then treats this small test's partitions as it treats large ones.
LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
COUNT = 30_000


@pytest.fixture
def small_limits(spark):
    old = {name: spark.conf.get(name, None) for name in LIMITS}
    for name, value in LIMITS.items():
        spark.conf.set(name, value)
    yield
    for name, value in old.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def documents(spark):
    """Every third document holds one common passage, every tenth one of 97 others; each passage is one line."""
    passage = "array_join(transform(sequence(1, 60), i -> concat({}, i)), ' ')"
    common = F.expr(f"if(id % 3 = 0, {passage.format("'common'")}, null)")
    other = F.expr(f"if(id % 10 = 0, {passage.format("'w', id % 97, 'x'")}, null)")
    own = F.concat(F.lit("own"), F.col("id"))
    return spark.range(0, COUNT, 1, 8).select(F.col("id").alias("doc_id"), F.concat_ws("\n", common, other, own).alias("text"))


def final_plan(rows) -> str:
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


def test_join_of_a_very_common_line_is_split(documents, small_limits):
    lines = repeated_lines(documents, log_words=14)
    plan = final_plan(lines)
    assert "SortMergeJoin(skew=true)" in plan
    found = {row["doc_id"]: len(row["shared_keys"]) for row in lines.collect()}
    assert found == {doc: (doc % 3 == 0) + (doc % 10 == 0) for doc in range(COUNT) if doc % 3 == 0 or doc % 10 == 0}


@pytest.mark.parametrize("whole", [True, False])
def test_join_of_a_very_common_passage_is_split(documents, small_limits, monkeypatch, whole):
    plans = {}

    def watched(rows, label):
        plans[label] = final_plan(rows)
        return keep(rows, label)

    monkeypatch.setattr(substring_dedup, "keep", watched)
    # Whole copies meet in stretches of windows; passages among other words meet window by window.
    texts = documents.withColumn("text", F.regexp_replace("text", "\\s*own.*", "")) if whole else documents
    passages = repeated_passages(texts, log_words=14)
    plans["windows"] = final_plan(passages)
    assert "SortMergeJoin(skew=true)" in plans["placed-stretches" if whole else "windows"]
    seen, later = set(), set()
    for doc in range(COUNT):
        for passage in ["common"] * (doc % 3 == 0) + [doc % 97] * (doc % 10 == 0):
            if passage in seen:
                later.add(doc)
            seen.add(passage)
    assert {row["doc_id"] for row in passages.select("doc_id").distinct().collect()} == later
