"""Disk use of the deduplication jobs when far more is read than their filters can tell apart."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from ledgerflow.llm import near_duplicates, substring_dedup
from ledgerflow.llm.near_duplicates import near_duplicate_groups
from ledgerflow.llm.substring_dedup import drop_repeated_passages
from ledgerflow.llm.tables import keep
from ledgerflow.session import checkpoint_root


def tables(spark) -> dict[Path, int]:
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "ledgerflow"
    return {path: sum(x.stat().st_size for x in path.glob("*.parquet")) for path in root.glob("*")}


@pytest.mark.parametrize(
    ("job", "module", "share"), [(drop_repeated_passages, substring_dedup, 1), (near_duplicate_groups, near_duplicates, 2)]
)
def test_tables_stay_small_beside_the_texts_and_are_removed(spark, monkeypatch, job, module, share):
    rng = random.Random(5)
    # Made-up texts without anything in common.
    texts = [(i, " ".join(f"{rng.getrandbits(32):x}" for _ in range(400))) for i in range(1500)]
    before, most = set(tables(spark)), []

    def watched(*args, **options):
        kept = keep(*args, **options)
        most.append(sum(size for path, size in tables(spark).items() if path not in before))
        return kept

    monkeypatch.setattr(module, "keep", watched)
    found = job(spark.createDataFrame(texts, "doc_id long, text string"), log_words=8)
    assert found.count() == len(texts)
    assert max(most) < share * sum(len(text) for _, text in texts) / 2
    assert len(set(tables(spark)) - before) == 1


def test_only_texts_that_lose_words_are_shuffled(spark):
    rng = random.Random(6)
    # Made-up texts; two documents repeat the passage of the first.
    texts = [(i, " ".join(f"{rng.getrandbits(32):x}" for _ in range(60))) for i in range(1000)]
    texts += [(1000 + i, f"new{i} {texts[0][1]}") for i in range(2)]
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {name: spark.conf.get(name, None) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "-1")
        found = drop_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"), log_words=14)
        rows = found.collect()
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert {row["doc_id"]: row["text"] for row in rows} == dict(texts[:1000]) | {1000: "new0", 1001: "new1"}
    leaves = found._jdf.queryExecution().executedPlan().executedPlan().plan().collectLeaves()
    parts = [leaves.apply(i) for i in range(leaves.size())]
    moved = [part.getRuntimeStatistics().rowCount().get() for part in parts if "ShuffleQueryStage" in part.nodeName()]
    assert moved and sum(moved) < 100


def test_no_task_handles_texts_in_two_python_workers(spark, monkeypatch):
    # Made-up texts; the tables they are joined with are small enough to be broadcast.
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [(0, passage), (1, f"new {passage}"), (2, "short")]
    plans = []

    def watched(rows, *args, **options):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return keep(rows, *args, **options)

    monkeypatch.setattr(substring_dedup, "keep", watched)
    found = drop_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"), log_words=14)
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert {row["doc_id"]: row["text"] for row in found.collect()} == {0: passage, 1: "new", 2: "short"}
    joined = [plan for plan in plans if "Join" in plan and plan.count("MapInArrow") > 1]
    assert len(joined) == 2 and not any("BroadcastHashJoin" in plan for plan in joined)
