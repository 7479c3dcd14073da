"""Missing and repeated account entries, reported while the ledger is still arriving.

Entries may come in any order. An entry's finding depends on the entry before it
alone, so a late one can only change its own finding and that of its successor.
The state of an account is its entries in order, cut into chunks of bounded size,
and an index with the first and last entry of each chunk: a batch reads and writes
only the chunks its entries fall into.

Findings are stored as a log of changes, which Spark's file sink writes exactly
once. ``current_findings`` reads the latest state of each entry from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from ledgerflow.functions.columns import CREDIT_TYPES, DEBIT_TYPES, fixed_type, is_number
from ledgerflow.session import checkpoint_root

# Entries of an account that are read and written together.
CHUNK = 4096
# What an entry adds to the balance and the balance after it, nan where unknown; and a hash of all columns but its number.
_ENTRY = np.dtype([("id", "<i8"), ("moved", "<f8"), ("balance", "<f8"), ("body", "<i8")])
_CHUNK = np.dtype([("number", "<i8"), ("first", _ENTRY), ("last", _ENTRY)])
_CHANGES = "account_id long, entry_id long, previous_id long, expected_balance double, gap double, finding string, change long"
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def judge(before: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected balance of each entry after the one before, and its finding, None where it follows."""
    expected = before["balance"] + entries["moved"] + 0 * entries["balance"]
    unknown, gap = np.isnan(expected), ~(np.abs(entries["balance"] - expected) <= 0.005)
    kinds = np.where(unknown, "unchecked", np.where(entries["body"] == before["body"], "repeated", "gap"))
    return expected, np.where(gap, kinds.astype(object), None)


def insert(chunk: np.ndarray, new: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, pd.DataFrame | None]:
    """Put new entries into a chunk. ``before`` and ``after`` hold its neighbour on either side, if there is one.

    Returns the chunk and the changed findings: those of new entries, and of
    entries that now follow another one; None if there are none. ``finding`` is None where one is withdrawn.
    """
    new = new[~np.isin(new["id"], chunk["id"])]
    merged = np.sort(np.concatenate((chunk, new)), order="id")
    row = np.concatenate((before, merged, after))
    fresh = np.isin(row["id"], new["id"])
    at = np.flatnonzero(fresh[1:] | fresh[:-1]) + 1
    expected, finding = judge(row[at - 1], row[at])
    # What was stored for those that are not new: the finding after the last entry that is not new either.
    old = row[~fresh]
    place = np.searchsorted(old["id"], row["id"][at])
    known = ~fresh[at] & (place > 0)
    stored = np.full(len(at), None, object)
    stored[known] = judge(old[place[known] - 1], old[place[known]])[1]
    changed = np.not_equal(finding, None) | np.not_equal(stored, None)
    if not changed.any():
        return merged, None
    at, expected, finding = at[changed], expected[changed], finding[changed]
    return merged, pd.DataFrame(
        {
            "entry_id": row["id"][at],
            "previous_id": row["id"][at - 1],
            "expected_balance": expected,
            "gap": row["balance"][at] - expected,
            "finding": finding,
        }
    )


def _entries(rows: pd.DataFrame) -> np.ndarray:
    entries = np.empty(len(rows), _ENTRY)
    for name in _ENTRY.names:
        entries[name] = rows[name].to_numpy()
    return entries


class BalanceChecks(StatefulProcessor):
    """Keeps each account's entries in order and emits changed findings."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.index = handle.getValueState("index", "chunks binary, changes long")
        self.chunks = handle.getMapState("chunks", "number long", "entries binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        new = np.concatenate([_entries(part) for part in rows])
        new = new[np.unique(new["id"], return_index=True)[1]]
        stored = self.index.get()
        index = np.frombuffer(stored[0], _CHUNK) if stored else np.zeros(0, _CHUNK)
        change, numbers = stored[1] if stored else 0, int(index["number"].max(initial=-1)) + 1
        place = np.maximum(np.searchsorted(index["first"]["id"], new["id"], side="right") - 1, 0)
        # From the last chunk to the first, so that places before stay right when a chunk is split.
        for at in np.unique(place)[::-1]:
            own = index[at : at + 1]
            chunk = np.frombuffer(self.chunks.getValue((int(own["number"][0]),))[0], _ENTRY) if len(own) else np.zeros(0, _ENTRY)
            before, after = index[max(at - 1, 0) : at]["last"], index[at + 1 : at + 2]["first"]
            merged, found = insert(chunk, new[place == at], before, after)
            parts = np.array_split(merged, -(-len(merged) // CHUNK))
            entries = np.zeros(len(parts), _CHUNK)
            for i, part in enumerate(parts):
                number = int(own["number"][0]) if len(own) and not i else numbers
                numbers += number == numbers
                entries[i] = (number, part[0], part[-1])
                self.chunks.updateValue((number,), (part.tobytes(),))
            index = np.concatenate((index[:at], entries, index[at + 1 :]))
            change += 1
            # Most accounts have nothing to report, and each table handed to Spark has its cost.
            if found is not None:
                yield found.assign(account_id=key[0], change=change)[[column.split()[0] for column in _CHANGES.split(", ")]]
        self.index.update((index.tobytes(), change))

    def close(self) -> None:
        pass


def balance_changes(ledger: DataFrame) -> DataFrame:
    """Changed findings of a stream of ledger entries, numbered by ``change`` within each account."""
    kind, amount = fixed_type("type"), F.when(is_number("amount"), F.col("amount"))
    unknown = F.lit(float("nan"))
    moved = F.when(kind.isin(*CREDIT_TYPES), amount).when(kind.isin(*DEBIT_TYPES), -amount)
    others = F.struct(*(name for name in ledger.columns if name != "entry_id"))
    entries = ledger.where(F.col("account_id").isNotNull()).select(
        "account_id",
        F.col("entry_id").alias("id"),
        F.coalesce(moved, unknown).alias("moved"),
        F.coalesce("balance", unknown).alias("balance"),
        F.xxhash64(F.to_json(others, {"ignoreNullFields": "false"})).alias("body"),
    )
    found = entries.groupBy("account_id").transformWithStateInPandas(BalanceChecks(), _CHANGES, "Append", "None")
    rounded = {name: F.round(F.nanvl(name, F.lit(None)), 2) for name in ("expected_balance", "gap")}
    return found.withColumns(rounded)


def start_balance_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output_path: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Check ledger files as they land under ``source`` and append changed findings to ``output_path``.

    ``checkpoint`` holds progress and state (default: a folder under the
    session's checkpoint root named after the output); starting again from it neither
    loses nor repeats a finding. All entries of one account in a batch are handled by one
    task, so bound the batches by ``max_files_per_trigger``. The state is kept in
    RocksDB; only this stream uses that setting.
    """
    base = checkpoint or f"{checkpoint_root(spark)}/streams/{output_path.rstrip('/').split('/')[-1]}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = balance_changes(reader.parquet(source)).writeStream.format("parquet").option("checkpointLocation", base)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        return writer.outputMode("append").start(output_path)
    finally:
        spark.conf.set(_STORE, before)


def current_findings(spark: SparkSession, output_path: str) -> DataFrame:
    """The findings as they stand after the last finished batch, with the columns of ``balance_continuity``."""
    changes = spark.read.schema(_CHANGES).parquet(output_path)
    columns = ["previous_id", "expected_balance", "gap", "finding"]
    latest = changes.groupBy("account_id", "entry_id").agg(F.max_by(F.struct(*columns), "change").alias("latest"))
    return latest.select("account_id", "entry_id", "latest.*").where("finding is not null")
