"""Removal of lines that many documents share.

Two Bloom filters, for line keys seen once and seen twice, are built in a first
pass. Only lines that the second filter suspects are shuffled, as 8-byte keys,
and counted exactly. Lines that stand in one document alone never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.sketches import LOG_WORDS, seen_filters
from ledgerflow.llm.spans import Texts, byte_fold, line_keys, signed, slices
from ledgerflow.llm.tables import keep

_FOLD = byte_fold(separators=b"")


def _document_keys(part: pa.RecordBatch, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of the lines that count, each key once for each row."""
    _, _, row, keys, chars = line_keys(Texts(part.column("text")), _FOLD)
    pairs = pd.DataFrame({"row": row[chars >= min_chars], "key": keys[chars >= min_chars]}).drop_duplicates()
    return pairs["row"].to_numpy(), pairs["key"].to_numpy()


def repeated_lines(
    documents: DataFrame, min_docs: int = 10, min_chars: int = 1, log_words: int = LOG_WORDS
) -> DataFrame:
    """For each document that has any: ``doc_id``, the keys of its shared lines, and those it holds first.

    A line's key is the line without white space at its ends, A-Z as a-z. It is
    shared if at least ``min_docs`` documents hold it; keys of fewer than
    ``min_chars`` characters never are. ``first_keys`` are the shared keys for
    which the document has the smallest doc_id. Rows with one doc_id, a null
    one too, count as one document.
    """

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch, "text"):
            yield _document_keys(part, min_chars)[1]

    needed = "twice" if min_docs > 1 else "once"
    filters = seen_filters(documents.select("text"), keys, log_words, (needed,))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, found = _document_keys(part, min_chars)
                again = filters.value.has(found, twice=needed == "twice")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row[again])), signed(found[again])], names=["doc_id", "key"]
                )

    found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(suspects, "doc_id long, key long")
    found = keep(found, "suspected-lines")
    counts = found.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first_doc"))
    # Written first, the shared keys are broadcast if few; else Spark can split a line that very many documents hold.
    shared = keep(counts.where(F.col("docs") >= min_docs), "shared-lines")
    return (
        found.join(shared, "key")
        .groupBy("doc_id")
        .agg(
            F.collect_set("key").alias("shared_keys"),
            F.collect_set(F.when(F.col("doc_id").eqNullSafe(F.col("first_doc")), F.col("key"))).alias("first_keys"),
        )
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    log_words: int = LOG_WORDS,
) -> DataFrame:
    r"""All documents without the lines that at least ``min_docs`` of them share.

    The text is split at \n and what stays is joined again. With
    ``keep_first``, the document with the smallest doc_id keeps the first of
    each shared line. Adds ``n_lines`` and ``n_dropped``; a null text counts as
    one empty line and becomes an empty text. Other columns stay.
    """
    rest = documents.drop("shared_keys", "first_keys", "n_lines", "n_dropped")
    lines = repeated_lines(documents, min_docs, min_chars, log_words)
    joined = rest.join(lines, rest["doc_id"].eqNullSafe(lines["doc_id"]), "left").drop(lines["doc_id"])
    names = rest.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                start, end, row, keys, chars = line_keys(texts, _FOLD)
                first = np.searchsorted(row, np.arange(part.num_rows + 1))
                data, out, dropped = texts.data.tobytes(), [], np.zeros(part.num_rows, np.int64)
                shared, firsts = part.column("shared_keys").to_pylist(), part.column("first_keys").to_pylist()
                for i in range(part.num_rows):
                    lo, hi = first[i], first[i + 1]
                    if not shared[i]:
                        out.append(data[texts.bounds[i] : texts.bounds[i + 1]])
                        continue
                    own = keys[lo:hi].view(np.int64)
                    gone = np.isin(own, shared[i]) & (chars[lo:hi] >= min_chars)
                    if keep_first and firsts[i]:
                        _, at = np.unique(own, return_index=True)
                        gone[at[np.isin(own[at], firsts[i])]] = False
                    dropped[i] = gone.sum()
                    stay = np.flatnonzero(~gone) + lo
                    out.append(b"\n".join([data[a:b] for a, b in zip(start[stay], end[stay], strict=True)]))
                columns = {name: part.column(name) for name in names}
                columns["text"] = pa.array(out, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*columns.values(), pa.array(np.diff(first)), pa.array(dropped)], names=[*names, "n_lines", "n_dropped"]
                )

    return joined.mapInArrow(cut, rest.selectExpr("*", "0L n_lines", "0L n_dropped").schema)
