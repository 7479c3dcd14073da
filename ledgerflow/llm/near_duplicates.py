"""Groups of documents whose sets of word shingles nearly agree.

Each set becomes a bit sketch: every shingle flips one bit, so two sketches
differ in at most as many bits as the sets have elements that are not shared.
Sets as similar as asked differ in at most D elements, a number that their size
band fixes. A sketch of more than D blocks then has equal blocks in both, and
equal blocks are found by a join. Pairs found so are verified on whole sets.

Only links between groups matter, so a large group is never paired with itself:
first all documents with equal sets become one, then everyone in a block is
held against one of them, and only documents that are still apart are paired.
Where many are left in one block, tasks compare their sketches chunk by chunk
and make rows only of the pairs that agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.sketches import LOG_WORDS, seen_filters
from ledgerflow.llm.spans import Words, byte_fold, lists, mix, signed, slices
from ledgerflow.llm.tables import keep, short_lived

_FOLD = byte_fold()
# So many bits that blocks with a single one set hardly agree by chance; they are never stored.
_BLOCK_BITS = 1 << 32
_SKETCH_BITS = 2048
# Blocks with more members are compared in tasks, so many members at a time.
_CROWD = 50
_CHUNK = 2000


@lru_cache(maxsize=4)
def _bands(percent: int) -> np.ndarray:
    """Smallest set size of each band; sets that can be similar lie in one band or in neighbours."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, (edges[-1] - 1) * 100 // percent + 1))
    return np.array(edges)


def _blocks(shingles: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys of the sketch's blocks in one band, which blocks have a bit set, and how many a similar set shares.

    ``shingles`` must be sorted. The count of blocks exceeds the most elements
    by which two similar sets can differ. It is twice as many: half of the
    blocks are then shared, which few sets manage that only hold common phrases.
    """
    largest = int(_bands(percent)[band + 1]) - 1
    differ = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
    shared = 3 + differ
    count = differ + shared
    block = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    parity = np.zeros(count, np.uint64)
    parity[block[first].astype(np.int64)] = np.bitwise_xor.reduceat(
        mix((shingles & np.uint64(_BLOCK_BITS - 1)) + np.uint64(1)), first
    )
    places = np.arange(count, dtype=np.uint64) + np.uint64(band << 40)
    return mix(parity ^ mix(places)), parity != 0, shared


def _sets(part: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted set of shingles of each row; fewer words than ``size`` are one shingle."""
    words = Words(part.column("text"), _FOLD)
    at, hashes = words.grams(size)
    first = np.searchsorted(at, words.first)
    whole = {}
    for count in range(1, size):
        start, key = words.grams(count)
        row = words.row[start]
        alone = words.counts[row] == count
        whole.update(zip(row[alone].tolist(), mix(key[alone] + np.uint64(count)), strict=True))
    for row in range(part.num_rows):
        yield np.array([whole[row]]) if row in whole else np.unique(hashes[first[row] : first[row + 1]])


def _keys(shingles: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Blocks in the set's own band and in the one below, where it meets smaller sets."""
    band = int(np.searchsorted(_bands(percent), len(shingles), side="right")) - 1
    for place in range(max(0, band - 1), band + 1):
        yield _blocks(shingles, place, percent)


def _bits(shingles: np.ndarray) -> bytes:
    """The whole sketch, folded to a fixed number of bits; folding never adds a difference."""
    flips = np.bincount((shingles & np.uint64(_SKETCH_BITS - 1)).astype(np.int64), minlength=_SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def _sketched(documents: DataFrame, size: int, percent: int, log_words: int) -> DataFrame:
    """One row per document: its set's size and digest; with sketch and block keys if it can have a partner."""

    def all_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch, "text"):
            found = [keys[filled] for s in _sets(part, size) if len(s) for keys, filled, _ in _keys(s, percent)]
            if found:
                yield np.concatenate(found)

    filters = seen_filters(documents.select("text"), all_keys, log_words, ("twice",))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, digests, bits, blocks = [], [], [], []
                for shingles in _sets(part, size):
                    use = []
                    for keys, filled, shared in _keys(shingles, percent) if len(shingles) else ():
                        empty = len(keys) - int(filled.sum())
                        again = filters.value.has(keys, twice=True) & filled
                        if empty >= shared:
                            # Blocks without a bit say little; they count only where they could be all that is shared.
                            use.append(keys[again | ~filled])
                        elif again.sum() + empty >= shared:
                            # So many blocks with a bit are shared that one of them is left without the largest keys.
                            use.append(np.sort(keys[again])[: again.sum() + empty - shared + 1])
                    found = np.concatenate(use) if use else np.zeros(0, np.uint64)
                    sizes.append(len(shingles))
                    digests.append(np.array([shingles.sum(), mix(shingles).sum(), len(shingles)], np.uint64).tobytes())
                    blocks.append(found)
                    bits.append(np.frombuffer(_bits(shingles), np.uint64) if len(found) else shingles[:0])
                columns = [lists(signed(np.concatenate(x)), np.array([len(y) for y in x])) for x in (bits, blocks)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *columns],
                    names=["doc_id", "n_shingles", "digest", "bits", "blocks"],
                )

    schema = "doc_id long, n_shingles long, digest binary, bits array<long>, blocks array<long>"
    return keep(documents.mapInArrow(sketch, schema), "sketches")


def _sets_of(wanted: DataFrame, documents: DataFrame, size: int, log_words: int) -> DataFrame:
    """``doc`` and ``shingles`` of the documents in column ``doc`` of ``wanted``, and of few others.

    A filter of fixed size picks them while texts are read, so no text is shuffled.
    """

    def numbers(column: pa.Array) -> np.ndarray:
        return mix(pc.fill_null(column, 0).to_numpy(zero_copy_only=False).view(np.uint64))

    picked = seen_filters(wanted, lambda batch: iter([numbers(batch.column("doc"))]), log_words, ("once",))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(pa.array(picked.value.has(numbers(batch.column("doc_id"))))), "text"):
                sets = list(_sets(part, size))
                shingles = lists(signed(np.concatenate(sets)), np.array([len(x) for x in sets]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), shingles], names=["doc", "shingles"])

    return keep(documents.mapInArrow(shingle, "doc long, shingles array<long>"), "shingle-sets")


def _similar(pairs: DataFrame, sketches: DataFrame, documents: DataFrame, size: int, percent: int, log_words: int) -> DataFrame:
    """The pairs of ``a`` and ``b`` whose sets are similar enough, as links between their groups.

    Sketches that differ in more bits than similar sets can differ in elements
    rule a pair out; only the other pairs meet with their whole sets.
    """

    def beside(rows: DataFrame, more: DataFrame, *columns: str) -> DataFrame:
        for x in "ab":
            rows = rows.join(more.select(F.col("doc").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in columns)), x)
        return rows

    flips = F.aggregate(
        F.zip_with("a_bits", "b_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda done, n: done + n
    )
    total = F.col("a_n_shingles") + F.col("b_n_shingles")
    near = beside(pairs, sketches, "n_shingles", "bits").where(flips * (100 + percent) <= total * (100 - percent))
    near = keep(near.select(pairs.columns), "near-sketches")
    wanted = near.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    sets = _sets_of(wanted, documents, size, log_words)
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - shared
    return (
        beside(near, sets, "shingles")
        .where(shared * 100 >= percent * union)
        .select(F.col("a_group").alias("a"), F.col("b_group").alias("b"))
    )


def _pairs_in_crowds(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a block with many members and whose sketches agree.

    ``members`` has ``block``, its ``count``, ``doc`` and ``group``. Chunks of
    bounded size are held against each other inside tasks, so that no row is
    made for a pair that its sketches rule out.
    """
    chunks = F.ceil(F.col("count") / _CHUNK)
    dealt = (
        members.join(sketches, "doc")
        .withColumn("own", F.pmod(F.xxhash64("doc"), chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .select("block", "low", "high", "own", "doc", "group", "n_shingles", "bits")
    )

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        own, low, high, doc, group, sizes = (
            rows[name].to_numpy() for name in ("own", "low", "high", "doc", "group", "n_shingles")
        )
        bits = rows["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(doc), -1)
        # Within one chunk each pair is met from both sides, and the first counts.
        right = np.flatnonzero(own == high)
        found = []
        for left in np.flatnonzero(own == low):
            flips = np.bitwise_count(bits[right] ^ bits[left]).sum(axis=1, dtype=np.int64)
            near = (flips * (100 + percent) <= (sizes[right] + sizes[left]) * (100 - percent)) & (group[right] != group[left])
            if low[0] == high[0]:
                near &= doc[right] > doc[left]
            found.append(np.stack((np.full(near.sum(), left), right[near])))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        a, b = np.where(doc[a] < doc[b], a, b), np.where(doc[a] < doc[b], b, a)
        return pa.table({"a": doc[a], "a_group": group[a], "b": doc[b], "b_group": group[b]})

    return dealt.groupBy("block", "low", "high").applyInArrow(compare, "a long, a_group long, b long, b_group long")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, log_words: int = LOG_WORDS
) -> DataFrame:
    """Group every document with those it is linked to, directly or through others.

    Two documents are linked if their sets of distinct ``shingle_words``-word
    shingles share at least ``percent`` of their union. Words lie between white
    space, A-Z as a-z; fewer words than a shingle has are one shingle. One row
    per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id of the group. A document without words, null texts included, is
    alone. Rows with a null doc_id stay, in a group of their own.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    with short_lived(documents.sparkSession):
        sketched = _sketched(documents, shingle_words, percent, log_words)
        groups = _grouped(sketched, documents, shingle_words, percent, log_words)
        found = sketched.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").select(
            "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")).alias("component_id")
        )
        return keep(found, "near-duplicates", lasting=True)


def _shared_blocks(sketched: DataFrame, equal: DataFrame) -> DataFrame:
    """``doc`` and ``block`` for each block that two or more documents have.

    A crowded filter lets most blocks through, so only those found to be shared are written.
    """
    # Of equal sets, only the first document's blocks are used.
    blocks = (
        sketched.where("size(blocks) > 0")
        .select(F.col("doc_id").alias("doc"), "blocks")
        .join(equal.select("doc"), "doc", "left_semi")
        .select("doc", F.explode("blocks").alias("block"))
    )
    shared = blocks.groupBy("block").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    shared = keep(shared.select("block"), "shared")
    return keep(blocks.join(shared, "block").distinct(), "shared-blocks")


def _grouped(sketched: DataFrame, documents: DataFrame, size: int, percent: int, log_words: int) -> DataFrame:
    """``digest`` of each set and the ``group`` it belongs to."""
    equal = sketched.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc"))
    equal = keep(equal, "equal-sets")
    sketches = sketched.where("size(blocks) > 0").select(F.col("doc_id").alias("doc"), "n_shingles", "bits")
    blocks = _shared_blocks(sketched, equal)
    groups = equal.select("doc", F.col("doc").alias("group"))
    for choice in (F.col("doc"), F.xxhash64("doc", "block"), None):
        with short_lived(documents.sparkSession):
            pairs = _pairs(blocks, groups, sketches, choice, percent)
            links = keep(_similar(pairs, sketches, documents, size, percent, log_words), "similar-pairs")
            if links.isEmpty():
                continue
            joined = components(links)
            groups = keep(
                groups.join(joined, groups["group"] == joined["node"], "left").select(
                    "doc", F.coalesce("component", "group").alias("group")
                ),
                "groups",
                lasting=True,
            )
    return equal.join(groups, "doc").select("digest", "group")


def _pairs(blocks: DataFrame, groups: DataFrame, sketches: DataFrame, choice: Column | None, percent: int) -> DataFrame:
    """Documents of different groups to compare: each with the one of its block that ``choice`` puts first, or with all."""
    placed = keep(blocks.join(groups, "doc"), "placed-blocks")
    apart = placed.groupBy("block").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("count"),
        *([] if choice is None else [F.min_by(F.struct("doc", "group"), choice).alias("star")]),
    ).where("low < high").drop("low", "high")
    if choice is None:
        members = keep(placed.join(apart, "block"), "members-apart")
        left, right = (
            members.where(F.col("count") <= _CROWD).select(
                "block", F.col("doc").alias(x), F.col("group").alias(f"{x}_group")
            )
            for x in "ab"
        )
        columns = ["a", "a_group", "b", "b_group"]
        crowded = _pairs_in_crowds(members.where(F.col("count") > _CROWD), sketches, percent)
        pairs = left.join(right, "block").where("a < b and a_group <> b_group").select(columns).union(crowded)
    else:
        pairs = placed.join(apart, "block").select(
            F.col("star.doc").alias("a"), F.col("star.group").alias("a_group"),
            F.col("doc").alias("b"), F.col("group").alias("b_group"),
        )
    return keep(pairs.where("a_group <> b_group").distinct(), "pairs")
