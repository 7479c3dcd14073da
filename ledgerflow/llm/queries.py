"""Each corpus job over the tables under one root, with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.byte_bpe import decode_texts, encode_texts
from ledgerflow.llm.decontamination import contamination
from ledgerflow.llm.language_model import score_texts
from ledgerflow.llm.line_dedup import drop_repeated_lines
from ledgerflow.llm.manifest import check_records, record_digest
from ledgerflow.llm.near_duplicates import near_duplicate_groups
from ledgerflow.llm.quality_rules import judge_quality
from ledgerflow.llm.quality_votes import score_quality
from ledgerflow.llm.ranked_search import ranked_search
from ledgerflow.llm.secret_scan import KINDS, scan_secrets
from ledgerflow.llm.substring_dedup import drop_repeated_passages
from ledgerflow.llm.token_counts import count_tokens
from ledgerflow.llm.token_files import index_token_files, write_token_files
from ledgerflow.session import scratch_folder

END_ID = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number and hash of its multilingual BPE ids, and the hash of the text they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(_table(spark, root, "documents").select("doc_id", "text"), ranks)
    digests = encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "token_ids",
        "token_ends",
    )
    return decode_texts(digests, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words that stand in benchmark passages, and the items these come from."""
    found = contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and return where each one stands, read back from them."""
    path = scratch_folder(spark, "token-files")
    write_token_files(_table(spark, root, "documents"), path, _tokenizer("byte_bpe_50k.json"), END_ID)
    return index_token_files(spark, path, f"{path}-index").select("doc_id", "start", "n_tokens", "ids_crc32")


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, those dropped because ten or more documents share them, and the rest's hash."""
    cleaned = drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of distinct 4-word shingles, and the group it shares 85 % of them with."""
    return near_duplicate_groups(_table(spark, root, "documents"), shingle_words=4, percent=85)


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those removed because an earlier document holds the same 50 in a row, and the rest's hash."""
    cleaned = drop_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def _share(parts: int) -> Column:
    """Number of the fixed part of the documents that a doc_id belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log probability under word counts and under the subword model; a tenth is held out."""
    scored = score_texts(_table(spark, root, "documents"), _share(10) != 0, _tokenizer("piece_bpe_32k.model"))
    return scored.select(
        "doc_id", (_share(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: secrets by kind, and where all of them stand."""
    found = scan_secrets(_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda x: x["kind"] != KINDS[-1])
    return found.select(
        "doc_id", *map(count, KINDS[:-1]), _sha256(listed(base)).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of words, symbols and repetition, and whether it is good enough to keep."""
    return judge_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how likely it is of good quality; labels of a fifth of the documents are held out."""
    scored = score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"), _share(5) != 0)
    return scored.select(
        "doc_id", (_share(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes and tokens, and whether it is too long for a context of 512 tokens."""
    texts = _table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    return count_tokens(texts, _tokenizer("byte_bpe_50k.json")).withColumn("over_limit", F.col("n_tokens") > 512)


def manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its place in the dataset's hash tree, and whether a copy still fits there.

    Half of the documents are checked as a copy that has lost its line ends.
    """
    rest = ("doc_id", "source", "lang", "n_chars")
    documents = _table(spark, root, "documents").withColumn("leaf", record_digest(*map(F.col, rest), F.col("text")))
    cut = record_digest(*map(F.col, rest), F.replace("text", F.lit("\n"), F.lit("")))
    damaged = (_share(2) == 0) & F.col("text").contains("\n")
    return check_records(documents.select("doc_id", "source", "leaf", F.when(damaged, cut).otherwise(F.col("leaf")).alias("claim")))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """Per benchmark item: the 20 documents that match its terms best."""
    return ranked_search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
