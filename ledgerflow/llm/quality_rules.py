r"""Quality rules whose cut-offs keep the loss of good documents under a stated risk.

Each rule looks at one share of a text, such as repeated words, and rejects
documents above a cut-off. The cut-offs of all rules form one series, from the
mildest ones to the strictest. On labelled documents of each stratum, one cut-off
after another is added while an exact binomial test shows that all of them together
reject at most the allowed share of good documents. The first one that fails ends
the series, so no correction is needed within it; the error level is divided by
the number of strata.

Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.expressions import let
from ledgerflow.llm.tables import keep

_SPACES = r"[\x20\x09-\x0D]+"
_WINDOW = 8
# Shares from the mildest to the strictest cut-off.
RULES = {
    "symbols": ("n_symbols / (word_chars + 1)", (0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05)),
    "repeated_lines": ("n_dup_lines / (n_words + 1)", (0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05)),
    "repeated_words": ("n_repeat_words / (n_words + 1)", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2)),
    "long_words": ("word_chars / (n_words + 1) / 100", (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12)),
}


def _repeated(words: Column) -> Column:
    """Words inside runs of eight that stand twice or more in the text, the first included."""
    windows = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: F.when(
            F.size(hashes) >= _WINDOW,
            F.transform(
                F.sequence(F.lit(1), F.size(hashes) - _WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, _WINDOW))
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )

    def covered(own: Column) -> Column:
        ordered = F.sort_array(F.transform(own, lambda value, i: F.struct(value.alias("value"), i.alias("at"))))
        twins = let(
            ordered,
            lambda row: F.filter(
                row,
                lambda x, i: F.coalesce(F.get(row, i - 1)["value"] == x["value"], F.lit(False))
                | F.coalesce(F.get(row, i + 1)["value"] == x["value"], F.lit(False)),
            ),
        )
        start = F.struct(F.lit(0).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(
            F.sort_array(F.transform(twins, lambda x: x["at"])),
            start,
            lambda done, at: F.struct(
                (at + _WINDOW).alias("last"), (done["words"] + at + _WINDOW - F.greatest(done["last"], at)).alias("words")
            ),
            lambda done: done["words"],
        )

    return let(windows, lambda own: F.when(F.size(F.array_distinct(own)) < F.size(own), covered(own)).otherwise(0))


def text_measures(text: Column) -> Column:
    r"""Struct of counts of a text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    Words lie between white space. Symbols are ``#*$%&|<>``. A repeated line
    holds a word and equals an earlier line. A null text has none of these.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        F.filter(F.split(text, _SPACES), lambda word: word != ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.regexp_replace(text, _SPACES, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            _repeated(words).cast("long").alias("n_repeat_words"),
        ),
    )


def _chance(n: Column, found: Column, share: float) -> Column:
    """Exact binomial probability of at most ``found`` of ``n`` at this share; 1 where more are found than expected."""
    start = F.struct((n * F.log1p(F.lit(-share))).alias("term"), F.exp(n * F.log1p(F.lit(-share))).alias("sum"))
    odds = F.log(F.lit(share / (1 - share)))

    def step(done: Column, i: Column) -> Column:
        term = done["term"] + F.log((n - i + 1) / i) + odds
        return F.struct(term.alias("term"), (done["sum"] + F.exp(term)).alias("sum"))

    terms = F.when(found > 0, F.sequence(F.lit(1).cast("long"), found)).otherwise(F.array().cast("array<bigint>"))
    return F.when(found < n * share, F.aggregate(terms, start, step, lambda done: done["sum"])).otherwise(1.0)


def _series() -> list[tuple[str, float]]:
    """Rule and cut-off of every step: the mildest cut-off of each rule, then the second of each, and so on."""
    longest = max(len(cutoffs) for _, cutoffs in RULES.values())
    return [(rule, cutoffs[i]) for i in range(longest) for rule, (_, cutoffs) in RULES.items() if i < len(cutoffs)]


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_loss: float = 0.01, error: float = 0.05) -> DataFrame:
    """``stratum`` and, named for each rule, its strictest cut-off that is safe; null where none is.

    ``measured`` has ``doc_id``, ``stratum`` and the counts of
    ``text_measures``; ``labels`` has ``doc_id`` and ``quality``, 1 for good.
    With probability 1 - ``error``, all rules together reject at most
    ``max_loss`` of the good documents of every stratum. A stratum needs about
    450 good documents for its first cut-off if there are four strata.
    """
    series = _series()
    good = measured.join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    # The step that first rejects a document, counted from 1; the last number means none.
    first = F.least(*(F.when(F.expr(RULES[rule][0]) > cutoff, i) for i, (rule, cutoff) in enumerate(series, 1)), F.lit(len(series) + 1))
    counts = keep(good.groupBy("stratum", first.alias("step")).agg(F.count(F.lit(1)).alias("n")), "rejections")
    strata = counts.groupBy("stratum").agg(F.sum("n").alias("n"), F.collect_list(F.struct("step", "n")).alias("lost"))
    level = error / max(strata.count(), 1)

    def fails(step: Column) -> Column:
        lost = F.aggregate("lost", F.lit(0).cast("long"), lambda done, x: done + F.when(x["step"] <= step, x["n"]).otherwise(0))
        return let(lost, lambda own: _chance(F.col("n"), own, max_loss) > level)

    steps = F.sequence(F.lit(1), F.lit(len(series)))
    end = F.coalesce(F.get(F.filter(steps, fails), F.lit(0)), F.lit(len(series) + 1))
    cutoffs = {
        rule: F.least(*(F.when(F.col("end") > i, cutoff) for i, (own, cutoff) in enumerate(series, 1) if own == rule)) for rule in RULES
    }
    return strata.select("stratum", end.alias("end")).select("stratum", *(cutoff.alias(rule) for rule, cutoff in cutoffs.items()))


def judge_quality(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang", max_loss: float = 0.01, error: float = 0.05
) -> DataFrame:
    """Counts and verdict for every document: ``doc_id``, those of ``text_measures``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 20 words and those of which over 30 %
    lie in repeated runs of eight words. Others are kept unless a rule of their
    stratum rejects them. Documents of a stratum without enough labels are held
    to the base rules alone; a null stratum is one of its own.
    """
    measured = keep(
        documents.select("doc_id", F.col(stratum).alias("stratum"), text_measures(F.col("text")).alias("m")).select(
            "doc_id", "stratum", "m.*"
        ),
        "text-measures",
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    cutoffs = keep(fit_cutoffs(measured.where(~failed), labels, max_loss, error).withColumnRenamed("stratum", "own"), "cutoffs")
    rejected = F.lit(False)
    for rule, (value, _) in RULES.items():
        rejected = rejected | F.coalesce(F.expr(value) > F.col(rule), F.lit(False))
    return (
        measured.join(cutoffs, measured["stratum"].eqNullSafe(cutoffs["own"]), "left")
        .withColumns({"base_failed": failed, "kept": ~failed & ~rejected})
        .drop("stratum", "own", *RULES)
    )
