r"""Secrets in texts, found with built-in column functions only.

Three patterns find assignments, access keys and long hexadecimal strings. An
entropy scan adds strings that look random: it slides a window over each
candidate and keeps the count of every character of its class, so each step
changes two counts. Candidates on the allow list are not reported.

A text is cut into segments where no secret can lie across the cut, so the time
for a text grows with its length, however many secrets it holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.expressions import let

# Kind, pattern, group whose length counts, and its least length.
PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        3,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 2, 16),
    ("hex", r"[0-9a-f]{32,}+", 2, 32),
)
KINDS = (*(kind for kind, *_ in PATTERNS), "entropy")
# Identifiers, dates with times, and version strings look random but are public.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    r"(?i)example|sample|placeholder|your[-_]",
    r"^[0-9+/_=-]+$",
)
# A segment ends after a character that no pattern matches, or a space that stands alone and next to neither : nor =.
_CUT = r"""(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<![:=\x20])\x20(?![\x20:=]))"""
_SEGMENT = rf"(?s).{{2000}}.*?{_CUT}|.+"
_SPAN = "array<struct<start:int,kind:int,end:int>>"


@dataclass(frozen=True)
class CharacterClass:
    """Characters of a kind of secret, and the entropy in bits from which a window of them counts as random."""

    name: str
    characters: str
    bits: float


CLASSES = (
    CharacterClass("hexadecimal", "0123456789abcdef", 2.9),
    CharacterClass("upper-case hexadecimal", "0123456789ABCDEF", 2.9),
    CharacterClass("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.7),
)
_CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}+"


def _found(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the matches, each from where the last one ended, whose ``group`` has ``least`` characters."""
    anchored = F.lit(rf"(?s)\G(.*?)({pattern})")
    gaps, hits, values = (F.regexp_extract_all(text, anchored, F.lit(i)) for i in (1, 2, group))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(_SPAN).alias("spans"))

    def step(done: Column, match: Column) -> Column:
        begin = done["at"] + F.char_length(match["gap"])
        end = begin + F.char_length(match["hit"])
        span = F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        spans = F.when(
            F.char_length(match["value"]) >= least, F.concat(F.coalesce(done["spans"], F.array().cast(_SPAN)), span)
        ).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.cast(_SPAN).alias("spans"))

    matches = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value"))
    spans = F.aggregate(matches, start, step, lambda done: done["spans"])
    return F.coalesce(F.when(text.rlike(pattern), spans), F.array().cast(_SPAN))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def window_entropy(value: Column, characters: str, window: int) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` characters of ``value``, which has that many or more.

    The counts of the first window are taken once. Each further window takes
    one character out and one in.
    """
    first = F.substring(value, 1, window)
    counts = F.transform(
        F.array(*map(F.lit, characters)), lambda c: (F.lit(window) - F.char_length(F.replace(first, c, F.lit("")))).cast("int")
    )
    total = F.aggregate(counts, F.lit(0.0), lambda done, count: done + _weight(count))
    begin = let(counts, lambda own: F.struct(own.alias("counts"), total.alias("now"), total.alias("least")))
    later = F.when(F.char_length(value) > window, F.sequence(F.lit(1), F.char_length(value) - window)).otherwise(
        F.array().cast("array<int>")
    )

    def step(done: Column, at: Column) -> Column:
        gone = F.instr(F.lit(characters), value.substr(at, F.lit(1)))
        come = F.instr(F.lit(characters), value.substr(at + window, F.lit(1)))
        left, joined = F.get(done["counts"], gone - 1), F.get(done["counts"], come - 1)
        change = _weight(left - 1) - _weight(left) + _weight(joined + 1) - _weight(joined)
        now = F.when(gone == come, done["now"]).otherwise(done["now"] + change)
        counts = F.transform(
            done["counts"],
            lambda count, i: (count - (i == gone - 1).cast("int") + (i == come - 1).cast("int")).cast("int"),
        )
        return F.struct(counts.alias("counts"), now.alias("now"), F.least(done["least"], now).alias("least"))

    return F.aggregate(later, begin, step, lambda done: F.log2(F.lit(float(window))) - done["least"] / window)


def _looks_random(value: Column, window: int, classes: tuple[CharacterClass, ...]) -> Column:
    """Whether a window reaches the limit of the first class that holds all characters of ``value``."""
    verdict = F.lit(False)
    for own in reversed(classes):
        only = F.translate(value, own.characters, "") == ""
        verdict = F.when(only, window_entropy(value, own.characters, window) >= own.bits).otherwise(verdict)
    return verdict & value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def scan_secrets(
    documents: DataFrame,
    window: int = 20,
    classes: tuple[CharacterClass, ...] = CLASSES,
    allowed: tuple[str, ...] = ALLOWED,
) -> DataFrame:
    """All documents with ``secrets``: an array of ``kind``, ``start`` and ``end`` by start.

    Positions count code points from 0, ends exclusive. Kinds are those of
    ``PATTERNS``, and ``entropy`` for strings of at least ``window`` characters
    that look random, match nothing in ``allowed`` and touch no other span. A
    null text has none. A column named ``secrets`` is replaced.
    """

    def spans_in(text: Column) -> Column:
        base = F.concat(*(_found(text, i, *pattern[1:]) for i, pattern in enumerate(PATTERNS)))
        candidates = _found(text, len(PATTERNS), _CANDIDATE % window, 2, window)

        def suspicious(span: Column, known: Column) -> Column:
            value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
            harmless = F.lit(False)
            for pattern in allowed:
                harmless = harmless | value.rlike(pattern)
            apart = ~F.exists(known, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
            return apart & ~harmless & let(value, lambda own: _looks_random(own, window, classes))

        return let(base, lambda known: F.sort_array(F.concat(known, F.filter(candidates, lambda span: suspicious(span, known)))))

    def moved(span: Column, by: Column) -> Column:
        return F.struct((span["start"] + by).alias("start"), span["kind"].alias("kind"), (span["end"] + by).alias("end"))

    segments = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_SEGMENT), F.lit(0))
    begins = F.aggregate(
        segments,
        F.array(F.lit(0)),
        lambda done, segment: F.concat(done, F.array(F.element_at(done, -1) + F.char_length(segment))),
    )
    spans = let(
        begins,
        lambda begins: F.flatten(
            F.transform(segments, lambda segment, i: F.transform(spans_in(segment), lambda span: moved(span, F.get(begins, i))))
        ),
    )
    named = F.transform(
        spans,
        lambda span: F.struct(
            F.get(F.array(*map(F.lit, KINDS)), span["kind"]).alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        ),
    )
    return documents.drop("secrets").withColumn("secrets", named)
