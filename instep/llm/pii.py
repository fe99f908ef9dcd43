"""Detect and redact personal data (PII) using rules and context patterns learned from the corpus.

Rules find the seeds: e-mail and IP addresses, card and phone numbers, and secrets. Context patterns are extracted from
the words around each seed and candidate identifier. Spark then scores the pattern-instance graph iteratively: a
pattern's confidence reflects the fraction of its instances that are known, and a trusted pattern adds its other
instances to the known set, where they support further patterns (Agichtein and Gravano, "Snowball", 2000).

Instances are represented by hashes, so bootstrapping never shuffles, stores or collects raw personal data.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.columns import column
from instep.llm.runtime import (
    broadcast_if_small,
    make_batched_udf,
    ship_package,
    materialize_and_release_shuffles,
    unique_column_name,
    sanitize_text_column,
)
from instep.llm.words import as_list


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    kind: str


class Rule(NamedTuple):
    """A regex rule whose leftmost non-overlapping matches (or capture group, if any) are validated by ``accepts``."""

    kind: str
    pattern: re.Pattern
    accepts: Callable[[str], bool] = bool


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip_address(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Detection rules for PII and common credentials. No pattern rescans a run of characters, so matching is linear time.
RULES = (
    Rule(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
        lambda value: "@" in value,
    ),
    Rule("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    Rule("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    Rule(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
    Rule("secret", re.compile(r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})\b")),
    Rule(
        "secret",
        re.compile(
            r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?([\w+/-]{8,}+)"""
        ),
        lambda value: not value.isalpha(),
    ),
)
LEARNED_KIND = "identifier"
KINDS = (*dict.fromkeys(rule.kind for rule in RULES), LEARNED_KIND)

# Every rule match and candidate falls within a single line that matches this prefilter.
_PREFILTER_PATTERN = re.compile(r"[0-9@=:_]|AKIA")
_CANDIDATE_PATTERN = re.compile(
    r"[+(]{0,2}[0-9]++(?:[ ()./-]{1,2}[0-9]++)*(?![\w@])|\w++(?:[.@%+/-]\w++)*+"
)
_DATE_OR_AMOUNT_PATTERN = re.compile(
    r"\d{4}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2\d{4}|\d+\.\d\d?|\d{4} ?- ?\d{4}"
)
_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+|\S")

# Window sizes as (words before, words after). A window only yields a pattern if it has enough letters to be meaningful.
_CONTEXT_WINDOWS = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
_CONTEXT_CHARACTERS, _CONTEXT_LETTERS = 60, 4

_SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string>>"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
_MENTIONS_SCHEMA = "array<struct<start: long, end: long, is_seed: boolean, instance: long, patterns: array<long>>>"
_MENTION_TYPE = pa.struct(
    [*_SPAN_TYPE][:2]
    + [
        ("is_seed", pa.bool_()),
        ("instance", pa.int64()),
        ("patterns", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class Bootstrap:
    """Expands the seed set until convergence, trusting patterns that meet ``min_support`` and ``min_confidence``.

    Support counts a pattern's known instances; confidence is ``sum(scores) / (count + 1)`` over its distinct instances.
    Seeds score 1 and other instances take their best trusted pattern's confidence, so scores decay with distance
    from the seeds. ``turns`` optionally caps the number of iterations.
    """

    turns: int | None = None
    min_support: int = 4
    min_confidence: float = 0.7

    def known_instances(self, mentions_df: DataFrame) -> DataFrame:
        """Return the ``instance`` and ``score`` of the seeds and all instances learned from them."""
        edges_df = materialize_and_release_shuffles(
            mentions_df.select(
                "instance", F.explode("patterns").alias("pattern")
            ).distinct()
        )
        known_df = materialize_and_release_shuffles(
            mentions_df.filter("is_seed")
            .select("instance", F.lit(1.0).alias("score"))
            .distinct()
        )
        count = known_df.count()
        # Decimal sums are order-independent, which keeps results deterministic for patterns right at the threshold.
        confidence = F.expr(
            "double(sum(CAST(score AS decimal(7, 6)))) / (count(*) + 1) AS confidence"
        )
        for _ in repeat(None) if self.turns is None else range(self.turns):
            edges_by_pattern = edges_df.join(known_df, "instance", "left").groupBy(
                "pattern"
            )
            patterns_df = edges_by_pattern.agg(
                confidence, F.count("score").alias("support")
            )
            trusted_df = patterns_df.filter(
                f"support >= {self.min_support} AND confidence >= {self.min_confidence}"
            )
            inferred_df = edges_df.join(
                materialize_and_release_shuffles(trusted_df), "pattern"
            ).selectExpr("instance", "confidence AS score")
            known_df = materialize_and_release_shuffles(
                known_df.union(inferred_df)
                .groupBy("instance")
                .agg(F.max("score").alias("score"))
            )
            prev_count, count = count, known_df.count()
            if count == prev_count:
                break
        return known_df


def rule_spans(text: str) -> list[Span]:
    """Return the distinct spans matched by ``RULES``, sorted by start offset and then by rule order."""
    spans = {
        Span(*match.span(match.lastindex or 0), rule.kind): None
        for line_bounds in _iter_candidate_lines(text)
        for rule in RULES
        for match in rule.pattern.finditer(text, *line_bounds)
        if rule.accepts(match[match.lastindex or 0])
    }
    return sorted(spans, key=lambda span: span.start)


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield text.rfind("\n", 0, match.start()) + 1, end


def _classify_shape(value: str) -> str | None:
    """Return the coarse shape used in context patterns, or None if the value does not look like an identifier."""
    if len(value) < 6 or value.isalpha() or _DATE_OR_AMOUNT_PATTERN.fullmatch(value):
        return None
    if "@" in value:
        return "address"
    if any(map(str.isalpha, value)):
        return "code" if sum(map(str.isdigit, value)) >= 2 else None
    return "number" if sum(map(str.isdigit, value)) >= 6 else None


def _extract_context_patterns(text: str, start: int, end: int) -> set[str]:
    words_before = _CONTEXT_WORD_PATTERN.findall(
        text[max(0, start - _CONTEXT_CHARACTERS) : start].rpartition("\n")[2].lower()
    )
    words_after = _CONTEXT_WORD_PATTERN.findall(
        text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0].lower()
    )
    contexts = [
        (words_before[-left:] if left else [], words_after[:right])
        for left, right in _CONTEXT_WINDOWS
    ]
    # A longer left context can also generalize to identifiers whose shape differs from its seeds.
    placeholders = f"<{_classify_shape(text[start:end])}>", "<any>"
    return {
        " ".join([*left, placeholder, *right])
        for left, right in contexts
        if sum(len(word) for word in left + right if word.isalpha()) >= _CONTEXT_LETTERS
        for placeholder in (placeholders if len(left) > 1 else placeholders[:1])
    }


def _extract_mentions(text: str) -> list[tuple]:
    """Extract the seed mentions in a text, plus the candidates that do not overlap any seed."""
    seeds = rule_spans(text)
    seed_starts = [seed.start for seed in seeds]
    max_ends = [0, *accumulate((seed.end for seed in seeds), max)]
    spans = [(seed.start, seed.end, True) for seed in seeds] + [
        (*match.span(), False)
        for line_bounds in _iter_candidate_lines(text)
        for match in _CANDIDATE_PATTERN.finditer(text, *line_bounds)
        if _classify_shape(match[0])
        and max_ends[bisect_left(seed_starts, match.end())] <= match.start()
    ]
    return [
        (
            start,
            end,
            is_seed,
            _hash_string(text[start:end]),
            sorted(map(_hash_string, _extract_context_patterns(text, start, end))),
        )
        for start, end, is_seed in spans
    ]


def _hash_string(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.encode()) >> 1


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return (index, text) pairs for the texts that pass the prefilter."""
    indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN.pattern)
    )
    return zip(indices.to_pylist(), as_list(texts.take(indices)), strict=True)


def _scan_texts(
    texts: pa.Array, scan: Callable[[str], list], item_type: pa.DataType
) -> pa.Array:
    results = {index: scan(text) for index, text in _iter_candidate_texts(texts)}
    return pa.array(
        [results.get(index, []) for index in range(len(texts))], pa.list_(item_type)
    )


def _extract_rule_spans_batch(texts: pa.Array) -> pa.Array:
    return _scan_texts(texts, rule_spans, _SPAN_TYPE)


def _extract_mentions_batch(texts: pa.Array) -> pa.Array:
    return _scan_texts(texts, _extract_mentions, _MENTION_TYPE)


def _redact_batch(texts: pa.Array, learned: pa.Array) -> pa.Array:
    """Redact the rule-based and learned spans in each text, returning null for texts with no spans."""
    redacted = [None] * len(texts)
    for index, text in _iter_candidate_texts(texts):
        spans = rule_spans(text) + [
            Span(**span) for span in learned[index].as_py() or []
        ]
        parts, cursor = [], 0
        for start, end, kind in sorted(spans, key=lambda span: span.start):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        redacted[index] = "".join([*parts, text[cursor:]]) if spans else None
    return pa.array(redacted, pa.string())


def _digest(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("hash"), F.crc32(text).alias("checksum"))


def _with_learned_spans(
    docs: DataFrame, text: str, bootstrap: Bootstrap, output_col: str
) -> DataFrame:
    """Add the spans found only by bootstrapping. The join key is a text digest, so no document key is needed."""
    texts_df = docs.select(sanitize_text_column(text).alias("text"))
    digest_col = unique_column_name(docs, "digest")
    mentions_udf = make_batched_udf(
        docs.sparkSession, _extract_mentions_batch, _MENTIONS_SCHEMA
    )
    mentions_df = materialize_and_release_shuffles(
        texts_df.select(
            _digest(F.col("text")).alias(digest_col), F.inline(mentions_udf("text"))
        )
    )
    matched_df = mentions_df.filter("NOT is_seed").join(
        bootstrap.known_instances(mentions_df), "instance", "left_semi"
    )
    spans = F.collect_set(
        F.struct("start", "end", F.lit(LEARNED_KIND).alias("kind"))
    ).alias(output_col)
    learned_df = broadcast_if_small(
        materialize_and_release_shuffles(matched_df.groupBy(digest_col).agg(spans))
    )
    return docs.join(
        learned_df, _digest(sanitize_text_column(text)) == F.col(digest_col), "left"
    ).drop(digest_col)


def find_personal_data(
    docs: DataFrame, bootstrap: Bootstrap = Bootstrap(), text: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by start offset and then ``KINDS`` order. Scans texts in full.

    Spans of different kinds may overlap; those found only by bootstrapping have kind ``identifier``. Null or empty
    text has no spans. Duplicate texts carry no extra weight in bootstrapping. All rows, including duplicates, and all
    columns are preserved, except that an existing ``spans`` is replaced. Empty input returns an empty DataFrame.
    """
    learned_col = unique_column_name(docs, "learned")
    rule_matches = make_batched_udf(
        docs.sparkSession, _extract_rule_spans_batch, _SPANS_SCHEMA
    )(sanitize_text_column(text))

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            F.array_position(F.lit(list(KINDS)), span["kind"]),
            span.alias("span"),
        )

    spans = F.sort_array(
        F.transform(
            F.concat(rule_matches, F.coalesce(learned_col, F.array())), add_sort_key
        )
    )["span"]
    return (
        _with_learned_spans(docs, text, bootstrap, learned_col)
        .withColumn("spans", spans)
        .drop(learned_col)
    )


def redact_personal_data(
    docs: DataFrame, bootstrap: Bootstrap = Bootstrap(), text: str = "text"
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. All rows and other columns are preserved, and texts
    with no spans, including nulls, are unchanged.
    """
    ship_package(docs.sparkSession)
    learned_col = unique_column_name(docs, "learned")
    redacted = F.coalesce(
        F.arrow_udf(_redact_batch, "string")(sanitize_text_column(text), learned_col),
        column(text),
    )
    return (
        _with_learned_spans(docs, text, bootstrap, learned_col)
        .withColumn(text, redacted)
        .drop(learned_col)
    )
