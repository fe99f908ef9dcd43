"""License notice detection by aligning text with templates using patience diff.

In a window around each occurrence of a template's rarest required word, words that occur exactly once in both the text
and the template are anchors. The longest subsequence of anchors in the same order is kept, and the gaps between them
are aligned recursively. A notice matches if it covers enough of its template, so matching tolerates differences in
names, years, line breaks and comment markers. No shuffle is required.
"""

import re
import tomllib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from instep.errors import ConfigurationError
from instep.llm.runtime import make_batched_udf, sanitize_text_column

_WORD_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")
_FINDINGS_SCHEMA = "array<struct<start: long, end: long, license: string, terms: string, coverage: double>>"
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "license": pa.string(),
        "terms": pa.string(),
        "coverage": pa.float64(),
    }
)

# An aligned pair of word positions: (text position, template position).
Pair = tuple[int, int]


class Template(NamedTuple):
    """A license notice tokenized into ``words``. A match must align every word in ``requires``.

    ``fillers`` are stop words, ignored in both the template and the text when all other template words match.
    """

    license: str
    terms: str
    words: Sequence[str]
    requires: frozenset[str]
    fillers: frozenset[str] = frozenset()


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens").removesuffix(".0")


def tokenize_words(text: str) -> list[str]:
    """Split text into lowercase words and numbers, normalizing "licence" to "license" and versions like 2.0 to 2."""
    return list(map(_normalize_word, _WORD_PATTERN.findall(text)))


def read_templates(path: str | None = None) -> list[Template]:
    """Load templates from a TOML file. Defaults to the bundled ``licenses.toml``, which shows the expected format."""
    source = Path(path) if path else files(__package__) / "licenses.toml"
    config = tomllib.loads(source.read_text(encoding="utf-8"))
    templates = []
    fillers = frozenset(tokenize_words(config.get("fillers", "")))
    for name, entry in config["licenses"].items():
        generated_notices = [
            (phrase["text"].format(alias), phrase["requires"].format(alias), fillers)
            for phrase in config.get("phrases", [])
            for alias in entry.get("names", [])
        ]
        explicit_notices = [
            (notice["text"], notice["requires"], frozenset())
            for notice in entry.get("notices", [])
        ]
        for text, required_text, optional_words in generated_notices + explicit_notices:
            required_words = frozenset(tokenize_words(required_text))
            template = Template(
                name,
                entry["terms"],
                tokenize_words(text),
                required_words,
                optional_words - required_words,
            )
            if not template.requires or not template.requires.issubset(template.words):
                raise ConfigurationError(
                    f"A notice of {name} must require some words, and only its own"
                )
            templates.append(template)
    return templates


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with strictly increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _index_word_positions(words: Sequence[str]) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for pos, word in enumerate(words):
        positions[word].append(pos)
    return positions


def _find_unique_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    position_by_word = {}
    for pos in positions:
        position_by_word[words[pos]] = -1 if words[pos] in position_by_word else pos
    return {word: pos for word, pos in position_by_word.items() if pos >= 0}


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Align two word sequences with patience diff and return the matching position pairs, increasing in both."""

    def is_match_in_gap(pair: Pair, low: Pair, high: Pair) -> bool:
        return (
            low[0] < pair[0] < high[0]
            and low[1] < pair[1] < high[1]
            and text[pair[0]] == template[pair[1]]
        )

    bounds = (-1, -1), (len(text), len(template))
    aligned, gaps = [], [bounds]
    while gaps:
        low, high = gaps.pop()
        # Extend each anchor over adjacent matching words, even if they are not unique.
        while low not in bounds and is_match_in_gap(
            next_pair := (low[0] + 1, low[1] + 1), low, high
        ):
            aligned.append(low := next_pair)
        while high not in bounds and is_match_in_gap(
            prev_pair := (high[0] - 1, high[1] - 1), low, high
        ):
            aligned.append(high := prev_pair)
        text_positions = _find_unique_positions(text, range(low[0] + 1, high[0]))
        template_positions = _find_unique_positions(
            template, range(low[1] + 1, high[1])
        )
        candidates = [
            (pos, template_positions[word])
            for word, pos in text_positions.items()
            if word in template_positions
        ]
        if anchors := longest_increasing_subsequence(candidates):
            aligned += anchors
            gaps += pairwise([low, *anchors, high])
    return sorted(aligned)


@dataclass(frozen=True)
class LicenseScanner:
    """Finds notices whose aligned words cover at least ``min_coverage`` of a template and ``min_density`` of a span."""

    templates: Sequence[Template]
    min_coverage: float = 0.8
    min_density: float = 0.7

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``findings``. Only texts with some template's longest required word are tokenized."""
        keywords = {
            re.escape(max(sorted(template.requires), key=len))
            for template in self.templates
        }
        keyword_pattern = "|".join(sorted(keywords)).replace("licens", "licen[cs]")
        keyword_mask = pc.match_substring_regex(
            texts, f"(?:^|[^a-z])(?:{keyword_pattern})(?:$|[^a-z])", ignore_case=True
        ).to_pylist()
        results = [
            self.findings(texts[i].as_py()) if has_keyword else []
            for i, has_keyword in enumerate(keyword_mask)
        ]
        return pa.array(results, pa.list_(_FINDING_TYPE))

    def findings(self, text: str) -> list[tuple]:
        """Return the start, end, license, terms and coverage of each notice.

        Overlapping notices are resolved by the highest count of aligned minus missing words. Ties prefer a match
        that includes its filler words, then the earliest template.
        """
        word_matches = list(_WORD_PATTERN.finditer(text))
        words = [_normalize_word(match[0]) for match in word_matches]
        positions = _index_word_positions(words)
        candidates = [
            template
            for template in self.templates
            if template.requires <= positions.keys()
        ]
        notices = [
            (template, aligned)
            for template in candidates
            for aligned in self._notices(words, positions, template)
        ]
        notices += self._notices_without_fillers(words, candidates)
        results, is_covered = [], bytearray(len(words))
        for template, aligned in sorted(
            notices, key=lambda notice: len(notice[0].words) - 2 * len(notice[1])
        ):
            first, last = aligned[0], aligned[-1]
            if not any(is_covered[first : last + 1]):
                is_covered[first : last + 1] = b"\1" * (last + 1 - first)
                coverage = len(aligned) / len(template.words)
                results.append(
                    (
                        word_matches[first].start(),
                        word_matches[last].end(),
                        template.license,
                        template.terms,
                        coverage,
                    )
                )
        return sorted(results)

    def _notices_without_fillers(
        self, words: list[str], templates: list[Template]
    ) -> Iterator[tuple]:
        """Yield the stripped template and original word positions for each full match after removing filler words."""
        for fillers in dict.fromkeys(
            template.fillers for template in templates if template.fillers
        ):
            original_positions = [
                pos for pos, word in enumerate(words) if word not in fillers
            ]
            filtered_words = [words[pos] for pos in original_positions]
            positions = _index_word_positions(filtered_words)
            for template in (
                template for template in templates if template.fillers == fillers
            ):
                stripped_template = template._replace(
                    words=[word for word in template.words if word not in fillers]
                )
                for aligned in self._notices(
                    filtered_words, positions, stripped_template
                ):
                    if len(aligned) == len(stripped_template.words):
                        yield stripped_template, [
                            original_positions[pos] for pos in aligned
                        ]

    def _notices(
        self, words: list[str], positions: Mapping[str, list[int]], template: Template
    ) -> Iterator[list[int]]:
        """Yield the aligned word positions in the text for each match of a template."""
        rarest_word = min(
            sorted(template.requires), key=lambda word: len(positions[word])
        )
        template_length = len(template.words)
        word_offset = template.words.index(rarest_word)
        prev_end = 0
        padding = 2 + template_length // 4
        for pos in positions[rarest_word]:
            if pos < prev_end:
                continue
            start = max(prev_end, pos - word_offset - padding)
            aligned = [
                start + i
                for i, _ in align(
                    words[start : pos - word_offset + template_length + padding],
                    template.words,
                )
            ]
            if (
                template.requires.issubset(words[i] for i in aligned)
                and len(aligned) >= self.min_coverage * template_length
                and len(aligned) >= self.min_density * (aligned[-1] + 1 - aligned[0])
            ):
                prev_end = aligned[-1] + 1
                yield aligned


def scan_licenses(
    docs: DataFrame, scanner: LicenseScanner | None = None, text: str = "text"
) -> DataFrame:
    """Add a ``licenses`` column listing the notices in each full text, of any length, in order of appearance.

    Each entry has ``start`` and ``end`` offsets in code points, the ``license``, its ``terms`` and the template
    ``coverage``. Null or empty texts get an empty array. All rows, including duplicates, and all other columns are
    preserved. An existing ``licenses`` column is overwritten. Empty input produces an empty DataFrame.
    """
    scan_udf = make_batched_udf(
        docs.sparkSession,
        (scanner or LicenseScanner(read_templates())).scan,
        _FINDINGS_SCHEMA,
    )
    return docs.withColumn("licenses", scan_udf(sanitize_text_column(text)))
