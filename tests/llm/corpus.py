"""Synthetic prose, random strings and edge-case texts for testing the corpus operators."""

import random
from collections.abc import Iterable

from tests.support import Workspace

DOCS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "en": "th the er on an re he in ed nd ing ble sh wh ly".split(),
    "de": "en er ch sch ein ung keit ver ge zu pf ü ä ß tz".split(),
    "es": "ción os as ñ que do ra ci ue ll ja mente ado í ó".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "a",
    "  two  blanks \t\r\n\x0b\x0c and\n\n\nlines \n",
    "It's they're I'd 'tis don''t x'll.\nNext\n line.\n line",
    "no  break  em　 wide\u0085 next\x1c sep  end",
    "Ünïcödé İstanbul ǅ 漢字かな 👩‍👩‍👧 é ٣٤٥ ▁low \x00nul �",
    "<|endoftext|> <s> <unk> <0x41>",
    "12345 67.89 !!! ??? ...",
    "a" * 700 + " " * 300 + "ab" * 200,
]


def generate_prose(rng: random.Random, num_words: int, language: str = "en") -> str:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 3])))

    sentences = [
        [generate_word() for _ in range(min(9, num_words - start))]
        for start in range(0, num_words, 9)
    ]
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            ["new", "odd", "other"], k=rng.randint(0, 1)
        )
    return " ".join(words)


def add_typos(rng: random.Random, text: str, positions: Iterable[int]) -> str:
    """Return the text with a character deleted, replaced or inserted at each given position."""
    characters = list(text)
    for position in positions:
        typo = rng.choice(
            [letter for letter in "aehinorst " if letter != text[position]]
        )
        characters[position] = rng.choice(["", typo, typo + text[position]])
    return "".join(characters)


def random_strings(seed: int, count: int) -> list[str]:
    """Generate short random strings from characters that exercise tokenizer splitting rules."""
    rng = random.Random(seed)
    parts = [
        *"  \n\n\t''.,sdtlAé1ß-",
        "re",
        "ll",
        "the",
        " ",
        " ",
        "\u0085",
        "\x1f",
        "漢",
        "🙂",
        "“",
        "▁",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(count)]


def numbered(space: Workspace, texts: Iterable[str | None]):
    return space.frame(DOCS_SCHEMA, *enumerate(texts)).repartition(3)


def collect_in_id_order(df, column_name: str) -> list:
    return [
        row[column_name]
        for row in sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])
    ]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return [min(component) for component in components.values()]
