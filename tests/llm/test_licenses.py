import random
from itertools import combinations, pairwise

import pytest

from instep import ConfigurationError
from instep.llm.licenses import (
    LicenseScanner,
    align,
    longest_increasing_subsequence,
    read_templates,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    numbered,
    generate_prose,
)

SCANNER = LicenseScanner(read_templates())


@pytest.mark.parametrize("seed", range(20))
def test_longest_increasing_subsequence_matches_brute_force(seed):
    values = random.Random(seed).sample(range(30), 9)
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        list(subseq)
        for size in range(10)
        for subseq in combinations(values, size)
        if list(subseq) == sorted(subseq)
    ]
    assert actual in increasing
    assert len(actual) == len(increasing[-1])


@pytest.mark.parametrize("seed", range(20))
def test_alignment_pairs_equal_words_in_order(seed):
    rng = random.Random(seed)
    text, template = (rng.choices("abcdefghijklmnop", k=25) for _ in range(2))
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


def test_alignment_anchors_repeated_words_within_gaps_and_skips_moved_words():
    pairs = align("moved A x the y B x the y C".split(), "A the B the C moved".split())
    assert pairs == [(1, 0), (3, 1), (5, 2), (7, 3), (9, 4)]


def test_detects_every_license_template_embedded_in_text(space):
    rng = random.Random(1)
    parts = [
        (generate_prose(rng, 200) + "\n# ", "\n# ".join(template.words).upper())
        for template in SCANNER.templates
    ]
    actual = collect_in_id_order(
        scan_licenses(
            numbered(space, [f"{prefix}{body}\n{prefix}" for prefix, body in parts])
        ),
        "licenses",
    )
    for notices, (prefix, body), template in zip(
        actual, parts, SCANNER.templates, strict=True
    ):
        assert [tuple(notice.values()) for notice in notices] == [
            (len(prefix), len(prefix + body), *template[:2], 1.0)
        ]


def test_reworded_notice_has_lower_coverage():
    text = "Permission to use, copy and distribute Widget for any purpose with or without fee is hereby granted, "
    text += "provided that the above copyright notice and this very permission notice appear in all copies."
    ((*_, name, _, coverage),) = SCANNER.findings(text)
    assert (name, coverage) == ("ISC", 30 / 34)


@pytest.mark.parametrize(
    ("notice", "name", "terms"),
    [
        ("Licensed under the terms of the MIT License", "MIT", "permissive"),
        ("Distributed under CC BY-NC 4.0", "CC-BY-NC-4.0", "restricted"),
        (
            "Released under the terms and conditions of the CC BY-NC-SA 4.0",
            "CC-BY-NC-SA-4.0",
            "restricted",
        ),
        ("Distributed under the GPLv3", "GPL-3.0", "copyleft"),
    ],
)
def test_short_notice_matches_with_added_or_omitted_filler_words(notice, name, terms):
    prefix = "The end of the tale. "
    assert SCANNER.findings(f"{prefix}{notice}. {prefix}") == [
        (len(prefix), len(prefix + notice), name, terms, 1.0)
    ]


def test_filler_words_do_not_cause_false_positives():
    assert SCANNER.findings("All of the rights of the reserved seats are theirs.") == []
    assert SCANNER.findings("They released the terms of the MIT License.") == []
    assert (
        SCANNER.findings(
            "They released the terms of the GNU General Public License, version 3."
        )
        == []
    )


def test_reports_every_notice_occurrence_and_ignores_ordinary_text(space):
    cases = {
        "Das ist mit einer License released, under uns gesagt.": [],
        "All seats are reserved and the rights are theirs.": [],
        "Licensed under the Apache License, Version 1.1.": [],
        "Released under the MIT Licence. All rights reserved.": [
            "MIT",
            "All-Rights-Reserved",
        ],
        "Licensed under CC BY-NC 4.0. " * 300: ["CC-BY-NC-4.0"] * 300,
        generate_prose(random.Random(2), 60_000) + " Licensed under GPLv3": ["GPL-3.0"],
    } | {text: [] for text in EDGE_CASE_TEXTS}
    actual = collect_in_id_order(scan_licenses(numbered(space, cases)), "licenses")
    assert [[notice["license"] for notice in notices] for notices in actual] == list(
        cases.values()
    )


def test_rejects_template_missing_its_required_words(tmp_path):
    (tmp_path / "own.toml").write_text(
        'licenses.Own = { terms = "x", notices = [{ text = "a b", requires = "c" }] }'
    )
    with pytest.raises(ConfigurationError):
        read_templates(tmp_path / "own.toml")
