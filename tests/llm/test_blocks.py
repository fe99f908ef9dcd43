import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from instep.llm import blocks
from instep.llm.fingerprints import near_pairs
from tests.llm.corpus import reference_components, add_typos, generate_prose


@pytest.mark.parametrize("block_texts", [8, 512])
def test_block_join_components_match_brute_force_at_any_block_size(
    space, monkeypatch, block_texts
):
    # The texts, typos and tokens are synthetic.
    rng = random.Random(9)
    texts = [
        "",
        *(generate_prose(rng, length)[:length] for length in (60, 127, 255, 260)),
    ]
    for _ in range(150):
        text = rng.choice(texts[1:])
        texts.append(
            add_typos(
                rng, text, rng.sample(range(len(text)), rng.randint(1, len(text) // 14))
            )
        )
    rows = [
        (node, len(text), text, rng.sample(range(12), 3))
        for node, text in enumerate(texts)
    ]
    nodes = space.frame(
        "node bigint, size int, content string, tokens array<bigint>", *rows
    )
    match_condition = "arrays_overlap(a.tokens, b.tokens) AND 20 * levenshtein(a.content, b.content) <= greatest(a.size, b.size)"
    edges = (
        nodes.alias("a")
        .join(nodes.alias("b"), F.expr(f"a.node < b.node AND {match_condition}"))
        .select("a.node", "b.node")
    )
    expected = reference_components(range(len(texts)), edges.collect())

    monkeypatch.setattr(blocks, "BLOCK_TEXTS", block_texts)
    postings = nodes.select("node", "size", F.explode("tokens").alias("token"))
    join = blocks.BlockJoin.of(
        postings, nodes.select("node", "content"), 5, partial(near_pairs, max_percent=5)
    )
    component_by_node = dict(join.leaders().collect())
    assert [component_by_node.get(node, node) for node in range(len(texts))] == expected
    assert 10 < len(set(expected)) < 120
