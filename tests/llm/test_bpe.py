import random

import pyarrow as pa
import pytest
import tiktoken

from instep import ConfigurationError
from instep.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
    packed_ids,
    read_ranks,
)
from instep.llm.queries import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    numbered,
    generate_prose,
    random_strings,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def encode_with_tiktoken(ranks, texts, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return [packed_ids(encoding.encode_ordinary(text or "")) for text in texts]


def test_token_ids_match_tiktoken_and_round_trip(space, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_strings(1, 4000),
        generate_prose(random.Random(1), 60_000, "de"),
        "xy" * 20_000,
    ]
    codec = BytePairCodec(ranks)
    result_df = decode_ids(encode_texts(numbered(space, texts), codec), codec).cache()
    assert collect_in_id_order(result_df, "ids") == encode_with_tiktoken(ranks, texts)
    assert collect_in_id_order(result_df, "decoded") == [
        (text or "").encode() for text in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_equal_rank_pairs_merge_leftmost_first_at_any_length(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)
    )
    ranks = BYTE_RANKS | {token: 256 + index for index, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aab", k=length)) for length in range(140)]
    assert BytePairCodec(ranks).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_tiktoken(ranks, texts)


def test_custom_split_pattern_can_match_across_words(ranks):
    pattern = r"[^.]+|\."
    texts = ["of the. in the end", ""]
    assert BytePairCodec(ranks, pattern).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_tiktoken(ranks, texts, pattern)


def test_rejects_incomplete_vocabulary_and_unknown_token_ids():
    with pytest.raises(ConfigurationError):
        BytePairCodec({b"a": 0})
    with pytest.raises(ValueError, match="not in the vocabulary"):
        BytePairCodec(BYTE_RANKS).decode(pa.array([packed_ids([256])]))


def test_pretokenization_matches_tiktoken_across_unicode_characters():
    # Any byte merges with a following "a", "1" or "!", but only within a single match of the split pattern.
    pairs = [
        bytes([byte]) + suffix for byte in range(256) for suffix in (b"a", b"1", b"!")
    ]
    ranks = BYTE_RANKS | {pair: 256 + index for index, pair in enumerate(pairs)}
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}a{char}1{char}!" for char in characters[start::500])
        for start in range(500)
    ]
    ids = BytePairCodec(ranks).encode(pa.array(texts)).to_pylist()
    assert (
        sum(
            actual != expected
            for actual, expected in zip(
                ids, encode_with_tiktoken(ranks, texts), strict=True
            )
        )
        == 0
    )
