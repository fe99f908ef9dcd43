import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer, models

from instep.llm.queries import get_tokenizer_path
from instep.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    numbered,
    generate_prose,
    random_strings,
)


def make_model_with_ties(rng, byte_fallback):
    """Build a serialized synthetic unigram model with small integer scores, so that many segmentations tie."""
    model = ModelProto()
    piece_types = ModelProto.SentencePiece
    model.trainer_spec.byte_fallback = byte_fallback
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    for piece in sorted(
        {
            *"ab▁",
            *("".join(rng.choices("aabbc▁", k=rng.randint(2, 4))) for _ in range(25)),
        }
    ):
        model.pieces.add(piece=piece, score=-len(piece) - rng.choice([0, 0, 0, 1]))
    return model.SerializeToString()


@pytest.mark.parametrize("byte_pieces", [False, True])
@pytest.mark.parametrize("seed", range(6))
def test_counts_match_sentencepiece_for_ties_and_unknown_characters(seed, byte_pieces):
    rng = random.Random(seed)
    model = make_model_with_ties(rng, byte_pieces)
    texts = [
        "".join(rng.choices("aaaabbbb  cz漢", k=rng.randrange(40))) for _ in range(500)
    ]
    expected = list(
        map(len, SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1))
    )
    assert UnigramCounter(model).count(pa.array(texts)).to_pylist() == expected


def test_counts_match_full_unigram_segmentation(space):
    model = Path(get_tokenizer_path("piece_bpe_32k.model")).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    vocab = [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(len(processor))
    ]
    reference_tokenizer = Tokenizer(
        models.Unigram(vocab, processor.unk_id(), byte_fallback=True)
    )
    # Skip texts containing "<": the tokenizers library would parse a control token's literal text as that token.
    texts = [text for text in EDGE_CASE_TEXTS if "<" not in (text or "")]
    texts += [*random_strings(2, 2000), generate_prose(random.Random(2), 9000)]
    expected = [
        len(reference_tokenizer.encode(processor.normalize(text or "")))
        for text in texts
    ]
    assert expected[:2] == [0, 0]
    assert (
        collect_in_id_order(
            count_tokens(numbered(space, texts), UnigramCounter(model)), "n_tokens"
        )
        == expected
    )
