import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from instep import ConfigurationError
from instep.llm.bpe import packed_ids
from instep.llm.packing import (
    DocumentCutter,
    assemble_sequences,
    split_documents,
    plan_packing,
    pack_pieces,
)
from instep.llm.queries import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, numbered, generate_prose, random_strings

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def encode_with_eos(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def reference_bin_loads(lengths, capacity):
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop(0))
        if best_fit := next(
            (length for length in large_lengths if loads[-1] + length <= capacity), None
        ):
            large_lengths.remove(best_fit)
            loads[-1] += best_fit
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def get_contiguous_bin_loads(rows):
    loads = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    return sorted(loads.values())


@pytest.mark.parametrize("seed", range(40))
def test_histogram_packing_matches_per_piece_reference(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 9, 30, 64])
    lengths = rng.choices(
        [rng.randint(1, capacity) for _ in range(rng.randint(1, 40))],
        k=rng.randrange(200),
    )
    loads = Counter()
    for run in plan_packing(Counter(lengths), capacity):
        loads.update(
            {
                run.first_sequence + offset: run.each * run.length
                for offset in range(run.sequences)
            }
        )
    assert sorted(loads.values()) == reference_bin_loads(lengths, capacity)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(1, 10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_packing_is_correct_and_deterministic_on_skewed_input(space):
    rng = random.Random(3)
    rows = [(key, 0, rng.randint(1, 50) if key % 3 else 7) for key in range(3000)] + [
        (None, 0, 20)
    ] * 40
    packed_df = pack_pieces(space.frame(PIECES_SCHEMA, *rows), capacity=50)
    assert Counter(tuple(row[:3]) for row in packed_df.collect()) == Counter(rows)
    assert get_contiguous_bin_loads(packed_df.collect()) == reference_bin_loads(
        [row[2] for row in rows], 50
    )
    assert set(
        pack_pieces(
            space.frame(PIECES_SCHEMA, *rows[::-1]).repartition(5), 50
        ).collect()
    ) == set(packed_df.collect())


def test_documents_round_trip_through_packed_sequences(space):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_strings(3, 1500),
        generate_prose(random.Random(3), 5000),
        " a" * 31,
        " a" * 32,
        " a" * 63,
    ]
    cutter = DocumentCutter.from_file(
        get_tokenizer_path("byte_bpe_50k.json"), capacity=32
    )
    packed_df = pack_pieces(
        split_documents(numbered(space, texts), cutter), capacity=32
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    ids_by_doc = defaultdict(bytes)
    for row in sorted(packed_df.collect()):
        assert row.length == 32 or row.piece == 0
        assert 4 * row.start == len(ids_by_doc[row.doc_id])
        assert row.offset in sequences[row.sequence_id].offsets
        ids_by_doc[row.doc_id] += sequences[row.sequence_id].ids[
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    assert list(ids_by_doc.values()) == list(
        map(packed_ids, encode_with_eos("byte_bpe_50k.json", texts))
    )


def test_normalizing_tokenizer_encodes_whole_texts():
    pieces_per_doc = (
        DocumentCutter.from_file(get_tokenizer_path("word_bpe_49k.json"))
        .cut(pa.array(EDGE_CASE_TEXTS[1:]))
        .to_pylist()
    )
    assert [pieces[0]["ids"] for pieces in pieces_per_doc] == list(
        map(packed_ids, encode_with_eos("word_bpe_49k.json", EDGE_CASE_TEXTS[1:]))
    )


@pytest.mark.parametrize("length", [None, 0, 51])
def test_rejects_invalid_piece_length(space, length):
    with pytest.raises(ConfigurationError):
        pack_pieces(space.frame(PIECES_SCHEMA, (1, 0, 5), (2, 0, length)), capacity=50)
