"""Test the batched Viterbi tokenizer for parity with SentencePiece and lossless round trips."""

import os
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse.llm import pieces
from feedpulse.llm.queries import PIECE_MODEL_FILE, load_default_piece_model
from tests.llm.corpora import documents, random_text, with_edge_case_rows
from tests.support import sorted_rows, make_df, rows

NORMAL, UNKNOWN, CONTROL = 1, 2, 3


@pytest.fixture(scope="module")
def model():
    return load_default_piece_model()


def write_unigram_model(model_dir, scores):
    """Write a hand-encoded unigram model with the given pieces and no byte fallback; return its path."""
    entries = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        *((p, s, NORMAL) for p, s in scores.items()),
    ]
    with (model_dir / "unigram.model").open("wb") as file:
        for piece, score, piece_type in entries:
            piece_bytes = piece.encode()
            message = bytes(
                [
                    10,
                    len(piece_bytes),
                    *piece_bytes,
                    21,
                    *struct.pack("<f", score),
                    24,
                    piece_type,
                ]
            )
            file.write(bytes([10, len(message)]) + message)
    return file.name


def test_unigram_model_matches_sentencepiece_including_ties(tmp_path):
    rng = random.Random(1)
    stems = [
        "".join(letters) for n in (2, 3, 4) for letters in product("abé", repeat=n)
    ]
    vocabulary = [
        *"▁abé",
        *rng.sample(stems, 50),
        *(f"▁{stem}" for stem in rng.sample(stems, 30)),
    ]
    path = write_unigram_model(
        tmp_path, {piece: -rng.randrange(4, 24) / 4 for piece in vocabulary}
    )
    texts = [
        "".join(rng.choices("aaabbbéé  xy", k=rng.randrange(60))) for _ in range(500)
    ]
    reference_model = sentencepiece.SentencePieceProcessor(model_file=path)
    piece_model = pieces.PieceModel(path)
    ids = piece_model.encode(pa.array(texts))
    assert ids.to_pylist() == reference_model.encode(texts)
    assert piece_model.decode(ids).to_pylist() == [
        reference_model.decode(piece_ids) for piece_ids in ids.to_pylist()
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁") | st.just(" "))
    )
)
def test_encode_decode_round_trip_is_lossless(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_dataframe_round_trips_and_sentencepiece_decodes_the_ids(spark, model):
    records = with_edge_case_rows(
        ["  Two  spaces ", "<s> </s> <0x41>", random_text(30_000, 1), "ab" * 5000]
    )
    docs_df = documents(spark, records)
    encoded_df = pieces.encode(docs_df, model)
    assert sorted_rows(
        pieces.decode(encoded_df, model), *docs_df.columns
    ) == sorted_rows(docs_df)

    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    reference_model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded_rows = rows(encoded_df, "doc_id", "piece_ids")
    assert sorted_rows(
        pieces.round_trip(docs_df, model), "doc_id", "piece_ids"
    ) == sorted_rows(encoded_rows)
    assert sorted_rows(
        pieces.round_trip(docs_df, model), *docs_df.columns
    ) == sorted_rows(docs_df)
    assert sorted_rows(
        [
            (doc_id, None if ids is None else reference_model.decode(ids))
            for doc_id, ids in encoded_rows
        ]
    ) == sorted_rows(records)
    expected_counts = sorted_rows(
        [(doc_id, None if ids is None else len(ids)) for doc_id, ids in encoded_rows]
    )
    assert (
        sorted_rows(pieces.count_pieces(docs_df, model), "doc_id", "n_pieces")
        == expected_counts
    )


def test_decode_handles_null_control_and_invalid_ids(spark, model):
    word_id = model.encode(pa.array(["the"]))[0][0].as_py()
    invalid_byte_id = 3 + 0xFF
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -5, 10**6],
        [invalid_byte_id],
    ]
    encoded_df = make_df(
        spark, "piece_ids array<int>, text int", [(ids, 0) for ids in id_lists]
    )
    assert rows(pieces.decode(encoded_df, model)) == [
        (None,),
        ("",),
        ("the",),
        ("the" + " ⁇ " * 3,),
        ("�",),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert rows(pieces.decode(pieces.encode(documents(spark, []), model), model)) == []
