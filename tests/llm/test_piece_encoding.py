"""Sub-word pieces against the library that defines them."""

import random

import numpy as np
import pytest

from tidewire.llm.piece_encoding import PieceEncoder, decode_pieces, default_pieces, encode_pieces

#: Made-up texts: null, empty, runs of spaces, the space sign itself, control strings, other scripts, repeats.
TEXTS = [None, "", " ", "  a   b ", "▁▁ x▁y", "<s> </s> <0x41>", "thing,thing.\n\nThe\tend\x00", "漢字 かな 🙂é", "one", "one", "word " * 5000, "x" * 3000]


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(default_pieces())


def test_ids_equal_the_library_on_random_texts(encoder):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdehinst   ▁.,;\n'<>/0é漢🙂") for _ in range(rng.randint(0, 80))) for _ in range(5000)]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in encoder.encode(texts)] == encoder.library.encode(texts)


def test_spaces_of_any_length(encoder):
    texts = [" " * n + end for n in range(70) for end in ("", "a")]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in encoder.encode(texts)] == encoder.library.encode(texts)


def test_frame_round_trip(spark, encoder):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "one", 0), (8, "one", 0)], "doc_id long, text string, ids int")
    rows = decode_pieces(encode_pieces(docs, default_pieces()), default_pieces()).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "one" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.ids == encoder.library.encode(text) and row.text == encoder.library.decode(row.ids)
    assert encode_pieces(docs.where("false"), default_pieces()).count() == 0
