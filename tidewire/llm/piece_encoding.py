"""Sub-word pieces of a BPE model of the ``sentencepiece`` library, to ids and back.

The pieces that a text is cut into are found without replaying its merges. A text's
start of any length has one encoding, so one last piece. An automaton lists the
pieces that end at a place. The last piece there is the one that may follow the
last piece of the text before it: merging the two pieces' characters must give
just these two pieces. Read backwards from the end, the stored last pieces are the
encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.common import WordMemory, map_arrow, read_table, row_slices, texts_of

#: How the library writes a space.
SPACE = "\u2581"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Remembered words, and remembered pairs of pieces, of a Python worker.
MEMORY_WORDS, MEMORY_PAIRS = 400_000, 1 << 18
#: Characters that are encoded or decoded at once; a longer text is taken alone.
SLICE_CHARS = 1 << 20
#: A character that no piece contains.
_UNKNOWN = -1


def default_pieces() -> str:
    """The BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def word_pattern(pieces: list[str]) -> re.Pattern:
    """Cuts a text where no piece can span the cut, so that its words can be encoded apart.

    Words start at spaces, unless the model has pieces with a space after another
    character. Line ends, and marks that follow a letter in no piece, stand apart.
    """
    follows = {(a, b) for piece in pieces for a, b in zip(piece, piece[1:])}
    if any(b == SPACE != a for a, b in follows):
        return re.compile(r"[\s\S]+")
    letter = re.compile(f"[{_LETTERS}]")
    marks = "".join(c for c in ".,;:!?" if not any(b == c and letter.match(a) for a, b in follows))
    line = "" if any("\n" in pair for pair in follows) else "\n"
    alone = f"{line}|" if line else ""
    return re.compile(f"{alone}{SPACE}*[{_LETTERS}]+(?![^{SPACE}{marks}{line}])|{SPACE}*[^{SPACE}{line}]+|{SPACE}+")


class PieceEncoder:
    """Encodes texts as the library's ``encode`` does, without begin and end ids."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = model = SentencePieceProcessor(model_file=path)
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        ids = [i for i in range(len(model)) if not any(test(i) for test in special)]
        self._piece = {i: model.id_to_piece(i) for i in ids}
        self._score = {piece: model.get_score(i) for i, piece in self._piece.items()}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._automaton = ahocorasick.Automaton()
        for i, piece in self._piece.items():
            if self._merged(piece) == [piece]:
                self._automaton.add_word(piece, (i, len(piece)))
        self._automaton.make_automaton()
        self._may_follow = lru_cache(MEMORY_PAIRS)(self._test_pair)
        self._cut = word_pattern(list(self._score)).findall
        self._words = WordMemory(MEMORY_WORDS, lambda words: [self._encode_word(word) for word in words])

    def _merged(self, text: str) -> list[str]:
        """Merge characters by the rule itself: the best piece first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self._score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _test_pair(self, first: int, second: int) -> bool:
        """Whether two pieces stay as they are when they stand next to each other."""
        a, b = self._piece[first], self._piece[second]
        return self._merged(a + b) == [a, b]

    def _encode_word(self, word: str) -> bytes:
        last, size = [_UNKNOWN] * (len(word) + 1), [1] * (len(word) + 1)
        may_follow = self._may_follow
        for end, (piece, length) in self._automaton.iter(word):
            end += 1
            if last[end] == _UNKNOWN:
                before = last[end - length]
                if before == _UNKNOWN or may_follow(before, piece):
                    last[end], size[end] = piece, length
        ids, at = array("i"), len(word)
        while at:
            if last[at] == _UNKNOWN:
                ids.extend(self._bytes[b] for b in reversed(word[at - 1].encode()))
            else:
                ids.append(last[at])
            at -= size[at]
        ids.reverse()
        return ids.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers."""
        words = [self._cut(self.library.normalize(text)) for text in texts]
        return [b"".join(ids) for ids in self._words(words)]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this process, kept between tasks."""
    return PieceEncoder(path)


def _encode(batches, model: str):
    encoder = piece_encoder(model)
    for batch in batches:
        texts = texts_of(batch["text"])
        for a, b in row_slices(np.array([len(t) for t in texts]), SLICE_CHARS):
            ids = encoder.encode(texts[a:b])
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
            found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), found], ["doc_id", "ids"])


def _decode(batches, model: str):
    decode = piece_encoder(model).library.decode
    for batch in batches:
        sizes = batch["ids"].value_lengths().fill_null(0).to_numpy()
        for a, b in row_slices(sizes, SLICE_CHARS):
            part = batch.slice(a, b - a)
            ids = np.split(part["ids"].flatten().to_numpy(), np.cumsum(sizes[a : b - 1]))
            texts = decode([x.tolist() for x in ids])
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Ids of every ``text``: columns ``doc_id`` (long) and ``ids``, an array of int.

    The ids are those of the library's ``encode`` for the model file ``model``, which
    must be a BPE model with byte pieces. Null and empty texts have no ids. Every
    row gives one row, also if its ``doc_id`` repeats or is null; other columns are
    left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return map_arrow(docs, partial(_encode, model=model), "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, decoded from ``ids`` by the library; null counts as no ids."""
    return map_arrow(encoded.select("doc_id", "ids"), partial(_decode, model=model), "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode them again and describe both results."""
    encoded = encode_pieces(read_table(spark, folder, "documents"), default_pieces())
    return decode_pieces(encoded, default_pieces()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
