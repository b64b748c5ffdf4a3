"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

from tidewire.llm.common import WordMemory

#: Unicode white space, as a character class.
_SPACE = "\t-\r \x85\xa0  -     　"
#: Marks that never belong to a word of letters before them.
_MARKS = ',.;:!?#*$%&|<>"()'
#: A word with the white space before it. A mark after a letter stands apart, and so does a line end before a word.
#: A byte-level tokenizer always starts a new piece at such places, so these can be encoded apart.
_CHUNK = re.compile(
    f"\n(?![{_SPACE}])|[{_SPACE}]*[^{_SPACE}{_MARKS}]*[A-Za-zÀ-ÖØ-öø-ÿ](?![^{_SPACE}{_MARKS}])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"
)
_INNER = re.compile(f"[{_SPACE}].*[^{_SPACE}]", re.DOTALL)
#: Remembered words of a Python worker.
CACHE_WORDS = 600_000
BYTES_PER_ID = 4


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts to ids with a byte-level BPE, and each distinct word once.

    Special-token strings in a text count as ordinary text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        #: Every character of a byte-level token stands for one byte.
        self._bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self._words = WordMemory(CACHE_WORDS, self._learn)

    @property
    def vocabulary_size(self) -> int:
        return len(self._bytes)

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Words that start with a space and don't end in one are encoded as one text and cut apart."""
        known: dict[str, bytes] = {}
        inner = [w for w in words if _INNER.fullmatch(w)]
        for i in range(0, len(inner), 10_000):
            part = inner[i : i + 10_000]
            ids = np.array(self._ids(["".join(part)])[0], dtype="<u4")
            at = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum([len(w.encode()) for w in part])) + 1
            data, cuts = ids.tobytes(), [0, *(at * BYTES_PER_ID).tolist()]
            known.update(zip(part, (data[a:b] for a, b in zip(cuts, cuts[1:]))))
        rest = [w for w in words if w not in known]
        known.update(zip(rest, (np.array(ids, dtype="<u4").tobytes() for ids in self._ids(rest))))
        return [known[w] for w in words]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [b"".join(ids) for ids in self._words([_CHUNK.findall(text) for text in texts])]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process, kept between tasks."""
    return TextEncoder(path)
