"""Token ids of many texts at once.

A tokenizer works word by word, and a corpus repeats its words, so each worker process encodes a
word once and assembles documents from the stored ids.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, pre_tokenizers

from tidelake.llm.words import Words

WORDS_KEPT = 1_000_000

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class WordTokenizer:
    """Token ids by a tokenizer that drops white space and never joins two words in one token.

    Words of letters below U+0250 skip the tokenizer's own text pipeline: their pieces go straight
    to its merge model. All other words take the whole pipeline. At most ``WORDS_KEPT`` words stay
    in memory; then the store starts anew.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[int, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {code: byte_level.pre_tokenize_str(chr(code))[0][0] for code in range(0x21, 0x250)}

    def _encode_piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            tokens = self.tokenizer.model.tokenize(piece.translate(self.byte_letters))
            ids = self.pieces[piece] = np.array([t.id for t in tokens], dtype="<u4").tobytes()
        return ids

    def encode_word(self, word: str) -> bytes:
        """Ids of one word, as little-endian unsigned 32-bit integers."""
        simple = max(word) < "ɐ" and min(word) > " " and not {"<", "İ", "\x7f"} & set(word) \
            and not any("\x80" <= c <= "\xa0" for c in word) and unicodedata.is_normalized("NFC", word)
        if simple:
            return b"".join(map(self._encode_piece, PIECES.findall(word.lower())))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text in it."""
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
            self.pieces.clear()
        words = Words(texts, positions=True)
        kinds, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        encoded = []
        for key, at in zip(kinds.tolist(), first.tolist()):
            ids = self.words.get(key)
            if ids is None:
                ids = self.words[key] = self.encode_word(words.text_of(at))
            encoded.append(ids)
        table = np.frombuffer(b"".join(encoded), dtype="<u4")
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = table[np.repeat(starts[which] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[words.bounds]


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once per worker process."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
