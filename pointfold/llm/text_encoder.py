"""Turning batches of texts into the ids of a `tokenizers` file, without encoding the same words again and again."""

import json
import re
import string
import zlib
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pointfold.llm.batches import split_words

# Each cached word takes about 40 bytes. Above this size the cache is cleared and refilled on demand.
MAX_REMEMBERED_BYTES = 96 << 20
WORD_SLOTS = 1 << 23

# Normalizers that process runs of letters one character at a time and use no context across whitespace.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# A byte-level pre-tokenizer that drops whitespace and splits text into letter runs, digits and punctuation runs.
_WORD_SPLITTER = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Greek and Cyrillic letters, and ASCII punctuation that cannot start a contraction or an added token.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_SIGNS = re.sub(r"['<\[]", "", string.punctuation)
_IDS = pa.list_(pa.int32())


class TextEncoder:
    """Encodes texts to the same ids as the tokenizer, without truncation, padding or added special tokens.

    If the definition guarantees that words are encoded independently of their context, only uncached
    words are passed to the tokenizer. Otherwise every text is tokenized in full.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self.by_word = _encodes_words_independently(json.loads(definition))

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return a flat array of token ids and the end offset of each text."""
        if not self.by_word:
            ids = pa.array(
                (_encode_full_text(self._tokenizer, text.as_py()) for text in texts),
                _IDS,
                size=len(texts),
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
        if self._memory.nbytes > MAX_REMEMBERED_BYTES:
            del self._memory
        words, text_offsets = split_words(texts)
        ids = self._memory.ids_of(words.view(pa.binary()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets[1:]]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> "_WordMemory":
        return _WordMemory(self._tokenizer)


class _WordMemory:
    """A direct-mapped cache from words to token ids.

    Each hash slot points to the last word stored in it, and lookups compare words to detect collisions.
    An uncached word of plain characters is split here the same way as in the pre-tokenizer. Its pieces
    are cached like words, and uncached pieces are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._rows = np.zeros(WORD_SLOTS, dtype=np.int32)
        self._words = pa.array([b""])
        self._ids = pa.array([[]], _IDS)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        letters = "".join(letter for letter in _LETTERS if normalize(letter).isalpha())
        plain_chars = letters + string.digits + _SIGNS
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._is_plain = re.compile(f"[{re.escape(plain_chars)}]+").fullmatch
        self._pieces = re.compile(f"[{letters}]+|[0-9]|[{re.escape(_SIGNS)}]+").findall
        self._fold = bytes.lower if normalize("A") == "a" else bytes
        self._spelling = {
            ord(char): pre_tokenize(normalize(char))[0][0] for char in plain_chars
        }

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._ids.nbytes

    def ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        return self._look_up(words, self._encode_words)

    def _look_up(
        self, words: pa.BinaryArray, encode: Callable[[np.ndarray], pa.ListArray]
    ) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary
        word_bytes = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        slots = (
            np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(distinct))
            & WORD_SLOTS - 1
        )
        rows = self._rows[slots]
        if len(
            misses := np.flatnonzero(pc.not_equal(self._words.take(rows), distinct))
        ):
            ids, rows[misses] = encode(word_bytes[misses]), self._rows[slots[misses]]
            # Check again: encoding a single-piece word has already cached it as a piece.
            is_missing = pc.not_equal(
                self._words.take(rows[misses]), distinct.take(misses)
            )
            ids = ids.filter(is_missing)
            misses = misses[np.flatnonzero(is_missing)]
            self._rows[slots[misses]] = rows[misses] = len(self._words) + np.arange(
                len(misses)
            )
            self._words = pa.concat_arrays([self._words, distinct.take(misses)])
            self._ids = pa.concat_arrays([self._ids, ids])
        return self._ids.take(rows).take(dict_encoded.indices)

    def _encode_words(self, words: np.ndarray) -> pa.ListArray:
        normalized = self._fold(b" ".join(words)).decode(errors="replace").split(" ")
        splits = (
            self._pieces(text) if self._is_plain(text) else [word]
            for word, text in zip(words, normalized)
        )
        pieces = pa.array(splits, pa.list_(pa.binary()), size=len(words))
        ids = self._look_up(pieces.values, self._encode_pieces)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def _encode_pieces(self, pieces: np.ndarray) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize

        def encode_piece(piece: bytes) -> list[int]:
            if self._is_plain(text := piece.decode(errors="replace")):
                return [
                    token.id
                    for token in tokenize(
                        text if text.isascii() else text.translate(self._spelling)
                    )
                ]
            return _encode_full_text(self._tokenizer, piece)

        return pa.array(map(encode_piece, pieces), _IDS, size=len(pieces))


def _encode_full_text(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids


def _encodes_words_independently(definition: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            definition[stage].get(sequence_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") == _WORD_SPLITTER
        and all(
            re.fullmatch(r"[<\[]\S+", token["content"])
            for token in definition.get("added_tokens", [])
        )
        and not definition["model"].get("dropout")
    )
