"""A common interface for pretrained tokenizers, loaded inside a task from their file contents."""

import base64
import re
from collections.abc import Callable, Sequence
from functools import cache
from itertools import chain
from typing import NamedTuple

import tiktoken
from tokenizers import Tokenizer

RANKS_SUFFIX = ".tiktoken"
# The pre-tokenization pattern for byte-level BPE, which a ranks file does not include.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# WORD_PATTERN overflows the regex stack on very long whitespace runs, so the same match is extracted here instead:
# the whole run, minus its last character if other text follows. _SPACE matches Unicode whitespace.
_SPACE = r"[^\S\x1c-\x1f]"
LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_SPACE})({_SPACE}{{4096,}})(?={_SPACE}|\Z)"
)


class Vocabulary(NamedTuple):
    """An encoder from plain text to token ids, and the ids of markers (special tokens), which it never emits."""

    encode: Callable[[str], list[int]]
    marker_ids: list[int]


def load_vocabulary(
    file_name: str, definition: str, markers: Sequence[str]
) -> Vocabulary:
    """Parse `definition` as `tiktoken` ranks if `file_name` ends in ".tiktoken", otherwise as `tokenizers` JSON."""
    return (
        _load_tiktoken_vocabulary
        if file_name.endswith(RANKS_SUFFIX)
        else _load_json_vocabulary
    )(definition, markers)


def _load_tiktoken_vocabulary(definition: str, markers: Sequence[str]) -> Vocabulary:
    """Load BPE ranks. Marker ids follow the end-of-text id, which by convention is the first id after the ranks."""
    fields = definition.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    encoding = tiktoken.Encoding(
        "ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    @cache
    def get_whitespace_encoding() -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "one word", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def encode(text: str) -> list[int]:
        segments = enumerate(LONG_WHITESPACE_PATTERN.split(text))
        return list(
            chain(
                *(
                    (get_whitespace_encoding() if i % 2 else encoding).encode_ordinary(
                        segment
                    )
                    for i, segment in segments
                )
            )
        )

    return Vocabulary(
        encode, [encoding.n_vocab + 1 + offset for offset in range(len(markers))]
    )


def _load_json_vocabulary(definition: str, markers: Sequence[str]) -> Vocabulary:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens(list(markers))
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    marker_ids = [tokenizer.token_to_id(marker) for marker in markers]
    return Vocabulary(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids, marker_ids
    )
