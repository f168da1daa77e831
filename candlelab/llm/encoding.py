"""Encoding whole texts with public tokenizer files, with the results of their own libraries at higher speed.

Encoders are kept for the life of a Python worker, so later tasks start with the words earlier ones met.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable

import numpy as np

_REMEMBERED_WORDS = 400_000
# ASCII separators that Python's split() takes as white space and Unicode's property does not.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
_BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> bytes:
    """A tokenizer file's content, to be shipped with tasks; these files hold a few megabytes."""
    with open(path, "rb") as f:
        return f.read()


class Remembered(dict):
    """A function's results by argument, for the latest arguments only, so that memory stays bounded."""

    def __init__(self, function: Callable, size: int = _REMEMBERED_WORDS):
        super().__init__()
        self.function, self.size = function, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        self[key] = value = self.function(key)
        return value


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def token_counter(content: bytes) -> Callable[[str], int]:
    """How many tokens the ``tokenizers`` library gives a whole text, without added tokens.

    A vocabulary with word ends encodes every word by itself, in lower case, so a word's count is computed once
    and remembered. Texts with strings of special tokens, and all texts under other vocabularies, are encoded
    whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    spec = json.loads(content)
    if spec["model"].get("end_of_word_suffix") != "</w>":
        return whole
    parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
    written = byte_characters()
    part_tokens = Remembered(lambda p: len(tokenizer.model.tokenize("".join(map(written.__getitem__, p.encode())))))

    def of_word(word: str) -> int:
        if max(word) > "\u024f":  # beyond Latin, libraries may know different versions of Unicode
            return whole(word)
        return sum(map(part_tokens.__getitem__, parts.findall(unicodedata.normalize("NFC", word).lower())))

    word_tokens = Remembered(of_word)

    def count(text: str) -> int:
        if special.search(text) or _SEPARATORS.search(text):
            return whole(text)
        return sum(map(word_tokens.__getitem__, text.split()))

    return count


@functools.lru_cache(maxsize=2)
def byte_level_encoding(content: bytes):
    """A byte-level vocabulary file as a ``tiktoken`` encoding, which gives the ids of ``tokenizers`` several times faster."""
    import tiktoken

    spec = json.loads(content)
    written = {c: b for b, c in byte_characters().items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(written[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("file", pat_str=_BYTE_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def byte_level_encoder(content: bytes) -> Callable[[str], np.ndarray]:
    """Token ids of a whole text under a byte-level vocabulary file, as unsigned 32-bit numbers.

    Special tokens' strings in a text become their ids, as is the default of ``tokenizers``.
    """
    encoding = byte_level_encoding(content)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


@functools.lru_cache(maxsize=2)
def piece_encoder(content: bytes) -> tuple[Callable[[bytes], bytes], np.ndarray]:
    """A function from one UTF-8 word to its piece ids (as packed 16-bit numbers), and which ids are byte fallbacks.

    ``content`` is a ``sentencepiece`` model of at most 65,536 pieces.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    if model.vocab_size() > 1 << 16:
        raise ValueError("vocabularies beyond 65,536 pieces are not supported")
    is_byte = np.array([model.is_byte(i) for i in range(model.vocab_size())])
    words = Remembered(lambda w: np.array(model.encode(w.decode("utf-8", "replace")), "<u2").tobytes())
    return words.__getitem__, is_byte
