"""Byte-level BPE ids of a ``tokenizers`` file, and the bytes that each id stands for.

``tiktoken`` gives the same ids several times faster; the few texts that it refuses, such as a million spaces in a row, go through
``tokenizers``.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How the vocabulary splits texts into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Encodes texts whole, without adding tokens. Strings of special tokens in a text are plain text unless ``special`` is set."""

    def __init__(self, file: str):
        import tiktoken

        with open(file, encoding="utf-8") as f:
            parts = json.load(f)
        special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        # Files write a byte as its own character where that is visible, else as one from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
        self.file = file
        self.ids = {bytes(byte_of[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
        self.quick = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ids, special_tokens=special)

    def encode(self, text: str, special: bool = False) -> list[int]:
        try:
            return self.quick.encode(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            from tokenizers import Tokenizer

            whole = Tokenizer.from_file(self.file)
            whole.encode_special_tokens = not special
            return whole.encode(text, add_special_tokens=False).ids
