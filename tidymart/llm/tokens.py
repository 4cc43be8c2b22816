"""Token ids of whole texts from a byte-level BPE tokenizer file.

The vocabulary is read from a ``tokenizers`` JSON file and run by tiktoken, which gives the same
ids several times faster. A string that spells one of the file's added tokens is that token, or ordinary
text if the caller says so.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken

END_ID = 0  # follows every document

# How byte-level BPE splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def load_tokenizer(content: str) -> tiktoken.Encoding:
    """The encoder for the content of a ``tokenizers`` JSON file with a byte-level BPE model."""
    spec, byte_of = json.loads(content), byte_characters()
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoder: tiktoken.Encoding, text: bytes | None, *, added_tokens: bool = False) -> np.ndarray:
    """The ids of one document, its end id included; a missing text is an empty one.

    With ``added_tokens``, strings that spell them get their ids, as ``tokenizers`` does by default.
    """
    ids = encoder.encode_to_numpy(text.decode(), allowed_special="all" if added_tokens else set(), disallowed_special=()) if text else np.empty(0, np.uint32)
    return np.append(ids, np.uint32(END_ID))
