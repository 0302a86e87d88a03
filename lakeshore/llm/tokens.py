"""Byte-level BPE encoder over a rank file in tiktoken's format."""

from __future__ import annotations

import base64
import os

#: The split pattern that belongs to the byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe(ranks_path: str):
    """An encoder; its ``encode_ordinary`` treats special-token strings as text."""
    import tiktoken

    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens={})
