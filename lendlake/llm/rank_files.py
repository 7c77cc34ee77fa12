"""Byte-level BPE from a file of token ranks, kept once for each Python worker."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(path: str | None = None) -> tiktoken.Encoding:
    """The rank file at ``path``, by default RANK_FILE in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        pairs = (line.split() for line in file)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


LONG_RUN = 1 << 16
BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_BLANKS = re.compile(f"(?<!{BLANK}){BLANK}{{{LONG_RUN},}}")


def encode(text: str, path: str | None = None) -> list[int]:
    """Token ids of a whole text.

    The split pattern runs out of stack on about a million blanks in a row. Long runs of them are
    therefore found first and encoded on their own, which gives the ids that the pattern would give: a
    run is one piece, without its last blank if a word follows.
    """
    ranks = encoder(path)
    if len(text) <= LONG_RUN:
        return ranks.encode_ordinary(text)
    ids, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += ranks.encode_ordinary(text[at:run.start()])
        ids += ranks._encode_single_piece(text[run.start():end])
        at = end
    return ids + ranks.encode_ordinary(text[at:])
