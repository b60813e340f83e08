"""Token ids of whole texts under a byte-level BPE tokenizer file.

The vocabulary comes from a ``tokenizers`` JSON file; its merges stand in the
order of their ids, so the same ids come from ``tiktoken``, which encodes
running text several times faster. A special token's text counts as that
token, as it does with the file's own library.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: The split pattern of byte-level BPE with a ByteLevel pre-tokenizer.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space from this length on is encoded apart.
LONG_SPACE = 100_000
_LONG_SPACE = regex.compile(r"\p{White_Space}{%d,}" % LONG_SPACE)


def _byte_of_character() -> dict[str, int]:
    """Printable Latin-1 characters stand for themselves, other bytes for 256 and up."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_bpe(path: str | None = None) -> tiktoken.Encoding:
    """The encoding in the JSON file at ``path``.

    Without a path, it is the 50k file in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    byte = _byte_of_character()
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Unsigned 32-bit ids of a text; none for a null or empty text."""
    if not text:
        return np.zeros(0, np.uint32)
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) > LONG_SPACE else ():
        # The splitter would give up here. It takes white space as one word, but for a last character before text.
        end = run.end()
        if end < len(text) and not text.startswith(tuple(encoding.special_tokens_set), end):
            end -= 1
        parts.append(encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"))
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        at = end
    rest = encoding.encode_to_numpy(text[at:], allowed_special="all")
    return np.concatenate([*parts, rest]) if parts else rest


@lru_cache(maxsize=2)
def sentence_ends(path: str | None = None) -> np.ndarray:
    """Per token id, whether its text closes a sentence or a line."""
    encoding = byte_bpe(path)
    closing = np.zeros(encoding.n_vocab, bool)
    for i in range(encoding.n_vocab):
        text = encoding.decode_single_token_bytes(i).decode("utf-8", "replace")
        closing[i] = text.rstrip(" \"')]").endswith((".", "!", "?", "\n", "。", "？", "！"))
    return closing
