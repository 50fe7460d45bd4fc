"""Token ids by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import tiktoken

#: How the vocabulary splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

#: White space that the splitter's stack may not hold, looked for only where it starts.
LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}+")


def text_encoder(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids; signs of special tokens count as plain text."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    # tiktoken looks for special tokens at every character if there is none
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                                 special_tokens={"<|end|>": len(ranks)})

    def ids(text: str) -> np.ndarray:
        return encoding.encode_to_numpy(text, disallowed_special=())

    def encode(text: str) -> np.ndarray:
        parts, start = [], 0
        # the last white space belongs to what follows it, so a text can be cut there
        for space in LONG_SPACE.finditer(text) if len(text) > 100_000 else ():
            if space.end() < len(text):
                parts.append(ids(text[start:space.end() - 1]))
                start = space.end() - 1
        return np.concatenate([*parts, ids(text[start:])]) if parts else ids(text)

    return encode


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the 50k byte-level vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()
