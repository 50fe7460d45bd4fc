"""Encode and decode text with the pieces of a SentencePiece model.

An Aho-Corasick automaton of all pieces reads a word once. At each position it
gives every piece that ends there, longest first and then along its output links;
each relaxes the best score of that position, so one pass finds the best-scored
segmentation. Characters that no piece covers become byte pieces. Pieces never
reach over the end of a word, so texts are cut there, and each task keeps the pieces
of words it has met. A very long text takes little more memory than its longest word,
at some 16 bytes a character.

Decoding returns the same text; a sign in it that the model uses as space mark is
written as bytes. A null text counts as empty and has no pieces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"

#: Stands for a space mark that is part of the text itself; no text holds it.
OWN_MARK = "\ud800"

#: A space and the word after it, led by any further spaces.
WORD = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")

#: Cost of a character written as bytes, above that of any text in pieces.
BYTES_COST = 1e12
NEVER = float("-inf")


class PieceCodec(dict):
    """Packed piece ids by word; holds at most ``limit`` words."""

    def __init__(self, model: bytes, limit: int = 500_000):
        super().__init__()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.limit, self.automaton = limit, ahocorasick.Automaton()
        self.octets, self.texts, self.lengths = {}, [], []
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            self.lengths.append(len(piece))
            if pieces.is_byte(i):
                self.octets[int(piece[1:-1], 16)] = i
                self.texts.append(bytes([int(piece[1:-1], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i):
                self.texts.append(b"")
            else:
                self.automaton.add_word(piece, (len(piece), i, pieces.get_score(i)))
                self.texts.append(piece.replace(SPACE, " ").encode())
        self.automaton.make_automaton()

    def best(self, text: str) -> bytes:
        """Ids of the best-scored segmentation."""
        score, back = array("d", [0.0]) + array("d", [NEVER]) * len(text), array("i", [-1]) * (len(text) + 1)
        for last, (length, piece, value) in self.automaton.iter(text):
            total = score[last + 1 - length] + value
            if total > score[last + 1]:
                score[last + 1], back[last + 1] = total, piece
        if score[-1] == NEVER:
            back = self.with_bytes(text)
        ids, at = array("i"), len(text)
        while at:
            piece = back[at]
            if piece >= 0:
                ids.append(piece)
                at -= self.lengths[piece]
            else:
                at -= 1
                ids.extend(self.octets_of(text[at]))
        ids.reverse()
        return ids.tobytes()

    def with_bytes(self, text: str) -> array:
        """For each place the piece that ends there, -1 for a character in bytes, where some have to be."""
        score, back = array("d", [0.0]), array("i", [-1])
        for last, (length, piece, value) in chain(self.automaton.iter(text), [(len(text) - 1, (0, -1, NEVER))]):
            for at in range(len(score), last + 2):
                score.append(score[at - 1] - BYTES_COST)
                back.append(-1)
            total = score[last + 1 - length] + value
            if total > score[last + 1]:
                score[last + 1], back[last + 1] = total, piece
        return back

    def octets_of(self, character: str) -> list[int]:
        """Byte pieces of a character, last byte first."""
        return [self.octets[b] for b in reversed({SPACE: " ", OWN_MARK: SPACE}.get(character, character).encode())]

    def __missing__(self, word: str) -> bytes:
        packed = self.best(SPACE + word)
        if len(self) < self.limit and len(word) < 64:
            self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        if not text:
            packed = b""
        elif "  " in text or text[0] == " " or SPACE in text:
            marked = SPACE + text.replace(SPACE, OWN_MARK).replace(" ", SPACE)
            packed = b"".join(self[word[1]] for word in WORD.finditer(marked))
        else:
            packed = b"".join(map(self.__getitem__, text.split(" ")))
        return np.frombuffer(packed, dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode()


def encode_text(text: Column, model: bytes) -> Column:
    """Piece ids of each text."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(model)
        for texts in batches:
            yield texts.map(codec.encode)

    return encode(F.coalesce(text, F.lit("")))


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text of each list of piece ids; null for null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(model)
        for lists in batches:
            yield lists.map(codec.decode, na_action="ignore")

    return decode(ids)


def encode_checked(text: Column, model: bytes) -> Column:
    """A struct of the text's ``ids`` and ``restored``, whether they decode to the text again."""

    @F.pandas_udf("ids array<int>, restored boolean")
    def check(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(model)
        for texts in batches:
            ids = [codec.encode(text) for text in texts]
            yield pd.DataFrame({"ids": ids, "restored": [codec.decode(i) == t for i, t in zip(ids, texts)]})

    return check(F.coalesce(text, F.lit("")))
