"""Encode texts with tokenizer files, remembering the units that texts consist of.

A unit is a word with the space before it. A text is cut before a space only where
that never changes its tokens: the space is a single one between two visible
characters. No token of the supported tokenizers goes on from a visible character
into a space, so the tokens of a text are those of its units in a row. Texts without
such places, as in languages without spaces, are units as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from odflow.llm.words import hash_spans

SLOTS = 1 << 20

# What may stand around the space of a cut. After it, no white space: the listed
# bytes begin all white-space characters outside ASCII, and the space mark U+2581.
# Before it, no white space and no byte that ends a space mark.
_AFTER = np.arange(256) > 32
_AFTER[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_BEFORE = np.arange(256) > 32
_BEFORE[0x81] = False


def cut_units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and count per row of the units of a block of texts; they leave no byte out."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds) - 1, np.int64)
    cuts = np.zeros(len(data), bool)
    cuts[1:-1] = (data[1:-1] == 32) & _BEFORE[data[:-2]] & _AFTER[data[2:]]
    cuts[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(cuts)
    return starts, np.append(starts[1:], len(data)), np.diff(np.searchsorted(starts, bounds))


def led_by_space(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block with a space in front of every text that isn't empty."""
    full = np.diff(bounds) > 0
    return np.insert(data, bounds[:-1][full], 32), bounds + np.append(0, np.cumsum(full))


def unit_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    raw = data.tobytes()
    return [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]


class Remembered:
    """Numbers known about units, by the hash of the unit.

    The table has a fixed size: a new unit replaces the one in its slot, which is
    then worked out again when it returns.
    """

    def __init__(self, width: int, slots: int = SLOTS):
        self.keys, self.values = np.zeros(slots, np.uint64), np.zeros((slots, width), np.int64)

    def get(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, work_out: Callable[[list[str]], np.ndarray]) -> np.ndarray:
        """One row of numbers per unit; work_out gives those of new units, each asked for once."""
        keys = hash_spans(data, starts, ends)
        slots = (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        values = self.values[slots]
        missing = np.flatnonzero(self.keys[slots] != keys)
        if len(missing):
            new, first, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            found = work_out(unit_texts(data, starts[missing[first]], ends[missing[first]]))
            values[missing] = found[inverse]
            slots = slots[missing[first]]
            self.keys[slots], self.values[slots] = new, found
        return values


def load_tokenizer(model: bytes):
    """A ``tokenizers`` JSON file without truncation or padding, for use in a task.

    One that lets tokens go on from a word into the space after it is refused.
    """
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    splitter = tokenizer.pre_tokenizer
    if splitter is None or all(end != 2 for _, (_, end) in splitter.pre_tokenize_str("ab cd")) or any(" " in t.content for t in tokenizer.get_added_tokens_decoder().values()):
        raise ValueError("the tokenizer must keep words apart")
    return tokenizer


def load_pieces(model: bytes):
    """A SentencePiece model; one that lets pieces go on over a space, or puts none in front of texts, is refused."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    if any("▁" in pieces.id_to_piece(i).lstrip("▁") for i in range(pieces.get_piece_size())) or not pieces.encode("a", out_type=str)[0].startswith("▁"):
        raise ValueError("the SentencePiece model must keep words apart and put a space in front of texts")
    return pieces
