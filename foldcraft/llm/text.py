"""Words and character classes of many texts at once, for use inside tasks."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from foldcraft.llm.batches import lengths_to_offsets

OTHER, LETTER, NUMBER, SPACE = range(4)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space. Gives the distinct words, each word's index among them, and the texts' offsets."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[filled],
        lengths_to_offsets(filled)[lists.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word that is the same in every process."""
    return pd.util.hash_array(
        words.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def character_classes() -> np.ndarray:
    """The class of every code point.

    The classes come from the pattern engine of the ``tokenizers`` library, so that they follow the Unicode version by
    which its vocabulary files are read and not Python's.
    """
    points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for chunk in np.array_split(points, 32):
        characters = chunk.tobytes().decode("utf-32-le")
        for kind, outside in (
            (LETTER, r"\P{L}+"),
            (NUMBER, r"\P{N}+"),
            (SPACE, r"\S+"),
        ):
            members = normalizers.Replace(Regex(outside), "").normalize_str(characters)
            classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = kind
    return classes


def byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """For each byte of valid UTF-8, the class of the character that it is part of."""
    found = classes.take(data)
    wide = np.flatnonzero(data >= 0x80)
    leads = wide[data[wide] >= 0xC0]
    first = data[leads].astype(np.int64)
    lengths = 2 + (first >= 0xE0) + (first >= 0xF0)
    points = first & (0x7F >> lengths)
    for step in (1, 2, 3):
        longer = lengths > step
        points[longer] = (points[longer] << 6) | (data[leads[longer] + step] & 0x3F)
    found[wide] = np.repeat(classes[points], lengths)
    return found
