"""Public tokenizer files on executors, with the encodings of repeated words remembered.

A word here is a run without Unicode white space. White space is always a place
where the tokenizers used cut a text first, so a word is encoded alike wherever
it stands, and most words of a corpus come again and again.
"""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: The characters that `\s` stands for in tokenizer files (Unicode White_Space).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words that one Python worker remembers; others are encoded again each time.
REMEMBERED = 800_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file's path: in ``folder``, or else where ``TOKENIZER_DIR`` says."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file's text, read once by the driver, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@lru_cache(maxsize=2)
def tokenizer(text: str):
    """The tokenizer that a file's text describes; one per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(text)
    made.no_truncation()
    made.no_padding()
    return made


def special_strings(text: str) -> list[str]:
    """Texts that a tokenizer file takes as one token wherever they occur."""
    return [t.content for t in tokenizer(text).get_added_tokens_decoder().values()]


def word_encoder(text: str):
    """A function from a word to its ids.

    Words of ASCII letters alone are one unit to every tokenizer that cuts texts by
    character class, so these skip that step and go to its merge rules directly.
    """
    made = tokenizer(text)
    model, normal = made.model, made.normalizer

    def ids(word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            return [t.id for t in model.tokenize(normal.normalize_str(word) if normal else word)]
        return made.encode(word, add_special_tokens=False).ids

    return ids


class Remembered(dict):
    """Maps a piece of text to ``made(piece)``, remembering up to ``REMEMBERED`` answers."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, piece: str):
        made = self.make(piece)
        if len(self) < REMEMBERED:
            self[piece] = made
        return made
