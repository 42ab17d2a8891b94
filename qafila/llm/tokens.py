"""Token counts with a whole-token shortcut.

Most words of a text are single entries of the tokenizer's vocabulary. Which
strings encode to exactly one token is established once, with the tokenizer
itself; while counting, those pre-tokens count as one without any merging, and
only the remaining ones are merged, each distinct string once per worker.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qafila.llm.shared import short_batches

#: Remembered merge results per worker; the memory is emptied when it is full.
REMEMBERED = 600_000
#: Characters whose case folding, normal form and class do not depend on the
#: Unicode version: Latin to Cyrillic and common punctuation and currency signs.
#: Texts with any other character are encoded by the tokenizer as a whole.
SETTLED = regex.compile(r"[\x00-ԯḀ-ỿ‐-‧‰-⁞₠-₿]*+")


def read_tokenizer(path: str) -> str:
    """The tokenizer definition as text, so that tasks need no file of their own."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def split_pattern(definition: dict) -> str:
    """The pre-token pattern of a lower-casing word tokenizer; other kinds are refused."""
    normalizers = [n["type"] for n in (definition.get("normalizer") or {}).get("normalizers", [])]
    steps = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    if normalizers != ["NFC", "Replace", "Lowercase"] or steps[0].get("type") != "Split" or not steps[0].get("invert"):
        raise ValueError("token counts need a tokenizer that lower-cases and keeps the matches of one split pattern")
    return steps[0]["pattern"]["Regex"]


def whole_tokens(text: str) -> list[str]:
    """The strings that the tokenizer encodes, on their own, to exactly one token."""
    tokenizer, find = Tokenizer.from_str(text), regex.compile(split_pattern(json.loads(text)))
    strings = [s for i in range(tokenizer.get_vocab_size(with_added_tokens=False))
               if (s := tokenizer.id_to_token(i)) and s.endswith("</w>")]
    strings = [s.removesuffix("</w>") for s in strings]
    strings = [s for s in strings if s.isascii() and find.fullmatch(s)]
    return [s for s, e in zip(strings, tokenizer.encode_batch(strings, add_special_tokens=False)) if len(e) == 1]


class _Known(dict):
    """Token count by pre-token; unknown ones are noted and count zero for now."""

    def __init__(self, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole, self.noted = whole, []

    def __missing__(self, word: str) -> int:
        self.noted.append(word)
        return 0


class Counter:
    """Counts tokens of texts exactly as the tokenizer does, special strings included."""

    def __init__(self, text: str, whole: tuple[str, ...]):
        self.tokenizer = Tokenizer.from_str(text)
        definition = json.loads(text)
        self.find = regex.compile(split_pattern(definition)).findall
        special = [t["content"] for t in definition["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known = _Known(list(whole))

    def count(self, text: str) -> int:
        if not SETTLED.fullmatch(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        if self.special and (found := len(self.special.findall(text))):
            return found + sum(map(self._plain, self.special.split(text)))
        return self._plain(text)

    def _plain(self, text: str) -> int:
        # a final capital sigma is lower-cased like any other, unlike in str.lower
        words = self.find(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        known = self.known
        total = sum(map(known.__getitem__, words))
        if known.noted:
            noted, known.noted = known.noted, []
            if len(known) > REMEMBERED:
                known.clear()
                known.update(dict.fromkeys(known.whole, 1))
            self._merge(list(dict.fromkeys(noted)))
            total += sum(map(known.__getitem__, noted))
        return total

    def _merge(self, words: list[str]) -> None:
        """Count each word by merging; blanks keep the words apart."""
        merged = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        counts = np.bincount(np.array(merged.word_ids, dtype=np.int64), minlength=len(words)).tolist()
        if len(counts) != len(words):  # a word that the tokenizer splits further when it stands alone
            counts = [len(self.tokenizer.encode(w, add_special_tokens=False)) for w in words]
        self.known.update(zip(words, counts))


@functools.lru_cache(maxsize=1)
def _counter(text: str, whole: tuple[str, ...]) -> Counter:
    return Counter(text, whole)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Every whole text is counted as the tokenizer library counts it, without
    added begin or end tokens. A null text counts as an empty one (0 bytes, 0
    tokens). Repeated rows are counted each; an empty table stays empty; input
    columns with the names of the added ones are replaced.
    """
    short_batches(docs.sparkSession)
    definition = read_tokenizer(tokenizer_path)
    whole = tuple(whole_tokens(definition))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(definition, whole)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    content = F.coalesce(F.col(text), F.lit(""))
    return (docs.withColumns({"n_bytes": F.octet_length(content).cast("long"), "n_tokens": tokens(content)})
            .withColumn("over_limit", F.col("n_tokens") > limit))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
