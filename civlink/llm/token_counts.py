"""Exact token counts of every prefix of a text, by dynamic programming.

The encoding of a prefix ends in exactly one token, and what comes before that token is
the encoding of a shorter prefix. So the count of a prefix is one more than that of the
shorter one, and the right last token is the longest that stays apart from its
predecessor when both are encoded together.

A text's counts are kept as steps: one signed byte per byte of the text, the change of the
count when the prefix grows by it. Their sum is the number of tokens, and running sums tell
where to cut a text for a budget without encoding anything again.

Counts follow the `tokenizers` library for a byte-level BPE file: no tokens are added at
the ends, and special tokens within a text count as one. Defined results: NULL counts as
the empty text, with no tokens. Inside a character of several bytes, the count is that of
the bytes so far.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civlink.llm.byte_bpe import SPLIT_PATTERN

MOST_REMEMBERED = 800_000
# Only where white space has several signs can one word end and the next begin with it.
_GAP = regex.compile(r"\s\s")
_CONTRACTION = regex.compile(r"'(?:s|t|re|ve|m|ll|d)")


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Printable Latin-1 signs stand for themselves, the other bytes for the letters from
    code point 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [code for code in range(256) if code not in plain]
    return {chr(code): code for code in plain} | {chr(256 + i): code for i, code in enumerate(others)}


class PrefixCounter:
    def __init__(self, tokenizer: str) -> None:
        described = json.loads(tokenizer)
        letters = _byte_letters()
        spell = {token: bytes(map(letters.__getitem__, token)) for token in described["model"]["vocab"] if set(token) <= letters.keys()}
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in described["model"]["merges"])
        self.order = {(spell[a], spell[b]): i for i, (a, b) in enumerate(pairs)}
        self.tokens = {bytes([code]) for code in range(256)} | {a + b for a, b in self.order}
        self.longest = max(map(len, self.tokens))
        special = [token["content"] for token in described.get("added_tokens", ())]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.split = regex.compile(SPLIT_PATTERN)
        self.spaces = set(regex.findall(r"\s", "".join(map(chr, range(0x3001)))))
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.known: dict[str, bytes] = {}

    def _merge(self, text: bytes) -> list[bytes]:
        """The tokens of a short text, joined pair by pair."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranks = [self.order.get(pair, len(self.order)) for pair in zip(parts, parts[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] == len(self.order):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether two tokens stay what they are when encoded together; a is empty at the start."""
        found = self.apart.get((a, b))
        if found is None:
            if len(self.apart) > MOST_REMEMBERED:
                self.apart.clear()
            found = self.apart[a, b] = self._merge(a + b) == ([a, b] if a else [b])
        return found

    def _word_counts(self, word: bytes) -> list[int]:
        """The count of each prefix of one word, the empty one first."""
        counts, last, tokens, apart = [0], [b""], self.tokens, self.apart
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = word[start:end]
                if token in tokens and (apart.get((last[start], token)) or self._stay_apart(last[start], token)):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def _steps(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > MOST_REMEMBERED:
                self.known.clear()
            counts = self._word_counts(word.encode())
            if _CONTRACTION.fullmatch(word):
                # Until it is complete, the apostrophe is a word of its own.
                counts[2:-1] = [1 + n for n in self._word_counts(word[1:-1].encode())[1:]]
            found = self.known[word] = bytes([after - before & 255 for before, after in zip(counts, counts[1:])])
        return found

    def _ordinary(self, text: str) -> bytes:
        """The steps of a text without special tokens."""
        words = self.split.findall(text)
        found = list(map(self.known.get, words))
        if None in found:
            found = [self._steps(word) if known is None else known for word, known in zip(words, found)]
        steps = np.frombuffer(b"".join(found), np.int8)
        spaces, shared = self.spaces, []
        if _GAP.search(text):
            shared = [i for i, word in enumerate(words[:-1]) if word[-1] in spaces and words[i + 1][0] in spaces]
        if shared:
            # White space gives its last sign to the next word, but counts as a whole while a prefix ends there.
            steps, starts = steps.copy(), np.cumsum(list(map(len, found)))
            for i in shared:
                start, size = starts[i], len(words[i + 1][0].encode())
                whole = np.frombuffer(self._steps(words[i] + words[i + 1][0]), np.int8)[-size:]
                steps[start + size] += steps[start : start + size].sum() - whole.sum()
                steps[start : start + size] = whole
        return steps.tobytes()

    def steps(self, text: str) -> bytes:
        """The change of the token count at each byte of the text."""
        found = self.special.finditer(text) if self.special and self.special.search(text) else ()
        out, at = [], 0
        for match in found:
            before = self._ordinary(text[at : match.start()])
            total = _total(before)
            # Until it is complete, a special token is ordinary text that may join what precedes it.
            begun = self._ordinary(text[at : match.end() - 1])[len(before) :]
            out += [before, begun, np.int8(1 - _total(begun)).tobytes()]
            at = match.end()
        out.append(self._ordinary(text[at:]))
        return b"".join(out)


def _total(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


@lru_cache(maxsize=2)
def counter(tokenizer: str) -> PrefixCounter:
    """The counter of a tokenizer file's content. One per process."""
    return PrefixCounter(tokenizer)


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A file of the tokenizer folder, which defaults to TOKENIZER_DIR, read by the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def count_prefixes(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add n_tokens and token_steps, from which prefix_tokens and longest_prefix read."""

    @F.pandas_udf("n_tokens long, token_steps binary")
    def count(texts: pd.Series) -> pd.DataFrame:
        steps = [counter(tokenizer).steps(t or "") for t in texts]
        return pd.DataFrame({"n_tokens": list(map(_total, steps)), "token_steps": steps})

    kept = [name for name in docs.columns if name not in ("n_tokens", "token_steps")]
    return docs.select(*kept, count(text).alias("_found")).select(*kept, "_found.*")


def prefix_tokens(steps: bytes, n_bytes: int) -> int:
    """How many tokens the first n_bytes bytes of a text have."""
    return _total(steps[:n_bytes])


def longest_prefix(steps: bytes, budget: int) -> int:
    """The bytes of the longest prefix that has at most `budget` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0
