"""Token ids and prefix counts against the public tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from civlink.llm import token_counts

PIECES = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "'s", "'re", "'", "ll", "é", "ß", "日本", "\x1c", "\x85", "\u3000", "1", "!", "##", "<|endoftext|>", "😀", "\x00"]


def _texts(n, longest):
    rng = random.Random(6)
    return ["".join(rng.choices(PIECES, k=rng.randrange(longest))) for _ in range(n)]


def test_counts_of_every_prefix():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counter = token_counts.counter(token_counts.read_tokenizer())
    for text in _texts(600, 14):
        steps = counter.steps(text)
        counts = {0: 0}
        for i in range(1, len(text) + 1):
            n_bytes = len(text[:i].encode())
            counts[n_bytes] = len(library.encode(text[:i], add_special_tokens=False).ids)
            assert token_counts.prefix_tokens(steps, n_bytes) == counts[n_bytes], text[:i]
        running = np.append(0, np.frombuffer(steps, np.int8).cumsum())
        assert token_counts.longest_prefix(steps, 3) == max(np.flatnonzero(running <= 3))


def test_counted_rows(spark):
    docs = spark.createDataFrame([(None, 7), ("", 8), ("The end.<|endoftext|>", 9)], "text string, n_tokens int")
    found = token_counts.count_prefixes(docs, token_counts.read_tokenizer()).collect()
    assert [r["n_tokens"] for r in found] == [0, 0, 4]


def test_known_words_are_not_counted_again(monkeypatch):
    counter = token_counts.PrefixCounter(token_counts.read_tokenizer())
    text = "the cat  saw\n\n the other cat, and the other cat saw it"
    first, asked = counter.steps(text), []
    monkeypatch.setattr(counter, "_steps", lambda word, count=counter._steps: asked.append(word) or count(word))
    assert counter.steps(text) == first
    # Only words that share white space with the next one are looked at again.
    assert all(word[0].isspace() for word in asked) and len(asked) < 4
