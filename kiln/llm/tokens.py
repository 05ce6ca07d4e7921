"""Encoding texts with a tokenizer file of the ``tokenizers`` library.

Files that hold a plain byte-level BPE are encoded by ``tiktoken`` from the same
vocabulary, which gives the same ids several times faster; all others by
``tokenizers`` itself.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from pyspark import SparkFiles
from tokenizers import Tokenizer

# How byte-level BPE splits text before merging.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Merging takes time with the square of a run's length in tiktoken, so texts with a longer run go to tokenizers.
LONGEST_RUN = re.compile(rb"[^ \n]{5000}")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, and
    the others, in order, as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted({*range(256)} - {*printable})
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _fast_encoding(config: dict) -> tiktoken.Encoding | None:
    """The same tokenizer for tiktoken, or None if the file asks for more than
    byte-level BPE with merges in the order of ids."""
    model, split = config["model"], config.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not config.get("normalizer")
             and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
             and not any(t.get(k) for t in config["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")))
    if not plain:
        return None
    special = {t["content"]: t["id"] for t in config["added_tokens"]}
    vocabulary, merges = model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [vocabulary["".join(pair)] for pair in merges]
    if ids != sorted(ids):
        return None
    byte = _byte_of_character()
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Ids of whole texts: no begin or end tokens, no truncation or padding;
    special strings inside a text become their special ids, the library's default."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            self.fast = _fast_encoding(json.load(file))

    def encode(self, text: bytes) -> np.ndarray:
        string = text.decode("utf-8", "replace")
        if self.fast is not None and not LONGEST_RUN.search(text):
            return self.fast.encode_to_numpy(string, allowed_special="all")
        return np.array(self.library.encode(string, add_special_tokens=False).ids, np.uint32)


@functools.lru_cache(maxsize=2)
def shared_encoder(name: str) -> TextEncoder:
    """The encoder of a tokenizer file that was shared with the tasks; a Python
    worker loads it once."""
    return TextEncoder(SparkFiles.get(name))
