"""Token ids of whole texts, as a byte-level BPE tokenizer of the ``tokenizers`` library gives them."""

import functools
import json
import re

import numpy as np
import tiktoken

from statloom.llm.token_counts import load_tokenizer

#: How byte-level BPE cuts a text before it merges bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster encoder gives up on much longer runs of white space.
LONG_GAP = re.compile(r"\s{20000}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 characters for
    themselves, and the other bytes, in order, as the characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def merge_ranks(definition: str) -> dict[bytes, int] | None:
    """Each token's bytes and id, if the ids alone say which bytes merge first; else None."""
    whole = json.loads(definition)
    model, cut = whole["model"], whole["pre_tokenizer"] or {}
    merges = [m if isinstance(m, str) else "".join(m) for m in model.get("merges", [])]
    ordered = [model["vocab"].get(m.replace(" ", "")) for m in merges] == list(range(256, 256 + len(merges)))
    plain = (model["type"] == "BPE" and whole["normalizer"] is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
             and not cut.get("add_prefix_space") and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))
    if not (plain and ordered):
        return None
    letters = _byte_letters()
    return {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}


class TokenIds:
    """Ids of texts. Most go through an encoder that is some five times faster than the tokenizer and gives
    the same ids; texts with one of the tokenizer's added tokens or a huge gap go to the tokenizer itself."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join([LONG_GAP.pattern, *added]))
        ranks = merge_ranks(definition)
        self.fast = ranks and tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    def of(self, text: str) -> np.ndarray:
        if self.fast and not self.special.search(text):
            return np.array(self.fast.encode_ordinary(text), "<u4")
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


@functools.lru_cache(maxsize=2)
def token_ids(definition: str) -> TokenIds:
    """The encoder of a JSON definition; one per worker process."""
    return TokenIds(definition)
