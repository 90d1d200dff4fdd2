"""Token counts of texts under a byte-level BPE tokenizer, without moving a single pre-token.

The tokenizer's split pattern lets no pre-token run past the start of a space that follows another
character class, so a text cut before its spaces encodes piece by piece, and its count is the sum
of its pieces' lengths. Lengths come from two tiers:

1. a table of the corpus's frequent pieces, encoded once and broadcast. Every piece in it makes up
   at least ``min_share`` of all pieces, so it has at most ``1 / min_share`` entries;
2. a cache in each Python worker, which encodes what the table lacks and is emptied when full.

Both tiers only save time. Counts are exactly the tokenizer's own. Texts where the cut could fall
inside a pre-token (a space between two white-space characters), with characters beyond the
extended Latin blocks, or with one of the tokenizer's special strings go to the tokenizer whole.
"""


import functools
import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAIN = regex.compile(r"[\x00-\u024f]*")
INSIDE_WHITE_SPACE = regex.compile(r"\s \s")
CACHE_ENTRIES = 500_000


@functools.lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition; one per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives each task its core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encoded_lengths(tokenizer, texts: list[str]) -> list[int]:
    return [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


class PieceLengths:
    """The second tier: lengths of pieces by their text after the space, filled on demand."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        self.tokenizer = load_tokenizer(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.frequent = frequent
        self.known = dict(frequent)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if (not PLAIN.fullmatch(text) or INSIDE_WHITE_SPACE.search(text) or any(s in text for s in self.special)):
            return encoded_lengths(self.tokenizer, [text])[0]
        first, *pieces = text.split(" ")
        start = encoded_lengths(self.tokenizer, [first])[0] if first else 0
        try:
            return start + sum(map(self.known.__getitem__, pieces))
        except KeyError:
            missing = [p for p in set(pieces) if p not in self.known]
        if len(self.known) + len(missing) > CACHE_ENTRIES:
            self.known = dict(self.frequent)
            missing = [p for p in set(pieces) if p not in self.known]
        self.known.update(zip(missing, encoded_lengths(self.tokenizer, [f" {p}" for p in missing]), strict=True))
        return start + sum(map(self.known.__getitem__, pieces))


def frequent_pieces(docs: DataFrame, min_share: float = 1e-4, text: str = "text") -> list[str]:
    """Pieces that follow a space and make up at least ``min_share`` of all such pieces.

    Each batch reports only those that reach the share within it. One that reaches it over the
    whole table does so in some batch.
    """

    def heavy(batches):
        for frame in batches:
            seen = Counter()
            for value in frame[text]:
                seen.update((value or "").split(" ")[1:])
            total = seen.total()
            kept = [(p, n) for p, n in seen.items() if n >= min_share * total]
            yield pd.DataFrame({"piece": [None, *(p for p, _ in kept)], "n": [total, *(n for _, n in kept)]})

    found = docs.select(text).mapInPandas(heavy, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
    most = int(1 / min_share) + 1
    top = found.orderBy(F.desc("n"), "piece").limit(most + 1).collect()
    total = next((r.n for r in top if r.piece is None), 0)
    return [r.piece for r in top if r.piece is not None and r.n >= min_share * total]


def count_tokens(docs: DataFrame, tokenizer_path: str, min_share: float = 1e-4, text: str = "text",
                 name: str = "n_tokens") -> DataFrame:
    """Add ``name``, the number of tokens of each whole text; a null or empty text has 0.

    ``tokenizer_path`` is read once, on the driver. Special strings inside a text count as the
    tokenizer counts them by default. A column called ``name`` is replaced; others stay.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    pieces = frequent_pieces(docs, min_share, text)
    frequent = dict(zip(pieces, encoded_lengths(load_tokenizer(definition), [f" {p}" for p in pieces]), strict=True))
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent))

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = PieceLengths(*shared.value)
        for batch in batches:
            yield pd.Series([lengths.count(t) for t in batch], dtype="int64")

    return docs.withColumn(name, tokens(F.col(text)))
