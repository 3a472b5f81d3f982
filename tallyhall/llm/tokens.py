"""Token ids and token counts of whole texts with public tokenizers.

A byte-level tokenizer starts a new token at every space before a visible
character, so a text can be cut there without changing its tokens. Texts are cut
into such pieces and each distinct piece is encoded once per worker, in batches.
Natural text repeats most of its pieces, which saves most of the encoding.
Tokenizers without that property encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import compress, pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.memory import return_memory

SAFE_SPACE = re.compile(r" (?=[!-~\w])")
OTHER_SPACE = re.compile(r" (?![!-~\w])")
SPACE_BYTE = "\u0120"  # how byte-level tokenizers write a space
STRETCH_CHARS = 1 << 20
BATCH_BYTES = 1 << 20
TEXTS_AT_ONCE = 1 << 12
KNOWN_PIECES = 1_000_000


def cuts_at_spaces(path: str) -> bool:
    """Whether the tokenizer file's tokens never cross a space before a visible character."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before = spec.get("pre_tokenizer") or {}
    return (
        spec.get("normalizer") is None
        and before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space")
        and not any(
            " " in t["content"] or SPACE_BYTE in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    )


def stretches(text: str, size: int = STRETCH_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut at safe spaces only."""
    start = 0
    while len(text) - start > size and (cut := SAFE_SPACE.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class PieceEncoder:
    """A tokenizer that remembers what it gave for each piece of text.

    ``keep`` turns a piece's ids into what is remembered and ``join`` adds up what
    the pieces of a text gave. At most ``KNOWN_PIECES`` and the pieces of one batch
    are remembered; the memory then starts anew.
    """

    def __init__(self, path: str, keep: Callable, join: Callable):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keep, self.join = keep, join
        self.by_piece = cuts_at_spaces(path)
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = bytearray(max(vocabulary.values(), default=0) + 1)
        for token, number in vocabulary.items():
            self.after_space[number] = token.startswith(SPACE_BYTE)
        self.known: dict[str, object] = {}

    def forget(self) -> None:
        """Free the remembered pieces; the worker that holds them may go on to other work."""
        self.known = {}
        return_memory()

    def _encode(self, texts: list[str]) -> Iterator:
        for at in range(0, len(texts), TEXTS_AT_ONCE):  # the library's own results are large
            some = self.tokenizer.encode_batch_fast(texts[at : at + TEXTS_AT_ONCE], add_special_tokens=False)
            yield from (self.keep(e.ids) for e in some)

    def _learn(self, pieces: set[str]) -> None:
        """Remember new pieces, each as it is encoded after a space.

        Pieces without a space of their own are encoded as one text, which is faster. There, each
        piece starts at a token that starts with a space.
        """
        spaced = [piece for piece in pieces if " " in piece]
        self.known.update(zip(spaced, self._encode([" " + piece for piece in spaced])))
        plain = list(pieces.difference(spaced))
        for at in range(0, len(plain), TEXTS_AT_ONCE):
            some = plain[at : at + TEXTS_AT_ONCE]
            ids = self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids
            starts = [*compress(range(len(ids)), map(self.after_space.__getitem__, ids)), len(ids)]
            self.known.update(zip(some, (self.keep(ids[start:end]) for start, end in pairwise(starts))))

    def _batch(self, texts: list[str]) -> Iterator:
        if not self.by_piece:
            yield from self._encode(texts)
            return
        cut = [SAFE_SPACE.split(t) if OTHER_SPACE.search(t) else t.split(" ") for t in texts]
        heads = self._encode([pieces.pop(0) for pieces in cut])  # no space stands before the first piece
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        self._learn(set().union(*cut).difference(self.known))
        recall = self.known.__getitem__
        for head, pieces in zip(heads, cut):
            yield self.join([head, *map(recall, pieces)])

    def encode(self, texts: Iterable[str | None]) -> list:
        """What each whole text gives; null counts as empty. Batches hold about equal bytes."""
        found: list[list] = []
        owners: list[int] = []
        parts: list[str] = []
        size = 0

        def flush():
            for owner, value in zip(owners, self._batch(parts)):
                found[owner].append(value)

        for text in texts:
            found.append([])
            for part in stretches(text or "") if self.by_piece else [text or ""]:
                owners.append(len(found) - 1)
                parts.append(part)
                size += len(part)
                if size >= BATCH_BYTES:
                    flush()
                    owners, parts, size = [], [], 0
        flush()
        return [self.join(values) for values in found]


class SentencePieces:
    """Token counts by a sentencepiece model, which encodes whole texts."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)

    def forget(self) -> None:
        """Nothing is remembered."""

    def encode(self, texts: Iterable[str | None]) -> list[int]:
        return [len(ids) for ids in self.model.encode([t or "" for t in texts], num_threads=1)]


@lru_cache(maxsize=4)
def id_encoder(path: str) -> PieceEncoder:
    """The worker's encoder that gives a text's ids as little-endian unsigned 32-bit numbers."""
    return PieceEncoder(path, lambda ids: array("I", ids).tobytes(), b"".join)


@lru_cache(maxsize=4)
def count_encoder(path: str) -> PieceEncoder | SentencePieces:
    """The worker's encoder that gives the number of a text's tokens."""
    return SentencePieces(path) if path.endswith(".model") else PieceEncoder(path, len, sum)


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Number of tokens of a whole text, as a long; a null text counts as empty.

    No begin, end or other added tokens are counted. Special strings inside a text
    are treated as the tokenizer's library does by default. Every worker must be
    able to read ``tokenizer_path`` (``.json`` or ``.model``).
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = count_encoder(tokenizer_path)
        try:
            for texts in batches:
                yield pd.Series(lengths.encode(texts), dtype="int64")
        finally:
            lengths.forget()

    return count(text)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id``, ``text``).

    Repeated rows each get their own row. A null text has no bytes and no tokens.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
