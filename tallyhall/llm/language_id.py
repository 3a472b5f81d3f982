"""Language identification with a Bloom filter that answers for all languages at once.

The filter is cut into bit slices: each slot holds one bit for every language. An
n-gram's slots, combined with AND, are the set of all languages that contain it.
Over a whole text, each language's share of n-grams is corrected for the hits its
filter gives by chance, and the largest share decides.

A language contains an n-gram if it uses it about as often as any language does,
which keeps stray words and names of other languages out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
GRAM_LENGTHS = (3, 4)
CHARS_AT_ONCE = 1 << 18
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
PREDICTED = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the text's letter n-grams, in bounded parts; words are parted by one blank."""
    for start in range(0, len(text), CHARS_AT_ONCE):
        part = text[start : start + CHARS_AT_ONCE].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le"), "<u4")
        codes = np.where(_letters()[codes], codes, 32).astype(np.uint64)
        blank = codes == 32
        codes = codes[~(blank & np.concatenate([[False], blank[:-1]]))]
        for length in GRAM_LENGTHS:
            if len(codes) >= length > 0 and len(codes) > 2:
                found = np.full(len(codes) - length + 1, length, np.uint64)
                for k in range(length):
                    found = (found ^ codes[k : len(codes) - length + 1 + k]) * MIXERS[0]
                    found ^= found >> np.uint64(29)
                yield found


@dataclass
class LanguageFilter:
    """Bit-sliced Bloom filter: row i holds the languages whose n-grams set slot i."""

    languages: list[str]
    slices: np.ndarray
    hashes: int

    @classmethod
    def build(cls, languages: list[str], hashed: np.ndarray, owner: np.ndarray, slots: int, hashes: int) -> LanguageFilter:
        """From n-gram hashes and, for each, the position of a language that contains it."""
        self = cls(languages, np.zeros((slots, -(-max(1, len(languages)) // 8)), np.uint8), hashes)
        for at in self._slots(hashed):
            np.bitwise_or.at(self.slices, (at, owner // 8), np.left_shift(1, owner % 8).astype(np.uint8))
        return self

    def _slots(self, hashed: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(self.hashes):
            yield ((hashed * MIXERS[k + 1]) >> np.uint64(40)) % np.uint64(len(self.slices))

    def chance(self) -> np.ndarray:
        """For each language, the share of foreign n-grams that hit all its slots by chance."""
        if not hasattr(self, "_chance"):
            bits = np.unpackbits(self.slices, axis=1, bitorder="little")[:, : len(self.languages)]
            self._chance = bits.mean(axis=0) ** self.hashes
        return self._chance

    def languages_of(self, hashed: np.ndarray) -> np.ndarray:
        """The languages that contain each n-gram, one bit each."""
        found = None
        for at in self._slots(hashed):
            found = self.slices[at] if found is None else found & self.slices[at]
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it contains, from 0 to 1."""
        hits, total = np.zeros(len(self.languages)), 0
        for hashed in grams(text or ""):
            total += len(hashed)
            held = self.languages_of(hashed)
            for column in range(held.shape[1]):
                sets = np.bincount(held[:, column], minlength=256)
                bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
                here = slice(8 * column, min(8 * column + 8, len(hits)))
                hits[here] += (sets @ bits)[: here.stop - here.start]
        if not total or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        shares = np.clip((hits / total - self.chance()) / np.maximum(1 - self.chance(), 1e-9), 0, 1)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_lang: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
            by_lang.setdefault(lang, []).extend(grams(text))
        for lang, found in by_lang.items():
            values, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(values), "gram": values.view("<i8"), "n": counts.astype(np.int64)})


def learn_languages(
    docs: DataFrame,
    docs_per_language: int = 2000,
    grams_per_language: int = 30_000,
    least_uses: int = 3,
    least_share: float = 0.3,
    slots: int = 1 << 19,
    hashes: int = 3,
) -> LanguageFilter:
    """Learn from ``text`` and ``lang`` of ``docs``; rows where either is null are left out.

    A language is learned from about ``docs_per_language`` documents, picked by a
    hash of their text. It contains its ``grams_per_language`` most used n-grams
    of those that it uses at least ``least_uses`` times and at ``least_share`` of
    the highest rate among the languages. So the model's size is bounded by the
    number of languages. Languages are in the order of their names; equal scores
    go to the first.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter.build([], np.zeros(0, np.uint64), np.zeros(0, np.int64), slots, hashes)
    languages = sorted(sizes)
    kept = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    place = F.create_map(*[F.lit(x) for position, lang in enumerate(languages) for x in (lang, position)])
    uses = (
        known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < kept[F.col("lang")] * (1 << 20))
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("gram", "lang")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least_uses)
        .select("gram", place[F.col("lang")].alias("owner"), "n")
        .toArrow()
        .to_pandas()
    )
    uses["rate"] = uses["n"] / uses.groupby("owner")["n"].transform("sum")
    uses = uses[uses["rate"] >= least_share * uses.groupby("gram")["rate"].transform("max")]
    uses = uses.sort_values(["n", "gram"], ascending=[False, True]).groupby("owner").head(grams_per_language)
    hashed = uses["gram"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilter.build(languages, hashed, uses["owner"].to_numpy(np.int64), slots, hashes)


def predicted_language(docs: DataFrame, model: LanguageFilter, text: str = "text") -> Column:
    """Struct ``lang, score`` for the whole text; ``und`` and 0 if it is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTED)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(docs[text])
