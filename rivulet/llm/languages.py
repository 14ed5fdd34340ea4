"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams (one to three letters, with
word edges) of a language by rank.  A document gets the language whose profile
its own most frequent n-grams are least out of place in.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import ship_library
from rivulet.sources.tables import read_table

#: Length of a profile, and of a document's own list.
RANKS = 400
#: Documents of each language to learn from, as an expected number.
SAMPLE = 2000
UNDETERMINED = "und"
PART = 1 << 18


@cache
def _letters() -> np.ndarray:
    """Whether a code point is a letter or a mark on one."""
    return np.array([unicodedata.category(chr(c))[0] in "LM" for c in range(sys.maxunicode + 1)])


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, packed into whole numbers, and their counts."""
    grams, counts = [], []
    for at in range(0, len(text), PART):
        points = np.frombuffer(text[max(at - 2, 0):at + PART].lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        points = np.concatenate([[0], np.where(_letters()[points], points, 0), [0]])
        points = points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))]
        pairs = points[:-1] << 21 | points[1:]
        found, n = np.unique(np.concatenate([points[points > 0], pairs, pairs[:-1] << 21 | points[2:]]), return_counts=True)
        grams.append(found)
        counts.append(n)
    if len(grams) == 1:
        return grams[0], counts[0]
    if not grams:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found, place = np.unique(np.concatenate(grams), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts)).astype(np.int64)


class Profiles:
    """Ranks of the n-grams of each language."""

    def __init__(self, ranked: dict[str, list[int]]):
        self.languages = sorted(ranked)
        self.grams = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.array(v, np.int64) for v in ranked.values())]))
        self.ranks = np.full((len(self.grams) + 1, len(ranked)), RANKS, np.int64)
        for k, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, ranked[language]), k] = np.arange(len(ranked[language]))

    def identify(self, text: str | None) -> tuple[str, float, float]:
        """The language, how far ahead of the next it is (0 to 1), and how far
        out of place the n-grams are on average (0 to 1)."""
        grams, counts = gram_counts(text or "")
        singles = grams[:np.searchsorted(grams, 1 << 21)]
        if not self.languages or not any(unicodedata.category(chr(c))[0] == "L" for c in singles):
            return UNDETERMINED, 0.0, 1.0
        top = grams[np.lexsort((grams, -counts))[:RANKS]]
        place = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        place = np.where(self.grams[place] == top, place, len(self.grams))
        ranks = self.ranks[place]
        away = np.where(ranks < RANKS, np.abs(ranks - np.arange(len(top))[:, None]), RANKS).sum(axis=0)
        best = int(np.argmin(away))
        others = np.delete(away, best)
        ahead = 1 - away[best] / max(others.min(), 1) if len(others) else 1 - away[best] / (RANKS * len(top))
        return self.languages[best], float(ahead), float(away[best] / (RANKS * len(top)))


def fit(docs: DataFrame) -> Profiles:
    """Profiles from ``docs`` (``doc_id``, ``text``, ``lang``).  Rows without
    a language or text are left out."""
    ship_library(docs.sparkSession)
    known = docs.where("lang is not null and text is not null")
    share = F.lit(0.0)
    for row in known.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == row["lang"], F.lit(SAMPLE / row["count"])).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share).select("lang", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                grams, counts = gram_counts(text)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                                 ["lang", "gram", "n"])

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = (drawn.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", rank).where(F.col("rank") <= RANKS).orderBy("lang", "rank").collect())
    ranked: dict[str, list[int]] = {}
    for row in top:
        ranked.setdefault(row["lang"], []).append(row["gram"])
    return Profiles(ranked)


def languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (lead over the next language) and
    ``out_of_place`` for each row.  A text that is null or has no letter is
    ``und`` with a score of 0."""
    ship_library(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.identify(text) for text in batch.column(1).to_pylist()]
            names, score, away = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score, pa.float64()),
                                              pa.array(away, pa.float64())], ["doc_id", "lang_pred", "score", "out_of_place"])

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, out_of_place double")


def in_known_language(docs: DataFrame, profiles: Profiles, most_out_of_place: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, as they are, whose text has a language and fits
    its profile.  Without profiles there is nothing to hold against a text, and
    those with letters stay."""
    ship_library(docs.sparkSession)
    place = docs.columns.index(text_col)

    def fits(text: str | None) -> bool:
        if not profiles.languages:
            return bool(text) and any(c.isalpha() for c in text)
        language, _, away = profiles.identify(text)
        return language != UNDETERMINED and away <= most_out_of_place

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([fits(t) for t in batch.column(place).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Languages of all ``documents``, learned from three quarters of them."""
    docs = read_table(spark, base, "documents")
    tested = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    return languages(docs, fit(docs.where(~tested))).select("doc_id", tested.alias("held_out"), "lang_pred", "score", "out_of_place")
