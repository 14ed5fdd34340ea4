"""Spelling variants: words that differ by one letter, found in an FM-index.

If two words differ by one inserted, deleted or replaced letter, one half of the
shorter word stands unchanged in both, at the start or at the end.  Words are
therefore dealt out by each of their halves.  A task writes the words that it got
into one delimited text and keeps how many letters precede each of its sorted
suffixes.  A search holds a range of suffix ranks: it follows the half exactly,
one letter at a time, and then goes on across the other half with one error.
There is an index for each reading direction, so that either half can come first.

Halves that very many words share are lengthened by half of what is left, at
either end, until fewer words share them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.batches import whole_groups
from rivulet.session import ship_library

#: Words are runs of these letters; only A to Z have a lower case.
RUN = r"([A-Za-zÀ-ÿ]+)"
LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
#: A form is at least so many times as frequent as its variant.
FORM_TIMES = 10
#: Words that may share their exact part; more are told apart by longer parts.
SHARING = 20_000
#: Letters in an index, about.
INDEX_LETTERS = 300_000
#: Words in a partition, about.
PARTITION_WORDS = 60_000


class SuffixRanks:
    """An index of distinct words that a search reads from their last letter to
    their first.

    ``letters`` holds the codes of all words, from 1 on; each word is followed
    by a delimiter.  A match is a range of ranks among the sorted suffixes.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray, alphabet: int):
        ends = np.cumsum(lengths + 1) - 1
        size = len(letters) + len(lengths)
        text = np.zeros(size, np.int64)
        text[np.delete(np.arange(size), ends)] = letters
        at = np.arange(size)
        left = np.repeat(ends, lengths + 1) - at
        # suffixes are ranked by as many letters as a number holds, then by twice as many and so on
        bits = alphabet.bit_length()
        span, rank = 62 // bits, np.zeros(size, np.int64)
        for k in range(span):
            rank = rank << bits | np.where(left > k, text[np.minimum(at + k, size - 1)], 0)
        rank = np.unique(rank, return_inverse=True)[1]
        while span <= left.max():
            further = np.where(left >= span, rank[np.minimum(at + span, size - 1)] + 1, 0)
            rank = np.unique(rank * (size + 1) + further, return_inverse=True)[1]
            span *= 2
        order = np.argsort(rank, kind="stable")
        before = text[order - 1]
        self.words = np.searchsorted(ends, order[before == 0])
        self.starts = np.cumsum(np.bincount(text, minlength=alphabet)) - np.bincount(text, minlength=alphabet)
        self.seen = np.zeros((size + 1, alphabet), np.int32)
        np.cumsum(before[:, None] == np.arange(alphabet), axis=0, out=self.seen[1:])

    def longer(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The matches with one more letter."""
        return self.starts[letter] + self.seen[low, letter], self.starts[letter] + self.seen[high, letter]


def one_error(index: SuffixRanks, letters: np.ndarray, firsts: np.ndarray, lengths: np.ndarray,
              begin: np.ndarray, end: np.ndarray, deletes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(query, word)`` for the words of the index that one error makes of a query.

    Query ``q`` is ``letters[firsts[q]:][:lengths[q]]``, in the order of the
    search.  Its error lies at ``begin[q]`` or later and before ``end[q]``: a
    letter is left out where ``deletes[q]``, else replaced by a later one of the
    alphabet.
    """
    exact = np.arange(len(firsts))
    low, high = np.zeros(len(firsts), np.int64), np.full(len(firsts), index.starts[1])
    query, query_low, query_high = (np.zeros(0, np.int64) for _ in range(3))
    found_query, found_word = [], []
    for at in range(int(lengths.max(initial=0)) + 1):
        done = lengths[query] == at
        if done.any():
            rank = index.seen[query_low[done], 0]
            whole = index.seen[query_high[done], 0] > rank
            found_query.append(query[done][whole])
            found_word.append(index.words[rank[whole]])
            query, query_low, query_high = query[~done], query_low[~done], query_high[~done]
        go_on = at < end[exact]
        exact, low, high = exact[go_on], low[go_on], high[go_on]
        if not len(exact) and not len(query):
            break
        query_low, query_high = index.longer(query_low, query_high, letters[firsts[query] + at])
        some = query_low < query_high
        pool = [(query[some], query_low[some], query_high[some])]
        own, here = letters[firsts[exact] + at], begin[exact] <= at
        out = here & deletes[exact]
        pool.append((exact[out], low[out], high[out]))
        swap = np.flatnonzero(here & ~deletes[exact])
        k, letter = np.nonzero(index.seen[high[swap]] > index.seen[low[swap]])
        later = letter > own[swap[k]]
        k, letter = swap[k[later]], letter[later]
        pool.append((exact[k], *index.longer(low[k], high[k], letter)))
        query, query_low, query_high = (np.concatenate(x) for x in zip(*pool, strict=True))
        low, high = index.longer(low, high, own)
        some = low < high
        exact, low, high = exact[some], low[some], high[some]
    if not found_query:
        return query[:0], query[:0]
    return np.concatenate(found_query), np.concatenate(found_word)


def near_pairs(words: list[str], shorter: np.ndarray, head: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(i, j)`` of words that differ by one letter.

    The shorter word of a pair has ``shorter`` letters and shares the first
    ``head`` and the last ``tail`` of them with the other.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    alphabet, codes = np.unique(codes, return_inverse=True)
    codes, lengths = codes + 1, np.array([len(w) for w in words])
    firsts = np.cumsum(lengths) - lengths
    # place of each letter in its word read backwards
    mirrored = np.repeat(2 * firsts + lengths - 1, lengths) - np.arange(len(codes))
    found = []
    for forwards in (True, False):
        rows = np.flatnonzero((head >= tail) == forwards)
        indexed = rows[lengths[rows] == shorter[rows]]
        if not len(indexed):
            continue
        search, text = (codes, codes[mirrored]) if forwards else (codes[mirrored], codes)
        in_index = np.zeros(len(words), bool)
        in_index[indexed] = True
        # a word can be dealt to a task by several of its parts, but stands once in the index
        place = {words[i]: i for i in indexed.tolist()}
        indexed = np.array(sorted(place.values()))
        in_index[:] = False
        in_index[indexed] = True
        index = SuffixRanks(text[np.repeat(in_index, lengths)], lengths[indexed], len(alphabet) + 1)
        begin, end = (head, lengths - tail) if forwards else (tail, lengths - head)
        query, word = one_error(index, search, firsts[rows], lengths[rows], begin[rows], end[rows], (lengths > shorter)[rows])
        found.append((rows[query], indexed[word]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _near_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def searched(tables: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(tables).combine_chunks()
        m, a, b = (table.column(c).to_numpy() for c in ("m", "a", "b"))
        i, j = near_pairs(table.column("word").to_pylist(), m, a, b)
        one, two = np.concatenate([i, j]), np.concatenate([j, i])
        word, n = table.column("word").combine_chunks(), table.column("n").combine_chunks()
        return pa.RecordBatch.from_arrays([word.take(pa.array(one)), word.take(pa.array(two)), n.take(pa.array(two))],
                                          ["word", "near", "near_n"])

    held, letters = [], 0
    for table in whole_groups(batches, ["part"]):
        held.append(table)
        letters += int(table.column("length").to_numpy().sum())
        if letters > INDEX_LETTERS:
            yield searched(held)
            held, letters = [], 0
    if held:
        yield searched(held)


def _with_part(rows: DataFrame) -> DataFrame:
    """What the words of a group share: its sizes and letters."""
    return rows.withColumn("part", F.expr("concat_ws('|', m, a, b, substring(word, 1, a), right(word, b))"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of words that differ by
    one letter, in both directions; ``words`` has distinct ``word`` of two or
    more letters and ``n``.  Made for alphabets of up to some hundred letters."""
    ship_library(words.sparkSession)
    halves = F.expr("""explode(flatten(transform(array(length, length - 1), m -> array(
                           named_struct('m', m, 'a', m div 2, 'b', 0L), named_struct('m', m, 'a', 0L, 'b', m - m div 2)))))""")
    rows = _with_part(words.select("word", "n", F.length("word").cast("long").alias("length"))
                      .select("word", "n", "length", halves.alias("half")).select("word", "n", "length", "half.*"))
    while True:
        shared = rows.groupBy("part").agg(F.count("*").alias("sharing"), F.first(F.col("m") - F.col("a") - F.col("b")).alias("free"))
        crowded = shared.where((F.col("sharing") > SHARING) & (F.col("free") > 1)).select("part", "free").checkpoint()
        if crowded.isEmpty():
            break
        quarters = F.expr("""explode(if(free is null, array(named_struct('a', a, 'b', b)), array(
                                 named_struct('a', a + free div 2, 'b', b), named_struct('a', a, 'b', b + free - free div 2))))""")
        rows = _with_part(rows.join(crowded, "part", "left").select("word", "n", "length", "m", quarters.alias("half"))
                          .select("word", "n", "length", "m", "half.*")).checkpoint()
    tasks = 1 + words.count() * 4 // PARTITION_WORDS
    return (rows.repartition(tasks, "part").sortWithinPartitions("part")
            .mapInArrow(_near_words, "word string, near string, near_n long")
            .repartition("word").dropDuplicates(["word", "near"]))


def text_words(text: Column) -> Column:
    """The words of a text in order, with A to Z as lower case; null for a null text."""
    return F.transform(F.regexp_extract_all(text, F.lit(RUN)), lambda run: F.translate(run, ascii_uppercase, ascii_lowercase))


def word_counts(docs: DataFrame, words: Column, least_letters: int = LEAST_LETTERS, least_n: int = LEAST_OCCURRENCES) -> DataFrame:
    """``word`` and ``n`` of the long and repeated words; ``words`` lists those of a row."""
    return (docs.select(F.explode(words).alias("word")).where(F.length("word") >= least_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_n))


def group_variants(words: DataFrame) -> DataFrame:
    """Each word with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    The form is the most frequent near word (the first in code-point order of
    several), if it is at least ``FORM_TIMES`` as frequent; the root is where
    following forms ends.
    """
    words = words.checkpoint()
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near"))).alias("best")))
    is_form = -F.col("best.minus_n") >= FORM_TIMES * F.col("n")
    found = (words.join(best, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
                     F.when(is_form, -F.col("best.minus_n")).alias("form_n")).checkpoint())
    # each round doubles how far a root is followed; forms are ever more frequent, so the chains are short
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if roots.where("next is not null").isEmpty():
            break
        roots = roots.drop("next")
    return (found.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
