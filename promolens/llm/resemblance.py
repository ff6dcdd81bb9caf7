"""Quality rules with a learnt last word: does a text read like trusted ones or like the corpus?

Words and pairs of neighbouring words are hashed into a fixed number of buckets.  Counted over the
trusted texts and over the whole corpus, the buckets are two multinomials.  A text's score is the
mean logarithm of their ratio over its n-grams, so long and short texts compare, and every text
with a score of at least a fixed threshold is kept: the same text always gets the same verdict.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.text import shingles

BUCKETS = 1 << 15
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

# What parts words.
BLANKS = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every word, then that of every pair of neighbouring words."""
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = (hashes[:-1] << np.uint64(32)) | hashes[1:]
    # Multiplying spreads the few bits in which common words differ over the upper ones.
    mixed = np.concatenate([hashes + np.uint64(1), pairs]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more, its first place included."""
    runs = shingles(words, window)
    if len(set(runs)) == len(runs):
        return 0
    often = Counter(runs)
    starts = np.fromiter((often[run] > 1 for run in runs), np.int64, len(runs))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(runs)] += starts
    edges[window:] -= starts
    return int(np.count_nonzero(np.cumsum(edges)))


def measures(text: str) -> tuple[tuple[int, ...], list[bytes]]:
    """The counts in ``COUNTS`` of a text, and its words."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words)), words


@dataclass(frozen=True)
class Ratio:
    """Logarithm of how much likelier trusted texts are than the corpus to hold each bucket's n-grams."""

    logs: np.ndarray

    def score(self, words: list[bytes]) -> float:
        """Mean log ratio over the n-grams of a text; 0 without words."""
        return float(self.logs[buckets(words)].mean()) if words else 0.0


def fit(docs: DataFrame, trusted: str, text: str = "text", prior: float = 20.0) -> Ratio:
    """Count the n-grams of all texts, and of those where the column ``trusted`` is true.

    Each task adds up its own buckets, so what is shuffled grows with the number of tasks and not
    with the texts.  Every bucket counts as if ``prior`` more n-grams had been found just as often
    in trusted texts as elsewhere, so rare ones say little.  Null and empty texts add nothing;
    repeated rows count as often as they come.  Without any trusted text every ratio is 1.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for value, good in zip(batch.column(0), batch.column(1).to_pylist()):
                words = (value.as_py() or "").encode().split()
                if words:
                    found = np.bincount(buckets(words), minlength=BUCKETS)
                    sums[0] += found
                    sums[1] += found * bool(good)
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, sums[0][used], sums[1][used])],
                                         ["bucket", "corpus", "trusted"])

    rows = (docs.select(F.col(text), F.col(trusted)).mapInArrow(count, "bucket bigint, corpus bigint, trusted bigint")
            .groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).collect())  # at most BUCKETS rows
    corpus, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, everywhere, there in rows:
        corpus[bucket], good[bucket] = everywhere, there
    if not good.any():
        return Ratio(np.zeros(BUCKETS))
    return Ratio(np.log(good + prior) - np.log(corpus * (good.sum() / corpus.sum()) + prior))


def judge(docs: DataFrame, ratio: Ratio, id: str = "doc_id", text: str = "text", threshold: float = -0.08,
          least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """``id``, the ``COUNTS``, ``base_failed``, ``score`` and ``kept`` for every row of ``docs``.

    Words are parted by ASCII white space and compared as they are.  ``word_chars`` are the
    characters in words, ``n_symbols`` those that prose has little of, ``n_dup_lines`` the lines
    with a word that equal an earlier line, and ``n_repeat_words`` the words in runs of five that
    the text has twice or more.  A text fails the base rules if it has fewer than ``least_words``
    words or if more than ``most_repeated`` percent of them repeat; any other is kept if its score
    is at least ``threshold``.  Null counts as empty, and an empty text fails.  Each row is judged
    by itself, so repeated rows and ids get the same verdict and no row is lost.
    """
    frame = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    model = frame.sparkSession.sparkContext.broadcast(ratio)  # one number a bucket

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, scores = [], []
            for value in batch.column(1):
                found, words = measures(value.as_py() or "")
                counts.append(found)
                scores.append(model.value.score(words))
            columns = np.array(counts, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns), pa.array(scores, pa.float64())],
                                             ["id", *COUNTS, "score"])

    kind = frame.schema["id"].dataType.simpleString()
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (frame.mapInArrow(measure, f"id {kind}, {', '.join(c + ' bigint' for c in COUNTS)}, score double")
            .select(F.col("id").alias(id), *COUNTS, failed.alias("base_failed"), "score")
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))
