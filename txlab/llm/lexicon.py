"""Words of a corpus as numbers, and how far counts of them and of their grams are trusted.

Common words are numbered by rank, all others by a hash of the word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlab.llm.text import lower_words

END = b""  # ends every text; no word is empty
START = 0  # number of the start of a text; common words have those above, all others negative ones
TRUSTED = 5  # counts above this aren't discounted


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word, and the end of a text, occurs in ``docs(text)``: word, n."""

    def rows(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(lower_words(text.as_py()))
                counts[END] += 1
                if len(counts) > 400_000:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """What part of a count is trusted, by count from 0 to ``TRUSTED``, from ``counts(n)``.

    Good-Turing estimates, scaled so that larger counts stay as they are.  Where there are
    too few grams to estimate from, half a count is taken off.
    """
    rows = counts.where(F.col("n") <= TRUSTED + 1).groupBy("n").agg(F.count("*").alias("grams")).collect()
    return trusted_parts({r["n"]: r["grams"] for r in rows})


def trusted_parts(grams: dict[int, int]) -> list[float]:
    """What ``discounts`` gives, from how many grams have each count."""
    out = [0.0]
    for c in range(1, TRUSTED + 1):
        d = 0.0
        if all(grams.get(i) for i in (1, c, c + 1, TRUSTED + 1)):
            over = (TRUSTED + 1) * grams[TRUSTED + 1] / grams[1]
            d = ((c + 1) * grams[c + 1] / (c * grams[c]) - over) / (1 - over) if over < 1 else 0.0
        out.append(d if 0 < d < 1 else 1 - 0.5 / c)
    return out


def discounted(n: Column, trusted: list[float]) -> Column:
    return F.when(n <= TRUSTED, n * F.element_at(F.lit(trusted), (n + 1).cast("int"))).otherwise(n.cast("double"))


def hashed(word: bytes) -> int:
    """The number of a word that isn't common."""
    return -1 - int(md5(word).hexdigest()[:15], 16)


def hashed_column(word: Column) -> Column:
    """What ``hashed`` gives, as a column."""
    return -1 - F.conv(F.substring(F.md5(word), 1, 15), 16, 10).cast("long")


@dataclass
class Lexicon:
    """The words common enough to be known to every task: those of at least ``known_share`` of the tokens.

    ``words`` maps each to its number, and ``counts`` has their occurrences by number.
    """

    words: dict[bytes, int]
    counts: np.ndarray
    least: float  # occurrences of a common word
    tokens: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame, known_share: float = 1e-6) -> Lexicon:
        total = counts.agg(F.sum("n"), F.count("*")).first()
        tokens, distinct = total[0] or 0, total[1]
        least = max(2, known_share * tokens)
        rows = counts.where(is_common(least)).orderBy(F.desc("n"), "word").toArrow()
        numbers = {w: i for i, w in enumerate(rows["word"].to_pylist(), START + 1)}
        return cls(numbers, np.append(0, rows["n"].to_numpy()).astype(np.int64), least, tokens, distinct)

    def numbers(self, text: str | None) -> np.ndarray:
        """The number of each token of a text, its end included."""
        tokens = [*lower_words(text), END]
        out = np.fromiter(map(self.words.get, tokens, repeat(-1)), np.int64, len(tokens))
        for i in np.flatnonzero(out < 0).tolist():
            out[i] = hashed(tokens[i])
        return out


def is_common(least: float) -> Column:
    return (F.col("n") >= least) | (F.length("word") == 0)
