"""Texts rearranged so that a model learns to fill in the middle."""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.sources import table

#: A word with the white space before it, or white space at the end of the text.
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
#: What precedes the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class SkipList:
    """Tokens in a list with express lanes, each link of which knows how many tokens and code points it passes.

    A link of one lane passes ``step`` links of the lane below.
    """

    def __init__(self, lengths: Sequence[int], step: int = 16):
        self.step, units, points = step, [1] * len(lengths), list(lengths)
        self.lanes = [(units, points)]
        while len(units) > step:
            starts = range(0, len(units), step)
            units, points = ([sum(lane[i : i + step]) for i in starts] for lane in (units, points))
            self.lanes.append((units, points))

    def offset(self, rank: int) -> int:
        """Code points in the first ``rank`` tokens: along each lane as far as it goes, then down."""
        at = passed = offset = 0
        for units, points in reversed(self.lanes):
            at *= self.step
            while at < len(units) and passed + units[at] <= rank:
                passed, offset, at = passed + units[at], offset + points[at], at + 1
        return offset


def rearrange(text: str, key: str, share: int, suffix_first: int) -> tuple:
    """Number of tokens, form, code points of prefix and middle, and the rearranged text.

    ``key`` alone decides the draws, so a text comes out alike wherever and whenever it is processed.
    """
    lengths = [len(t) for t in TOKEN.findall(text)]
    n, draws = len(lengths), struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= share:
        return n, "plain", None, None, text
    tokens = SkipList(lengths)
    start, end = (tokens.offset(rank) for rank in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Rearrange ``share`` per cent of the texts of ``docs(doc_id, text, ...)`` into prefix, suffix and middle.

    Texts are cut between tokens at two places drawn from ``seed`` and doc_id.  Of the
    rearranged texts ``suffix_first`` per cent begin with the suffix (``spm``), the others
    with the prefix (``psm``).  Empty texts and those that hold a mark already stay ``plain``.

    Returns doc_id, n (tokens), form, prefix_chars, middle_chars (NULL if plain) and text,
    one row per row.  A NULL text is an empty one; a NULL doc_id counts as the empty string.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, text string")
    def moved(text: pd.Series, key: pd.Series) -> pd.DataFrame:
        rows = [rearrange(t, k, share, suffix_first) for t, k in zip(text, key)]
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "text"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return docs.select("doc_id", moved(F.coalesce("text", F.lit("")), key).alias("moved")).select("doc_id", "moved.*")


def restored(text: Column, form: Column) -> Column:
    """The original of a text that :func:`fill_in_middle` returned with ``form``."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(text)


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text restored from it."""
    return fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
