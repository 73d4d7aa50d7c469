"""What every text operator here means by a word, a text and a learning fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of ASCII white space, as a Java regular expression.
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text: maximal runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def computed_once(rows: DataFrame) -> DataFrame:
    """``rows`` with costly columns that later filters read but don't repeat.

    Spark moves a filter below the columns it reads by writing out their expressions there,
    once for each use.  It doesn't move one past a number that it can't compute twice.
    """
    return rows.withColumn("_once", F.monotonically_increasing_id()).where("_once >= 0").drop("_once")


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document: CRC-32 of its id written as text; NULL ids count as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 with A-Z lower-cased and other letters as they are.

    ``bytes`` methods know only ASCII, which is exactly what is wanted here.
    """
    return text.encode("utf-8", "replace").lower().split() if text else []
