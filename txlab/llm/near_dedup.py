"""Near-duplicate documents by MinHash bands, odd sketches and a check on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from txlab.llm.graph import connected, in_blocks, link_meetings
from txlab.llm.shingles import MinHasher, WordHashes, shingle_set
from txlab.llm.skew import join_facts
from txlab.sources import fresh_dir, table

#: A pair at the least similarity of 0.75 shares one of 32 bands of 4 samples but for five in a million.
BANDS, ROWS, BITS = 32, 4, 512
#: Pairs whose sketches suggest less than this aren't checked; a link at 0.75 is over four deviations away.
LEAST_ESTIMATE = 0.5


def near_features(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: node (a digest of its words), n_shingles, bands and sketch."""
    schema = StructType(
        [
            StructField("doc_id", docs.schema["doc_id"].dataType),
            StructField("node", BinaryType()),
            StructField("n_shingles", LongType()),
            StructField("bands", ArrayType(LongType())),
            StructField("sketch", BinaryType()),
        ]
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, hasher = WordHashes(), MinHasher(BANDS, ROWS, BITS)
        for batch in batches:
            node, size, bands, sketch = [], [], [], []
            for text in batch.column("text"):
                shingles, digest = shingle_set(text.as_py(), hashes)
                node.append(digest), size.append(len(shingles))
                if len(shingles):
                    samples = hasher.samples(shingles)
                    bands.append(hasher.band_keys(samples)), sketch.append(hasher.odd_sketch(samples).tobytes())
                else:
                    bands.append(None), sketch.append(None)
            columns = [
                batch.column("doc_id"),
                pa.array(node, pa.binary()),
                pa.array(size, pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(sketch, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(features, schema)


def _alike(meeting: pa.Table) -> np.ndarray:
    """Which rows' odd sketches suggest at least ``LEAST_ESTIMATE``."""
    differing = 2 * BANDS * ROWS * (1 - LEAST_ESTIMATE)
    most = BITS / 2 * (1 - exp(-2 * differing / BITS))
    sketch = np.frombuffer(b"".join(meeting["sketch"].to_pylist()), np.uint64).reshape(len(meeting), -1)
    apart = np.zeros((len(sketch), len(sketch)), np.uint16)
    for word in sketch.T:
        apart += np.bitwise_count(word[:, None] ^ word[None, :])
    return apart <= most


def _overlapping(meeting: pa.Table, percent: int, width: int = 4096) -> np.ndarray:
    """Which rows' full shingle sets have a Jaccard similarity of at least ``percent`` hundredths."""
    sets = [np.frombuffer(s, np.uint64) for s in meeting["shingles"].to_pylist()]
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1  # only these can be in two sets
    place = np.cumsum(shared) - 1
    mine = shared[column]
    owner, column = owner[mine], place[column[mine]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (size[:, None] + size[None, :] - common)


def _candidate_clusters(nodes: DataFrame) -> DataFrame:
    """(node, root) of distinct texts that band keys and sketches connect."""
    entries = nodes.select("node", F.explode("bands").alias("band"))
    crowded = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = join_facts(entries, crowded, ["band"], "n", total=BANDS * nodes.count())
    members = members.join(nodes.select("node", "sketch"), "node")
    return connected(link_meetings(in_blocks(members, "band", "n", 1024), _alike))


def _with_shingles(docs: DataFrame) -> DataFrame:
    """``docs(node, text, ...)`` with the text replaced by its packed shingle set.

    Leaves out rows whose text isn't the node's, which only share its doc_id.
    """
    schema = StructType([*[f for f in docs.schema if f.name != "text"], StructField("shingles", BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingle_set(text.as_py(), hashes) for text in batch.column("text")]
            right = [digest == node.as_py() for (_, digest), node in zip(found, batch.column("node"))]
            columns = [batch.column(n) for n in schema.names[:-1]]
            columns.append(pa.array([shingles.tobytes() for shingles, _ in found], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(pa.array(right))

    return docs.mapInArrow(pack, schema)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of near-duplicate texts among all rows of ``docs(doc_id, text, ...)``.

    Returns doc_id, n_shingles, component_id and kept.  Texts with the same words are one
    node.  Nodes sharing a MinHash band are compared by odd sketch, and whatever those
    connect is compared by full shingle sets, both in blocks of bounded size however
    large a group is.  Links are pairs of sets with a Jaccard similarity of at least
    ``percent`` hundredths; component_id is the smallest doc_id that links lead to.
    A NULL text or one without words is linked with nothing.  Rows that share a doc_id
    are judged by their own texts.  A row with a NULL doc_id is
    linked only through copies of its text that have one, and stays only without any.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "near-features")
    features = near_features(docs)
    features.write.parquet(path)
    features = spark.read.schema(features.schema).parquet(path)

    nodes = features.where("n_shingles > 0").dropDuplicates(["node"])
    clusters = _candidate_clusters(nodes)
    sizes = clusters.groupBy("root").agg(F.count("*").alias("n"))
    sized = join_facts(clusters, sizes, ["root"], "n")
    # One row stands for each node; its text is found again by document.
    chosen = features.groupBy("node").agg(F.min("doc_id").alias("id")).join(sized, "node")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(chosen, "id")
    meetings = in_blocks(_with_shingles(texts), "root", "n", 256)
    links = link_meetings(meetings, lambda meeting: _overlapping(meeting, percent))
    groups = connected(links)

    # What all copies of a text share is worked out once for the text.
    copies = features.groupBy("node").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    copies = copies.join(groups, "node", "left").withColumn("group", F.coalesce("root", "node"))
    least = copies.groupBy("group").agg(F.min("id").alias("least"), F.count("*").alias("texts"))
    members = join_facts(copies, least, ["group"], "texts").select("node", "copies", "least")
    members_path = fresh_dir(spark, "near-groups")
    members.write.parquet(members_path)
    members = spark.read.schema(members.schema).parquet(members_path)

    rows = join_facts(features.select("doc_id", "n_shingles", "node"), members, ["node"], "copies")
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return rows.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` that stay, one per group, with their columns unchanged.

    Rows that share a doc_id stay if one of them does.
    """
    kept = near_duplicates(docs, percent).where("kept").select(F.col("doc_id").alias("_keep"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_keep")), "left_semi")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(table(spark, folder, "documents"))
