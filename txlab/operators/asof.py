"""Point-in-time (as-of) join.

Each spine row ``(keys, t)`` receives the features of the newest history row
with equal keys and an event time in ``[t - ttl, t]``.  "Newest" is the
greatest ``(event time, created, other columns...)`` with NULL lowest, whichever
features are asked for.  All
features come from that one row; a NULL there is never filled from an older
row.  Spine rows with a NULL key or time never match.  Every spine row comes
out exactly once, repeats included, with its columns unchanged.

Plan, chosen so that no key has to fit in one task:

1. History rows and spine rows are cut into time buckets of a fixed width
   and unioned.  A window partitioned by ``(keys, bucket)`` and ordered by
   time carries the last history row forward to each spine row -- the newest
   match inside the spine row's own bucket.  A hot key is spread over as
   many tasks as it has buckets.
2. For matches in earlier buckets, a partial-then-final aggregate keeps only
   the newest history row of every ``(keys, bucket)``; a second, small window
   over those per-bucket maxima (one row per key and bucket, so bounded by
   the time span, not the data) gives each spine bucket the newest row
   before it.  It is joined back on ``(keys, bucket)``.
3. The in-bucket match wins over the carried-in one; the time-to-live is
   checked last.

A bucket in which a key has very many rows is cut further, at times chosen
from counts of its rows, so a busy moment doesn't make a large task either.
Any cut gives the same answer; it only moves work between the two windows.  Nothing is multiplied: no history row is copied, each is
shuffled once, and the per-bucket maxima travel as partial aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_T, _B, _SIDE, _ROW, _IN, _CARRY = "__pit_t", "__pit_b", "__pit_side", "__pit_row", "__pit_in", "__pit_carry"
_TS, _CREATED, _PIECE, _CUTS = "__pit_ts", "__pit_created", "__pit_piece", "__pit_cuts"
# Times at which a bucket can be cut, and how many of the busiest buckets are.
_CELLS, _MOST_CUT = 256, 10_000


def _all_not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols], F.lit(True))


def _bucket_of(col_name: str, width_us: int) -> Column:
    return F.expr(f"div(unix_micros(`{col_name}`) - pmod(unix_micros(`{col_name}`), {width_us}), {width_us})")


def default_bucket(ttl: timedelta | None) -> timedelta:
    """A quarter of the time-to-live (one day when there is none)."""
    return ttl / 4 if ttl else timedelta(days=1)


def _cell_of(col_name: str, width_us: int) -> Column:
    """Which of the ``_CELLS`` equal parts of its bucket a time falls into."""
    return F.expr(f"cast(div(pmod(unix_micros(`{col_name}`), {width_us}) * {_CELLS}, {width_us}) as int)")


def _cuts(rows: DataFrame, keys: Sequence[str], width_us: int, most_rows: int) -> DataFrame:
    """Cells before which a busy bucket is cut, so that a piece holds about ``most_rows`` rows.

    Counts come from one time in 64, picked by hash, so they are the same whenever they are
    taken.  Only the busiest buckets are listed: any other holds less than one row in
    ``_MOST_CUT``, and the list is small enough to broadcast whatever the input.
    """
    share = max(1, min(64, most_rows // 1000))
    sample = rows.where(F.pmod(F.xxhash64(*keys, _T), F.lit(share)) == 0)
    cells = sample.groupBy(*keys, _B, _cell_of(_T, width_us).alias("cell")).agg(F.count("*").alias("n"))
    most = F.lit(max(1, most_rows // share)).cast("long")
    busy = cells.groupBy(*keys, _B).agg(F.sum("n").alias("rows"), F.sort_array(F.collect_list(F.struct("cell", "n"))).alias("cells"))
    busy = busy.where(F.col("rows") > most).orderBy(F.desc("rows"), *keys, _B).limit(_MOST_CUT)
    start = F.struct(F.lit(0).cast("long").alias("n"), F.array().cast("array<int>").alias("cuts"))
    fill = lambda piece, cell: F.when(
        (piece.n > 0) & (piece.n + cell.n > most), F.struct(cell.n.alias("n"), F.concat(piece.cuts, F.array(cell.cell)).alias("cuts"))
    ).otherwise(F.struct((piece.n + cell.n).alias("n"), piece.cuts.alias("cuts")))
    return busy.select(*keys, _B, F.aggregate("cells", start, fill, lambda piece: piece.cuts).alias(_CUTS))


def _cut(rows: DataFrame, cuts: DataFrame, keys: Sequence[str], width_us: int) -> DataFrame:
    """Number the piece of its bucket that each row falls into; 0 in buckets that aren't cut."""
    cell = _cell_of(_T, width_us)
    piece = F.coalesce(F.size(F.filter(_CUTS, lambda cut: cut <= cell)), F.lit(0)).alias(_PIECE)
    return rows.join(F.broadcast(cuts), [*keys, _B], "left").select(*rows.columns, piece)


@dataclass(eq=False)
class AsOfSource:
    """One history table of a multi-source as-of join.

    ``features`` maps history columns to output names; ``matched_flag``
    names an optional boolean output saying whether a row was found.
    """

    history: DataFrame
    features: Mapping[str, str]
    ttl: timedelta | None = timedelta(days=1)
    timestamp: str = "event_timestamp"
    created: str | None = "created"
    matched_flag: str | None = None


def point_in_time_join(
    spine: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] | Mapping[str, str],
    ttl: timedelta | None = timedelta(days=1),
    spine_ts: str = "event_timestamp",
    history_ts: str = "event_timestamp",
    created: str | None = "created",
    bucket: timedelta | None = None,
    matched_flag: str | None = None,
    most_rows: int = 200_000,
) -> DataFrame:
    """Left as-of join of ``history`` onto ``spine``.

    ``features`` lists history columns to fetch, or maps history column to
    output column name.  Output: the spine's columns, then the features
    (and, if ``matched_flag`` is given, a boolean column saying whether a
    history row was found).  ``ttl=None`` removes the lower time bound.
    """
    fmap = dict(features) if isinstance(features, Mapping) else {f: f for f in features}
    source = AsOfSource(history, fmap, ttl, history_ts, created, matched_flag)
    return point_in_time_join_many(spine, keys, [source], spine_ts, bucket, most_rows)


def point_in_time_join_many(
    spine: DataFrame,
    keys: Sequence[str],
    sources: Sequence[AsOfSource],
    spine_ts: str = "event_timestamp",
    bucket: timedelta | None = None,
    most_rows: int = 200_000,
) -> DataFrame:
    """As-of join of several history tables with the same keys in one pass.

    Every source keeps its own winning row and time-to-live; they share the
    shuffle of the spine, the bucketed window and the carry-in step.  The
    bucket width defaults to the smallest of the sources' defaults.  A key's bucket
    with more than ``most_rows`` rows is spread over several tasks; rows of one key and
    instant stay together.
    """
    keys = list(keys)
    outputs = [dst for s in sources for dst in s.features.values()]
    outputs += [s.matched_flag for s in sources if s.matched_flag]
    clash = (set(outputs) & set(spine.columns)) | {o for o in outputs if outputs.count(o) > 1}
    if clash:
        raise ValueError(f"output names clash with the spine or each other: {sorted(clash)}")
    width = bucket or min(default_bucket(s.ttl) for s in sources)
    width_us = width // timedelta(microseconds=1)
    if width_us <= 0:
        raise ValueError("bucket width must be positive")

    key_types = {f.name: f.dataType for f in spine.schema.fields if f.name in keys}
    rows = [f"{_ROW}{i}" for i in range(len(sources))]
    hists = []
    for s, row in zip(sources, rows):
        payload = [F.col(s.timestamp).alias(_TS)]
        payload.append((F.col(s.created) if s.created else F.lit(None).cast("timestamp")).alias(_CREATED))
        payload += [F.col(c) for c in s.history.columns if c not in {*keys, s.timestamp, s.created}]
        hists.append(
            s.history.where(_all_not_null([*keys, s.timestamp])).select(
                *[F.col(k).cast(key_types[k]).alias(k) for k in keys],
                F.col(s.timestamp).alias(_T),
                _bucket_of(s.timestamp, width_us).alias(_B),
                F.lit(0).alias(_SIDE),
                F.struct(*payload).alias(row),
            )
        )
    row_types = {row: h.schema[row].dataType for row, h in zip(rows, hists)}
    history = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), hists)

    matchable = _all_not_null([*keys, spine_ts])
    left = spine.where(matchable).withColumns(
        {
            _T: F.col(spine_ts),
            _B: _bucket_of(spine_ts, width_us),
            _SIDE: F.lit(1),
            **{row: F.lit(None).cast(t) for row, t in row_types.items()},
        }
    )
    times = [r.select(*keys, _T, _B) for r in (left, history)]
    cuts = _cuts(times[0].unionByName(times[1]), keys, width_us, most_rows)
    left, history = _cut(left, cuts, keys, width_us), _cut(history, cuts, keys, width_us)
    part = [*keys, _B, _PIECE]

    # 1. Newest match of every source inside the spine row's own bucket.  A
    # source's rows sort by their own payload; other sources' rows hold NULL
    # there and sort first, so they never hide a match.
    union = left.unionByName(history, allowMissingColumns=True)
    carry = Window.partitionBy(*part).orderBy(_T, _SIDE, *rows).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inside = (
        union.withColumns({f"{_IN}{i}": F.last(row, ignorenulls=True).over(carry) for i, row in enumerate(rows)})
        .where(F.col(_SIDE) == 1)
        .drop(*rows, _SIDE, _T)
    )

    # 2. Newest history row of every source before the spine row's bucket.
    per_bucket = history.groupBy(*part).agg(*[F.max(row).alias(row) for row in rows]).withColumn(_SIDE, F.lit(1))
    wanted = left.select(*part).distinct().withColumns(
        {_SIDE: F.lit(0), **{row: F.lit(None).cast(t) for row, t in row_types.items()}}
    )
    before = Window.partitionBy(*keys).orderBy(_B, _PIECE, _SIDE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = (
        wanted.unionByName(per_bucket)
        .withColumns({f"{_CARRY}{i}": F.last(row, ignorenulls=True).over(before) for i, row in enumerate(rows)})
        .where(F.col(_SIDE) == 0)
        .select(*part, *[f"{_CARRY}{i}" for i in range(len(rows))])
    )

    # 3. Pick per source, then apply its time-to-live.
    joined = inside.join(earlier, on=part, how="left")
    cols = [F.col(c) for c in spine.columns]
    empty = [F.col(c) for c in spine.columns]
    for i, s in enumerate(sources):
        winner = F.coalesce(F.col(f"{_IN}{i}"), F.col(f"{_CARRY}{i}"))
        if s.ttl is not None:
            age = F.unix_micros(spine_ts) - F.unix_micros(winner[_TS])  # a day is 24 hours in any time zone
            winner = F.when(age <= s.ttl // timedelta(microseconds=1), winner)
        types = {f.name: f.dataType for f in s.history.schema.fields}
        inner = {s.timestamp: _TS, s.created: _CREATED}
        cols += [winner[inner.get(src, src)].alias(dst) for src, dst in s.features.items()]
        empty += [F.lit(None).cast(types[src]).alias(dst) for src, dst in s.features.items()]
        if s.matched_flag:
            cols.append(winner.isNotNull().alias(s.matched_flag))
            empty.append(F.lit(False).alias(s.matched_flag))
    matched = joined.select(*cols)
    unmatched = spine.where(~matchable).select(*empty)
    return matched.unionByName(unmatched)
