"""Feature retrieval: resolve ``view:feature`` names into one Catalyst plan.

Historical retrieval runs one as-of pass per set of entity keys: every
distinct history source (views sharing a source, keys and time-to-live share
one winning row) joins in that same pass.  On-demand features are then added
as column expressions and the requested names projected.  Online retrieval and batch scoring use the
newest row per key instead: a left equi-join against a snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlab.operators.asof import AsOfSource, point_in_time_join_many
from txlab.operators.latest import newest_per_key
from txlab.plans.catalog import EXAMPLE_CATALOG, Catalog, FeatureView


@dataclass(frozen=True)
class _Group:
    source: str
    entities: tuple[str, ...]
    ttl: timedelta | None
    timestamp_field: str
    created_field: str | None


@dataclass
class _Resolved:
    outputs: list[tuple[str, str, str]]  # (output name, view, feature)
    groups: dict[_Group, list[str]]  # features fetched per source group
    internal: dict[tuple[str, str], str]  # (stored view, feature) -> column
    request: list[str]


def _split_ref(ref: str) -> tuple[str, str]:
    if ":" not in ref:
        raise ValueError(f"feature reference {ref!r} is not of the form view:feature")
    view, feat = ref.split(":", 1)
    return view, feat


def resolve(refs: Sequence[str], catalog: Catalog, full_feature_names: bool = False) -> _Resolved:
    """Work out which stored features to fetch and what to output."""
    outputs, stored = [], []
    request: list[str] = []
    for ref in refs:
        view, feat = _split_ref(ref)
        if view in catalog.views:
            if feat not in catalog.views[view].features:
                raise KeyError(f"{view!r} has no feature {feat!r}")
            stored.append((view, feat))
        elif view in catalog.on_demand:
            odv = catalog.on_demand[view]
            if feat not in odv.features:
                raise KeyError(f"{view!r} has no feature {feat!r}")
            stored += [_split_ref(r) for _, r in odv.inputs]
            request += [c for c in odv.request if c not in request]
        else:
            raise KeyError(f"unknown view {view!r}")
        name = f"{view}__{feat}" if full_feature_names else feat
        outputs.append((name, view, feat))
    names = [o[0] for o in outputs]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(
            f"feature names {dupes} are requested more than once; ask for view-qualified names"
        )
    groups: dict[_Group, list[str]] = {}
    internal = {}
    for view, feat in stored:
        fv: FeatureView = catalog.views[view]
        g = _Group(fv.source, fv.entities, fv.ttl, fv.timestamp_field, fv.created_field)
        feats = groups.setdefault(g, [])
        if feat not in feats:
            feats.append(feat)
        internal[(view, feat)] = _internal(list(groups).index(g), feat)
    return _Resolved(outputs, groups, internal, request)


def _internal(group_index: int, feat: str) -> str:
    return f"__fs{group_index}__{feat}"


def _finish(base: DataFrame, base_cols: Sequence[str], res: _Resolved, catalog: Catalog) -> DataFrame:
    """Add on-demand features and project the requested outputs."""
    cols = []
    derived: dict[str, Mapping[str, Column]] = {}
    for name, view, feat in res.outputs:
        if view in catalog.views:
            fv = catalog.views[view]
            cols.append(F.col(res.internal[(view, feat)]).cast(fv.dtype(feat)).alias(name))
            continue
        odv = catalog.on_demand[view]
        if view not in derived:
            inputs = {bare: F.col(res.internal[_split_ref(ref)]) for bare, ref in odv.inputs}
            inputs.update({c: F.col(c) for c in odv.request})
            derived[view] = odv.transform(inputs)
        cols.append(derived[view][feat].cast(dict(odv.schema)[feat]).alias(name))
    return base.select(*[F.col(c) for c in base_cols], *cols)


def historical_features(
    spine: DataFrame,
    refs: Sequence[str],
    sources: Mapping[str, DataFrame],
    catalog: Catalog = EXAMPLE_CATALOG,
    full_feature_names: bool = False,
    spine_ts: str = "event_timestamp",
    bucket: timedelta | None = None,
) -> DataFrame:
    """Point-in-time retrieval of ``refs`` for every spine row.

    ``sources`` maps each history source name used by the views to its
    DataFrame.  The spine's columns pass through unchanged, then come the
    requested features in request order.
    """
    res = resolve(refs, catalog, full_feature_names)
    missing = [c for c in res.request if c not in spine.columns]
    if missing:
        raise ValueError(f"spine lacks request columns {missing}")
    out = spine
    by_keys: dict[tuple[str, ...], list[AsOfSource]] = {}
    for i, (g, feats) in enumerate(res.groups.items()):
        source = AsOfSource(
            sources[g.source], {f: _internal(i, f) for f in feats}, g.ttl, g.timestamp_field, g.created_field
        )
        by_keys.setdefault(g.entities, []).append(source)
    for entities, group in by_keys.items():
        out = point_in_time_join_many(out, list(entities), group, spine_ts=spine_ts, bucket=bucket)
    return _finish(out, spine.columns, res, catalog)


def snapshot(
    history: DataFrame,
    view: FeatureView,
    end: datetime | None = None,
    start: datetime | None = None,
) -> DataFrame:
    """Newest history row per key with ``start <= event time <= end``.

    Columns: keys, event time, created time, then the view's features.
    """
    ts = view.timestamp_field
    cols = [*view.entities, ts] + ([view.created_field] if view.created_field else []) + view.features
    rows = history.select(*cols)
    if end is not None:
        rows = rows.where(F.col(ts) <= F.lit(end))
    if start is not None:
        rows = rows.where(F.col(ts) >= F.lit(start))
    rows = rows.where(F.col(ts).isNotNull())
    order = [ts] + ([view.created_field] if view.created_field else [])
    return newest_per_key(rows, list(view.entities), order)


def left_lookup(requests: DataFrame, table: DataFrame, keys: Sequence[str], cols: Mapping[str, Column]) -> DataFrame:
    """Left equi-join adding ``cols`` (computed over ``table``) to every request row.

    ``table`` has at most one row per key.  Requests with a NULL key skip
    the join, so they cannot pile up in one shuffle partition.
    """
    keys = list(keys)
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    key_types = {f.name: f.dataType for f in requests.schema.fields if f.name in keys}
    right = table.select(*[F.col(k).cast(key_types[k]).alias(k) for k in keys], *[c.alias(n) for n, c in cols.items()])
    hit = requests.where(ok).join(right, on=keys, how="left").select(*requests.columns, *cols)
    rtypes = {f.name: f.dataType for f in right.schema.fields}
    miss = requests.where(~ok).select(*requests.columns, *[F.lit(None).cast(rtypes[n]).alias(n) for n in cols])
    return hit.unionByName(miss)


def online_features(
    requests: DataFrame,
    refs: Sequence[str],
    snapshots: Mapping[str, DataFrame],
    catalog: Catalog = EXAMPLE_CATALOG,
    full_feature_names: bool = False,
    at: datetime | None = None,
) -> DataFrame:
    """Add the newest features to request rows, as a bulk join.

    ``snapshots`` maps each source name to its newest-row-per-key table.
    With ``at`` a snapshot row older than ``at - ttl`` is hidden (features
    NULL), as an online store expires values.
    """
    res = resolve(refs, catalog, full_feature_names)
    missing = [c for c in res.request if c not in requests.columns]
    if missing:
        raise ValueError(f"requests lack columns {missing}")
    out = requests
    for i, (g, feats) in enumerate(res.groups.items()):
        snap = snapshots[g.source]
        fresh = F.lit(True)
        if at is not None and g.ttl is not None:
            fresh = (F.col(g.timestamp_field) >= F.lit(at - g.ttl)) & (F.col(g.timestamp_field) <= F.lit(at))
        cols = {_internal(i, f): F.when(fresh, F.col(f)) for f in feats}
        out = left_lookup(out, snap, g.entities, cols)
    return _finish(out, requests.columns, res, catalog)


def features_as_of(
    spine: DataFrame,
    refs: Sequence[str],
    sources: Mapping[str, DataFrame],
    at: datetime,
    catalog: Catalog = EXAMPLE_CATALOG,
    full_feature_names: bool = False,
    spine_ts: str = "event_timestamp",
) -> DataFrame:
    """Batch scoring: every spine row is looked up at the same instant ``at``.

    One instant means no as-of join is needed: the history inside
    ``[at - ttl, at]`` is reduced to its newest row per key, then joined.
    """
    res = resolve(refs, catalog, full_feature_names)
    rows = spine.withColumn(spine_ts, F.lit(at).cast("timestamp"))
    snaps = {}
    for source in {g.source for g in res.groups}:
        groups = [g for g in res.groups if g.source == source]
        ttls = [g.ttl for g in groups]
        start = None if any(t is None for t in ttls) else at - max(ttls)
        snaps[source] = _snapshot_all(sources[source], groups[0], at, start)
    return online_features(rows, refs, snaps, catalog, full_feature_names, at=at)


def _snapshot_all(history: DataFrame, g: _Group, end: datetime, start: datetime | None) -> DataFrame:
    """Newest row per key in ``[start, end]``, keeping every history column."""
    ts = g.timestamp_field
    rows = history.where(F.col(ts).isNotNull() & (F.col(ts) <= F.lit(end)))
    if start is not None:
        rows = rows.where(F.col(ts) >= F.lit(start))
    order = [ts] + ([g.created_field] if g.created_field else [])
    return newest_per_key(rows, list(g.entities), order)


def lookup_latest(
    requests: DataFrame,
    snapshots: Mapping[str, DataFrame],
    refs: Sequence[str],
    catalog: Catalog = EXAMPLE_CATALOG,
    at: datetime | None = None,
) -> DataFrame:
    """Add the newest features and derived features to request rows (a bulk join)."""
    return online_features(requests, refs, snapshots, catalog, at=at)


def feature_view(history: DataFrame, view: FeatureView) -> DataFrame:
    """Project a history table onto the view's keys, timestamps and typed features."""
    cols = [F.col(k) for k in view.entities] + [F.col(view.timestamp_field)]
    if view.created_field:
        cols.append(F.col(view.created_field))
    cols += [F.col(name).cast(dtype).alias(name) for name, dtype in view.schema]
    return history.select(*cols)


def feature_service(
    spine: DataFrame,
    service: str,
    sources: Mapping[str, DataFrame],
    catalog: Catalog = EXAMPLE_CATALOG,
    full_feature_names: bool = False,
) -> DataFrame:
    """Historical retrieval of every feature a named service bundles."""
    return historical_features(spine, catalog.service_refs(service), sources, catalog, full_feature_names)
