"""Feature catalog: entities, stored views, on-demand views and services.

A stored view is a typed projection of a keyed history table with a
time-to-live.  An on-demand view is a row-wise function of stored features
and request-time values, given as Spark column expressions.  A service is a
named bundle of whole views or feature subsets.  ``EXAMPLE_CATALOG`` holds
the driver catalog the demo jobs serve.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column

from txlab.functions.derived import efficiency_metrics, performance_metrics, request_features


@dataclass(frozen=True)
class FeatureView:
    """A typed, keyed projection of a history source.

    ``source`` names a history table handed to retrieval at run time.
    """

    name: str
    source: str
    entities: tuple[str, ...]
    schema: tuple[tuple[str, str], ...]
    ttl: timedelta | None = timedelta(days=1)
    timestamp_field: str = "event_timestamp"
    created_field: str | None = "created"
    online: bool = True

    @property
    def features(self) -> list[str]:
        return [name for name, _ in self.schema]

    def dtype(self, feature: str) -> str:
        return dict(self.schema)[feature]


@dataclass(frozen=True)
class OnDemandView:
    """Row-wise derived features.

    ``inputs`` maps each bare input name to a ``view:feature`` reference;
    ``request`` lists columns the spine or request rows must carry.
    ``transform`` takes bare input names to columns and returns output
    columns by name.
    """

    name: str
    inputs: tuple[tuple[str, str], ...]
    request: tuple[str, ...]
    schema: tuple[tuple[str, str], ...]
    transform: Callable[[Mapping[str, Column]], Mapping[str, Column]]

    @property
    def features(self) -> list[str]:
        return [name for name, _ in self.schema]


@dataclass(frozen=True)
class FeatureService:
    """Named selection: ``(view name, features or None for all)`` pairs."""

    name: str
    projections: tuple[tuple[str, tuple[str, ...] | None], ...]
    logged: bool = False


@dataclass
class Catalog:
    views: dict[str, FeatureView] = field(default_factory=dict)
    on_demand: dict[str, OnDemandView] = field(default_factory=dict)
    services: dict[str, FeatureService] = field(default_factory=dict)

    def add(self, *items) -> Catalog:
        for item in items:
            target = {
                FeatureView: self.views,
                OnDemandView: self.on_demand,
                FeatureService: self.services,
            }[type(item)]
            target[item.name] = item
        return self

    def view_features(self, name: str) -> list[str]:
        if name in self.views:
            return self.views[name].features
        if name in self.on_demand:
            return self.on_demand[name].features
        raise KeyError(f"unknown view {name!r}")

    def service_refs(self, name: str) -> list[str]:
        """The ``view:feature`` references a service stands for, in order."""
        service = self.services[name]
        refs = []
        for view, feats in service.projections:
            for feat in feats if feats is not None else self.view_features(view):
                refs.append(f"{view}:{feat}")
        return refs


# ---------------------------------------------------------------------------
# The example driver catalog.

DRIVER_KEYS = ("driver_id",)
HOURLY_SCHEMA = (("conv_rate", "float"), ("acc_rate", "float"), ("avg_daily_trips", "bigint"))
ONE_DAY = timedelta(days=1)
# Request-time values of the conversion-rate transformation.
REQUEST_VALUES = ("val_to_add", "val_to_add_2")

driver_hourly_stats = FeatureView(
    name="driver_hourly_stats",
    source="driver_stats",
    entities=DRIVER_KEYS,
    schema=HOURLY_SCHEMA,
    ttl=ONE_DAY,
)
driver_hourly_stats_fresh = FeatureView(
    name="driver_hourly_stats_fresh",
    source="driver_stats_fresh",
    entities=DRIVER_KEYS,
    schema=HOURLY_SCHEMA,
    ttl=ONE_DAY,
)
driver_quality_stats = FeatureView(
    name="driver_quality_stats",
    source="driver_stats",
    entities=DRIVER_KEYS,
    schema=(("conv_rate", "float"), ("acc_rate", "float")),
    ttl=ONE_DAY,
)
driver_activity_stats = FeatureView(
    name="driver_activity_stats",
    source="driver_stats",
    entities=DRIVER_KEYS,
    schema=(("avg_daily_trips", "bigint"),),
    ttl=ONE_DAY,
)


def _conv_rate_transform(cols: Mapping[str, Column]) -> Mapping[str, Column]:
    return request_features(cols["conv_rate"], cols["val_to_add"], cols["val_to_add_2"])


def _performance_transform(cols: Mapping[str, Column]) -> Mapping[str, Column]:
    return performance_metrics(cols["conv_rate"], cols["acc_rate"], cols["avg_daily_trips"])


def _efficiency_transform(cols: Mapping[str, Column]) -> Mapping[str, Column]:
    return efficiency_metrics(cols["conv_rate"], cols["acc_rate"], cols["avg_daily_trips"])


transformed_conv_rate = OnDemandView(
    name="transformed_conv_rate",
    inputs=(("conv_rate", "driver_hourly_stats:conv_rate"),),
    request=REQUEST_VALUES,
    schema=(("conv_rate_plus_val1", "double"), ("conv_rate_plus_val2", "double")),
    transform=_conv_rate_transform,
)
transformed_conv_rate_fresh = OnDemandView(
    name="transformed_conv_rate_fresh",
    inputs=(("conv_rate", "driver_hourly_stats_fresh:conv_rate"),),
    request=REQUEST_VALUES,
    schema=(("conv_rate_plus_val1", "double"), ("conv_rate_plus_val2", "double")),
    transform=_conv_rate_transform,
)
driver_performance_metrics = OnDemandView(
    name="driver_performance_metrics",
    inputs=(
        ("conv_rate", "driver_hourly_stats:conv_rate"),
        ("acc_rate", "driver_hourly_stats:acc_rate"),
        ("avg_daily_trips", "driver_hourly_stats:avg_daily_trips"),
    ),
    request=(),
    schema=(("combined_rating", "double"), ("performance_score", "double")),
    transform=_performance_transform,
)
realtime_driver_metrics = OnDemandView(
    name="realtime_driver_metrics",
    inputs=(
        ("conv_rate", "driver_quality_stats:conv_rate"),
        ("acc_rate", "driver_quality_stats:acc_rate"),
        ("avg_daily_trips", "driver_activity_stats:avg_daily_trips"),
    ),
    request=(),
    schema=(("quality_index", "double"), ("efficiency_score", "double")),
    transform=_efficiency_transform,
)

EXAMPLE_CATALOG = Catalog().add(
    driver_hourly_stats,
    driver_hourly_stats_fresh,
    driver_quality_stats,
    driver_activity_stats,
    transformed_conv_rate,
    transformed_conv_rate_fresh,
    driver_performance_metrics,
    realtime_driver_metrics,
    FeatureService(
        "driver_activity_v1",
        (("driver_hourly_stats", ("conv_rate",)), ("transformed_conv_rate", None)),
        logged=True,
    ),
    FeatureService("driver_activity_v2", (("driver_hourly_stats", None), ("transformed_conv_rate", None))),
    FeatureService(
        "driver_activity_v3",
        (("driver_hourly_stats_fresh", None), ("transformed_conv_rate_fresh", None)),
    ),
    FeatureService(
        "driver_activity_v4", (("driver_hourly_stats", None), ("driver_performance_metrics", None))
    ),
    FeatureService(
        "driver_activity_v5",
        (
            ("driver_quality_stats", None),
            ("driver_activity_stats", None),
            ("realtime_driver_metrics", None),
        ),
    ),
)
