"""Platform of a hit: app name first, else the device custom dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dimension_entries(custom_dimensions: Column, index: int) -> Column:
    """The custom dimension elements carrying ``index``."""
    return F.filter(custom_dimensions, lambda d: d["index"] == F.lit(index))


def custom_dimension(custom_dimensions: Column, index: int = 1) -> Column:
    """Value of the dimension with ``index``; NULL when absent; fails when it is repeated.

    The dimension is a single value by definition, so two matching elements are an
    error rather than a choice.
    """
    entries = dimension_entries(custom_dimensions, index)
    return F.when(
        F.size(entries) > F.lit(1),
        F.raise_error(F.lit(f"custom dimension {index} appears more than once on one hit")),
    ).otherwise(F.get(entries, 0)["value"])


def device_value(app_name: Column, custom_dimensions: Column, app_platforms: dict[str, str], index: int = 1) -> Column:
    """The device dimension, read only for hits that are not recognised app hits.

    The guard sits inside the expression, so a repeated dimension on an app hit
    never raises however Spark orders the evaluation.
    """
    return F.when(app_name.isin(list(app_platforms)), F.lit(None).cast("string")).otherwise(
        custom_dimension(custom_dimensions, index)
    )


def classify_platform(
    app_name: Column,
    custom_dimensions: Column,
    app_platforms: dict[str, str],
    device_platforms: tuple[tuple[str, tuple[str, ...]], ...],
    index: int = 1,
) -> Column:
    """First match wins: app names, then device values; NULL when nothing matches."""
    expr = None
    for name, platform in app_platforms.items():
        cond = app_name == F.lit(name)
        expr = F.when(cond, F.lit(platform)) if expr is None else expr.when(cond, F.lit(platform))
    device = device_value(app_name, custom_dimensions, app_platforms, index)
    for platform, values in device_platforms:
        cond = device.isin(list(values))
        expr = F.when(cond, F.lit(platform)) if expr is None else expr.when(cond, F.lit(platform))
    return expr
