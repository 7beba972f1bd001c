"""Helpers for creating a Spark session, running concurrent actions and scoping SQL settings."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One run generates more classes than the default cache holds, and recompiling them costs seconds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For each overridden setting: its original value, followed by the value of each active scope.
_SCOPES: dict[tuple[SparkSession, str], dict[object, str | int | None]] = {}
_SCOPES_LOCK = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults. Master, memory and directories come from the cluster config."""
    return (
        SparkSession.builder.appName("assayline")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override SQL settings within a block and restore the previous values on exit.

    Scopes may overlap across threads: the latest active one takes precedence, and the last to exit restores the
    original value.
    """
    scope = object()
    try:
        with _SCOPES_LOCK:
            for key, value in settings.items():
                _SCOPES.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                    scope
                ] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _SCOPES_LOCK:
            for key in (
                key for key in settings if scope in _SCOPES.get((spark, key), ())
            ):
                del _SCOPES[spark, key][scope]
                *earlier_values, value = _SCOPES[spark, key].values()
                if not earlier_values:
                    del _SCOPES[spark, key]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
