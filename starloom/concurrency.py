"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


class LazyTables:
    """Thread-safe cache of named tables, each built once on first access."""

    def __init__(self, spark: SparkSession, build: Callable[[str], DataFrame]) -> None:
        self.spark = spark
        self._build = build
        self._tables: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Return the named table, building it on first access."""
        with self._locks.setdefault(name, Lock()):
            if name not in self._tables:
                self._tables[name] = self._build(name)
        return self._tables[name]

    def several(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the named tables, building any missing ones concurrently."""
        return run_for_each(self.spark, names, self.table)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent actions concurrently so that small ones don't leave the cluster idle.

    Each inherits the caller's job group and context. All finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def run_for_each(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run `action(name)` concurrently for each name and return the results by name."""
    return run_concurrently(spark, {name: partial(action, name) for name in names})
