"""Registry of built-in jobs, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "loading",
    "quality",
    "panels",
    "signals",
    "windows",
    "portfolios",
    "backtests",
    "books",
    "studies",
    "models",
    "streams",
    "steps",
)


@dataclass(frozen=True)
class Job:
    """A job defined by a public function in a ``plans`` module."""

    name: str
    area: str
    run: Callable[[SparkSession, str], DataFrame]

    @property
    def sql(self) -> str | None:
        """The equivalent DuckDB SQL, if any. Imported lazily; running a job never loads it."""
        return getattr(
            import_module(f"factorloom.plans.{self.area}_sql"), self.name.upper(), None
        )

    @property
    def summary(self) -> str:
        """The first line of the job's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by area and then by definition order."""
    registry = {}
    for area in AREAS:
        module = import_module(f"factorloom.plans.{area}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                registry[name] = Job(name, area, member)
    return registry
