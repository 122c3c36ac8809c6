"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PLAN_MODULES = (
    "trends",
    "quality",
    "donors",
    "retention",
    "histories",
    "snapshots",
    "feeds",
    "streams",
    "reports",
    "estimates",
    "extracts",
    "summaries",
    "conversions",
)


@dataclass(frozen=True)
class Plan:
    """A plan function and its optional reference SQL query."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The plan's one-line summary, taken from its docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def all_plans() -> dict[str, Plan]:
    """Return a ``Plan`` for each public function defined in the plan modules, keyed by function name."""
    return {
        name: Plan(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in (
            import_module(f"{__package__}.{module_name}")
            for module_name in _PLAN_MODULES
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
