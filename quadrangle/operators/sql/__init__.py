"""DuckDB SQL that states, in the direct row-by-row form, what each query returns.

The tables are registered as views under their own names.  The tests run
each statement next to the Spark query and compare the two results, which
checks the rewrites (aggregate-then-join, audience keys) against the
obvious formulation.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
