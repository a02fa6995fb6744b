"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Each ``<job>.sql`` file is one statement over views named like the landed
tables.  Shared common table expressions live in ``fragments/`` and are
spliced in where a file says ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _read(relative: str) -> str:
    return resources.files(__name__).joinpath(relative).read_text(encoding="utf-8")


def load_sql(name: str) -> str:
    """The expected-result SQL of job ``name`` with its fragments spliced in."""

    def splice(text: str, depth: int = 0) -> str:
        if depth > 8:
            raise ValueError("fragments nest too deeply")
        return _PLACEHOLDER.sub(
            lambda m: splice(_read(f"fragments/{m.group(1)}.sql").strip(), depth + 1), text
        )

    return splice(_read(f"{name}.sql")).strip().rstrip(";")


def available() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    root = resources.files(__name__)
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))
