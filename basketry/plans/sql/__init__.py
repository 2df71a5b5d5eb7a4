"""Reference SQL, in DuckDB's dialect, stating what each report returns.

Each ``<report>.sql`` file is the body of one query.  It runs after a shared
prelude (``_prelude.sql``) that types the raw ``invoice_lines`` table the same
way :mod:`basketry.sources` does (``lines``) and applies the dashboard's
default date range (``win``).  A body either starts with ``SELECT`` or adds
further common table expressions with a leading comma.  The tests compare
each report with its SQL; reports whose answer is not unique (k-means
labels, estimates) have none.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir()
             if p.name.endswith(".sql") and not p.name.startswith("_")]
    return sorted(names)


def reference_sql(name: str) -> str:
    """Full, runnable SQL for report ``name``."""
    body = _read(name).strip()
    if body.upper().startswith("-- STANDALONE"):
        return body
    prelude = _read("_prelude").rstrip()
    return prelude + "\n" + body
