"""Ready-made reports over a warehouse folder.

Each report is a function of ``(spark, root)`` that reads the tables under
``root`` and returns a lazy DataFrame. Where a report's result can be stated
in plain SQL, a reference query of the same name sits beside it as a ``.sql``
file (see :func:`reference_sql`); the test-suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for report ``name``, written against the raw tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all reports that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
