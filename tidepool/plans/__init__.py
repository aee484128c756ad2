"""Ready-made jobs over a folder of tables.

Each job is a function ``(spark, base_dir) -> DataFrame``: it reads the tables it needs
from ``base_dir``, runs the operators with their documented defaults, performs the
writes the job is responsible for (partitions, versions, exports) under the session's
shared work folder, and returns the resulting rows.

Where a job's result can be stated in SQL, a ``<job>.sql`` file next to these modules
states it over views named after the tables; ``reference_sql`` loads it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns, over views named after the tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
