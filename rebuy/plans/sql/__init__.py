"""DuckDB SQL that restates what a job returns, one ``<job>.sql`` file per job.

Each statement reads the warehouse tables as views named after the tables and
computes the job's result the plain, single-machine way: no partitioning, no
pre-aggregation, correlated subqueries where they read naturally.  They are
an independent statement of each job's rules, used to check the Spark jobs on
sample warehouses.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def statement(job: str) -> str:
    """The SQL restating ``job``'s result."""
    return (_HERE / f"{job}.sql").read_text()


def statements() -> dict[str, str]:
    """Every job that has a restating statement, by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
