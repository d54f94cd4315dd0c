"""End-to-end jobs over a folder of the project's Parquet tables.

Each job reads the tables it needs with their declared schemas, runs one
DataFrame plan and returns the result as a DataFrame. Jobs that write (reports,
keyed tables, quarantined rows) write to new locations under the session's
shared work folder and return what they read back.

Beside the jobs lie ``.sql`` files: the same results stated as plain SQL over
views named after the tables, used to cross-check the jobs.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """Text of the SQL file ``<name>.sql`` that lies beside the jobs."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
