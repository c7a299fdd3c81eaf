"""End-to-end jobs: each takes a Spark session and a data folder.

Some jobs come with a plain-SQL statement of what they return, kept as a
``.sql`` file beside the job's module; :func:`statement_sql` loads one.
"""

from importlib import resources


# Shared bodies a statement can include by writing {name} where a subquery goes.
SHARED = ("repair_failed_reports", "checked_file_lines", "checked_app_reports")


def _read(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text()


def statement_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns, shared bodies included."""
    text = _read(name)
    for shared in SHARED:
        text = text.replace("{" + shared + "}", _read(shared))
    return text
