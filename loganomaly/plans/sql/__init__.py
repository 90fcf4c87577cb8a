"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each ``<name>.sql`` file beside this module computes what the job of the
same name returns, over the tables registered as views under their names.
The shared prelude ``_prelude.sql`` defines the typed features and the
per-batch scores every report starts from.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "_prelude.sql"


def shared_sql(name: str) -> str:
    """The text of one SQL file."""
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def sql_for(name: str) -> str:
    """The reference SQL of job ``name``, with the shared prelude inlined."""
    body = shared_sql(f"{name}.sql")
    if "{prelude}" in body:
        body = body.replace("{prelude}", shared_sql(PRELUDE))
    return body


def oracle_queries() -> dict[str, str]:
    names = sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: sql_for(n) for n in names}
