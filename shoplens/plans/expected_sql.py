"""DuckDB statements that state what each batch job returns.

They run over views named like the tables (``user_behavior``,
``order_events``, ...) and are written the obvious way (copying rows into
every window, recursive walks, correlated sub-queries), so they serve as an
independent check of the Spark plans on small data, not as a way to run the
jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have a expected-result statement."""
    folder = resources.files("shoplens.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The expected-result statement of job ``name``."""
    text = (resources.files("shoplens.plans") / "sql" / f"{name}.sql").read_text()
    for part in ("reconcile_payments", "raw_log_rejects"):
        if f"{{{part}}}" in text:
            text = text.replace(f"{{{part}}}", statement(part))
    return text


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
