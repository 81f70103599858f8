"""Reference SQL (DuckDB dialect) stating what some jobs return, used to
test them against an independent engine over the same raw tables.

Each ``sql/<name>.sql`` file states one job's result; ``{current_orders}``
and ``{clean_events}`` expand to the shared definitions of the current
order and the deduplicated event.
"""

from __future__ import annotations

from importlib import resources

_SHARED = {"current_orders": "_current_orders.sql", "clean_events": "_clean_events.sql"}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", name).read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(l for l in text.splitlines() if not l.lstrip().startswith("--"))


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    shared = {k: _strip_comments(_read(v)).strip() for k, v in _SHARED.items()}
    out = {}
    for entry in resources.files(__package__).joinpath("sql").iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = entry.read_text().format(**shared)
    return dict(sorted(out.items()))
