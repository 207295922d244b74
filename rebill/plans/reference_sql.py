"""Reference SQL of the jobs, for checking them with an independent engine.

Each ``sql/<job>.sql`` file states what one job returns over the base tables
registered as views under their own names, with the parameters of the
bundled data (books closed 2026-03-31, snapshot years 2019 to 2025).  The
shared views of ``sql/claim_views.sql`` are prepended as a ``WITH`` clause.

Directives on a file's first lines adapt the shared views:
``-- requested: <select>`` replaces the requested-id set,
``-- passes: 1, 2`` restricts the passes candidates are tested in, and
``-- recursive: yes`` opens the clause with ``WITH RECURSIVE``.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "rebill.plans"
_DEFAULT_REQUESTED = "SELECT DISTINCT factura_id FROM solicitudes_validacion WHERE operation = 'validate'"
_DEFAULT_PASSES = "(VALUES (1), (2), (3)) p(pass)"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    folder = resources.files(_PACKAGE).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "claim_views.sql")


def reference_sql(name: str) -> str:
    """The full SQL text of job ``name``."""
    body = _read(name)
    views = _read("claim_views")
    lines = body.splitlines()
    opening = "WITH "
    while lines and lines[0].startswith("-- "):
        directive = lines.pop(0)[3:]
        key, _, value = directive.partition(":")
        value = value.strip()
        if key == "requested":
            views = views.replace(_DEFAULT_REQUESTED, value)
        elif key == "passes":
            values = ", ".join(f"({int(v)})" for v in value.split(","))
            views = views.replace(_DEFAULT_PASSES, f"(VALUES {values}) p(pass)")
        elif key == "recursive":
            opening = "WITH RECURSIVE "
    rest = "\n".join(lines).strip()
    return opening + views.strip() + "\n" + rest + "\n"
