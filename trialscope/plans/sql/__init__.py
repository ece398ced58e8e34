"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file is a statement over the input tables registered as
views named ``trial_extract``, ``condition_map`` and ``registry_pages``.
A shared prefix, ``pages.sql``, defines the landing of result pages. A file
whose first line is ``-- uses: <prefix>`` is appended to that prefix. Tests compare each
query with its statement.
"""

from __future__ import annotations

from importlib import resources

_PREFIX_MARK = "-- uses: "
PREFIXES = ("pages",)


def statement(name: str) -> str:
    """The complete reference statement of query ``name``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if text.startswith(_PREFIX_MARK):
        first, _, rest = text.partition("\n")
        prefix_name = first[len(_PREFIX_MARK):].strip()
        prefix = resources.files(__package__).joinpath(f"{prefix_name}.sql").read_text(encoding="utf-8")
        return prefix.rstrip() + "\n" + rest.lstrip("\n")
    return text


def reference_statements() -> dict[str, str]:
    """Every reference statement, by query name."""
    names = sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] not in PREFIXES
    )
    return {n: statement(n) for n in names}
