"""Expected results in SQL (DuckDB dialect): what the batch queries return.

Each ``<name>.sql`` file is the final SELECT of one query; it reads the
shared views ``clean``, ``features``, ``current_features``,
``requirements_one`` and ``captures`` defined by the ``base_*.sql`` files, over tables
registered under their stored names.  Tests run these statements in
DuckDB and compare them with the Spark queries.
"""

from importlib import resources

BASES = ("clean", "features", "current_features", "requirements_one", "captures")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("base_")
    )


def expected_sql(name: str) -> str:
    """The complete statement for ``name``: shared views as CTEs, then its SELECT."""
    ctes = ",\n".join(f"{b} AS (\n{_read('base_' + b).strip()}\n)" for b in BASES)
    body = _read(name).strip()
    if body[:5].upper() == "WITH ":
        # The query's own CTEs follow the shared ones.
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
