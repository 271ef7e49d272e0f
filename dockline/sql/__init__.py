"""Reference SQL for the ingest jobs, in DuckDB's dialect.

Each ``<name>.sql`` file states one model or report as a single SELECT over
the raw tables or over earlier models by name. :func:`reference_sql` inlines a
query's dependencies as common table expressions, so the result runs against
the raw tables alone. The test suite runs it with DuckDB over the same Parquet
inputs and compares the rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent

# What each statement reads besides the raw tables, in no particular order.
DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "land_weather": (),
    "stg_weather": ("land_weather",),
    "select_archives": (),
    "pending_archives": ("select_archives",),
    "check_archive_members": ("pending_archives",),
    "landing_month_coverage": ("select_archives",),
    "merge_weather_fetches": (),
    "flatten_weather_payloads": (),
    "route_by_header": ("pending_archives",),
    "land_trip_archives": ("route_by_header",),
    "header_layout_audit": (),
    "raw_cast_audit": (),
}


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS_ON.get(name, ()):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def reference_sql(name: str) -> str:
    """The statement for ``name`` with everything it reads inlined as CTEs."""
    chain = _order(name, [])
    deps = chain[:-1]
    if not deps:
        return statement(name)
    ctes = ",\n".join(f"{d} as (\n{statement(d)}\n)" for d in deps)
    return f"with {ctes}\nselect * from (\n{statement(name)}\n)"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
