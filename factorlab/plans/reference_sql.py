"""Reference SQL for the jobs, written for DuckDB over the raw tables registered as views.

Each ``sql/<name>.sql`` file states what one job returns, independently of the Spark code (as-of
joins, direct truncated sums instead of blocked running sums, ``row_number`` instead of
``max_by``). Files starting with ``_`` are shared named subqueries; a first line
``--@uses a b`` names the shared subqueries a file reads. ``load_sql`` assembles one statement:
``WITH a AS (...), b AS (...) SELECT * FROM (<file body>)``. A statement kept in another folder
may use the shared subqueries of this one.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str, sql_dir: Path = SQL_DIR) -> tuple[list[str], str]:
    text = (Path(sql_dir) / f"{name}.sql").read_text()
    lines = text.splitlines()
    uses: list[str] = []
    if lines and lines[0].startswith("--@uses"):
        uses = lines[0].split()[1:]
        text = "\n".join(lines[1:])
    return uses, text.strip().rstrip(";")


def _order(name: str, seen: list[str], sql_dir: Path = SQL_DIR) -> None:
    uses, _ = _read(name, sql_dir)
    for dep in uses:
        if dep not in seen:
            _order(f"_{dep}", seen)
            seen.append(dep)


@cache
def load_sql(name: str, sql_dir: Path = SQL_DIR) -> str:
    """The complete DuckDB statement for job ``name``, read from ``sql_dir``."""
    deps: list[str] = []
    _order(name, deps, sql_dir)
    _, body = _read(name, sql_dir)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read('_' + d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available(sql_dir: Path = SQL_DIR) -> list[str]:
    """Names of the jobs that have reference SQL in ``sql_dir``."""
    return sorted(p.stem for p in Path(sql_dir).glob("*.sql") if not p.stem.startswith("_"))
