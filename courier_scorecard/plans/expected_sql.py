"""Independent DuckDB formulations of the jobs, used to test them.

Each `sql/NAME.sql` file is one SELECT over the source tables (registered as views
under their table names) and over other files' results, which it lists on a first
line `-- needs: a, b`. Files named `_NAME.sql` are shared parts rather than jobs.
`expected_sql(NAME)` inlines what a statement needs as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _body(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: list[str] = []
    lines = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
        elif not line.startswith("--"):
            lines.append(line)
    return needs, "\n".join(lines).strip()


def available() -> list[str]:
    """Jobs with a statement; files starting with '_' hold shared parts only."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def expected_sql(name: str) -> str:
    """A self-contained DuckDB statement for job `name`."""
    ordered: list[str] = []

    def visit(n: str) -> None:
        if n in ordered:
            return
        for dep in _body(n)[0]:
            visit(dep)
        ordered.append(n)

    visit(name)
    ctes = ",\n".join(f"{n} AS (\n{_body(n)[1]}\n)" for n in ordered)
    return f"WITH {ctes}\nSELECT * FROM {name}"
