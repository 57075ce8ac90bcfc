"""DuckDB statements that state what the queries return, for testing.

Each file in `sql/` computes one relation from the raw tables (registered as views under
their names) or from other relations; its first line lists those it needs, and an optional
second line `-- order: ...` gives the output order when the query defines one.
`statement` assembles a self-contained query: a WITH chain of every relation needed, in
dependency order, then the named one.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_HEADER = "-- needs:"
_ORDER = "-- order:"


@lru_cache(maxsize=None)
def _parts(name: str) -> tuple[tuple[str, ...], str, str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, body = text.partition("\n")
    if not first.startswith(_HEADER):
        raise ValueError(f"{name}.sql must start with '{_HEADER}'")
    needs = tuple(first[len(_HEADER):].split())
    order = ""
    if body.startswith(_ORDER):
        second, _, body = body.partition("\n")
        order = second[len(_ORDER):].strip()
    return needs, body.strip().rstrip(";"), order


def fragment(name: str) -> tuple[tuple[str, ...], str]:
    needs, body, _ = _parts(name)
    return needs, body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"cyclic SQL dependency: {' -> '.join(path + (n,))}")
        for dep in fragment(n)[0]:
            visit(dep, path + (n,))
        order.append(n)

    visit(name, ())
    ctes = ",\n".join(f"{n} AS (\n{fragment(n)[1]}\n)" for n in order)
    final_order = _parts(name)[2]
    tail = f"\nORDER BY {final_order}" if final_order else ""
    return f"WITH {ctes}\nSELECT * FROM {name}{tail}"
