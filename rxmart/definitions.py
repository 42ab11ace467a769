"""Reference SQL definitions of the job outputs, used to test the Spark implementations.

Each package keeps them in its ``sql`` folder, as DuckDB queries over the datasets of an extract.
A definition declares its dependencies with a directive such as ``-- uses: conform_sales,
conform_products``. A directive like ``-- again: market_share with conform_sales=merge_restatements``
expands to the named definition, with the given dependencies overridden by CTEs already in scope.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_AGAIN_DIRECTIVE_PATTERN = re.compile(r"^-- again: (\w+) with (.+)$", re.MULTILINE)


def definition_files(*extra_roots: Path) -> dict[str, Path]:
    """Map definition names to their SQL files in the library and under ``extra_roots``."""
    roots = (Path(__file__).parent, *extra_roots)
    return {path.stem: path for root in roots for path in sorted(root.rglob("*.sql"))}


def definition_sql(name: str, *extra_roots: Path) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
    return _build_statement(name, definition_files(*extra_roots), {})


def _build_statement(
    name: str, files: dict[str, Path], overrides: dict[str, str]
) -> str:
    ctes = {
        cte_name: f"SELECT * FROM {source}" for cte_name, source in overrides.items()
    }

    def expand_directive(match: re.Match) -> str:
        return _build_statement(
            match[1], files, dict(pair.split("=") for pair in match[2].split(", "))
        )

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            body = files[cte_name].read_text(encoding="utf-8").strip()
            for line in _USES_DIRECTIVE_PATTERN.findall(body):
                for dependency in line.split(","):
                    add_cte(dependency.strip())
            ctes[cte_name] = _AGAIN_DIRECTIVE_PATTERN.sub(expand_directive, body)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
