"""Reference SQL of the jobs, one ``<query>.sql`` file beside this module.

Each file is DuckDB SQL over the source tables registered as views under
their names, and states what the query of the same name returns; the tests
compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(folder: Path = SQL_DIR) -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(folder.glob("*.sql"))}
