"""Query jobs: functions of (SparkSession, folder of input tables) returning a DataFrame.

Reference SQL for DuckDB sits beside the jobs as ``<query>.sql`` files: each
states a query's result over views named after the input tables, and the
tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _whole(text: str) -> str:
    """Put the shared beginning that the first line names (``-- begins with <file>``) in its place."""
    first, _, rest = text.partition("\n")
    if not first.startswith("-- begins with "):
        return text
    return _whole((_HERE / first.removeprefix("-- begins with ")).read_text()) + rest


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, from the ``.sql`` files in this package.

    Queries over the payment graph, the scored accounts or the star tables share
    the ``.cte`` files that state these.
    """
    return {p.stem: _whole(p.read_text()) for p in sorted(_HERE.glob("*.sql"))}
