"""DataFrame-to-DataFrame operators."""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect) stating what some queries return.

    Each ``<query>.sql`` file beside the operator modules runs over the input
    tables registered as views under their own names; tests compare the Spark
    result with it.
    """
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
