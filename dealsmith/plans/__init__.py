"""Ready-to-run jobs: each reads the landed tables from a folder and composes operators.

Every function takes ``(spark, base_dir)`` plus keyword parameters with the catalogue's
defaults, and returns a lazy DataFrame (jobs with side outputs write them first).
"""

from importlib import resources


# Queries whose SQL states the exact values that the query estimates within a stated error.
ESTIMATED = ("approx_distinct_subscribers", "heavy_hitter_categories")


def oracle_queries() -> dict[str, str]:
    """Reference SQL (DuckDB dialect) stating what some queries return, for checking them.

    Each ``.sql`` file beside these jobs is named after the query it states and reads the landed
    tables as views under their own names.
    """
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
