"""Reference DuckDB SQL definitions of each job's expected output over the recorded tables.

Each definition is a `<job>.sql` file next to the job. Tests compare its result with the job output.
"""

from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def load_sql_definitions() -> dict[str, str]:
    """Return the complete reference queries, including shared CTEs, keyed by job name."""
    shared_ctes = (_PLANS_DIR / "shared_terms.sql").read_text(encoding="utf-8")
    return {
        sql_file.stem: f"{shared_ctes}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
        for sql_file in sorted(_PLANS_DIR.glob("*/*.sql"))
    }
