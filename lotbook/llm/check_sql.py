"""Reference implementations of the corpus queries as single-node DuckDB SQL."""

from pathlib import Path

# Reference SQL for each query that has one, keyed by the query's function name.
CHECK_SQL = {
    path.stem: path.read_text(encoding="utf-8")
    for path in sorted(Path(__file__).with_name("sql").glob("*.sql"))
}
