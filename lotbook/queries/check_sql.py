"""Results stated a second time, as plain single-machine SQL for DuckDB.

Each file in ``sql/`` is one statement over the snapshot's tables. A line ``-- uses: a, b`` lets
it read the results of other files by name. A line ``-- reads: a from c`` makes the name ``a``
stand for file ``c`` throughout, which runs the same statements on other input.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")


def has_check_sql(name: str) -> bool:
    """Whether a result of this name is stated in SQL."""
    return (_FOLDER / f"{name}.sql").is_file()


def check_sql(name: str) -> str:
    """The named statement, with everything that it uses inlined."""
    texts, uses, files, steps = {}, {}, {}, [name]
    for step in steps:
        text = (_FOLDER / f"{files.get(step, step)}.sql").read_text(encoding="utf-8")
        files.update(re.findall(r"^-- reads: (\w+) from (\w+)$", text, re.MULTILINE))
        declared = re.search(r"^-- uses: (.+)$", text, re.MULTILINE)
        texts[step], uses[step] = text, declared[1].split(", ") if declared else []
        steps += [used for used in uses[step] if used not in steps]
    named = (
        f"{step} AS (\n{texts[step]})"
        for step in TopologicalSorter(uses).static_order()
    )
    return "WITH " + ",\n".join(named) + f"\nSELECT * FROM {name}"
