"""Load the reference SQL that defines each job's output from the ``.sql`` file next to the job.

The definitions target DuckDB, refer to the input tables by name, and favour readability over
performance. Tests compare each job's output with its definition. A ``-- uses: a, b`` line makes
other definitions available as CTEs.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


def sql_definitions() -> dict[str, str]:
    """Return a mapping from each definition name to a self-contained SQL statement."""
    paths = sorted(Path(__file__).parent.rglob("*.sql"))
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in paths}
    dependencies = {
        name: re.findall(r"\w+", " ".join(re.findall(r"(?m)^-- uses:(.*)", sql)))
        for name, sql in sql_by_name.items()
    }
    required_ctes = {}
    for name in TopologicalSorter(dependencies).static_order():
        required_ctes[name] = [
            *dict.fromkeys(
                cte for dep in dependencies[name] for cte in required_ctes[dep]
            ),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in required_ctes[name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
