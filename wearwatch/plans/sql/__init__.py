"""Single-node reference SQL (DuckDB) that the tests compare each job's output against.

Each file is named after what it computes. Within a file, ``@name`` inlines ``name.sql`` as a subquery,
and a ``{{ ... }}`` block is repeated for every combination of values of its ``$placeholders``.
"""

import re
from itertools import product
from pathlib import Path
from string import Template

from wearwatch.schema import COUNTERS, FEATURES, SENSORS, WINDOWS

_SQL_FOLDER = Path(__file__).parent
_PLACEHOLDERS = {
    "length": WINDOWS,
    "sensor": SENSORS,
    "counter": COUNTERS,
    "feature": FEATURES,
    "n": (1, 2, 3, 4),
}


def has_statement(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").exists()


def render_statement(name: str) -> str:
    sql = re.sub(
        r"\{\{ (.*?) \}\}",
        _expand_placeholders,
        (_SQL_FOLDER / f"{name}.sql").read_text(),
        flags=re.DOTALL,
    )
    return re.sub(r"@(\w+)", lambda found: f"(\n{render_statement(found[1])})", sql)


def _expand_placeholders(found: re.Match) -> str:
    template = Template(found[1])
    names = template.get_identifiers()
    combinations = product(*(_PLACEHOLDERS[name] for name in names))
    return ",\n".join(
        template.substitute(dict(zip(names, values))) for values in combinations
    )
