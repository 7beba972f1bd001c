"""What the named queries return, stated a second time in plain DuckDB SQL. The tests compare the two.

A statement may select from the archive's tables and from other statements by name. Adding
``_before_<yyyymmdd>`` to a name gives that relation computed only from what had arrived before that day.
"""

from __future__ import annotations

import re
from importlib.resources import files

from assayline.sources.archive import TABLES

_RELATION = re.compile(r"\b(FROM|JOIN) ([a-z_]+?)(_before_\d{8})?\b(?![.(])")


def list_statement_names() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """A self-contained query over the archive's tables, with the statements it uses as common table expressions."""
    known = set(list_statement_names())
    parts: dict[str, str] = {}

    def define(relation: str, period: str) -> str:
        alias = relation + period
        if alias in parts:
            return alias
        if relation in known:
            text = (
                files(__name__).joinpath(f"{relation}.sql").read_text(encoding="utf-8")
            )
            parts[alias] = _RELATION.sub(
                lambda use: f"{use[1]} {define(use[2], use[3] or period)}", text
            )
        elif period and relation in TABLES and TABLES[relation].arrival_time:
            limit = f"strptime('{period.removeprefix('_before_')}+00', '%Y%m%d%z')"
            parts[alias] = (
                f"SELECT * FROM {relation} WHERE {TABLES[relation].arrival_time} < {limit}\n"
            )
        else:
            return relation
        return alias

    if name not in known:
        raise LookupError(f"there is no statement named {name}")
    define(name, "")
    expressions = ",\n".join(f"{alias} AS (\n{text})" for alias, text in parts.items())
    return f"WITH {expressions}\nSELECT * FROM {name}"
