"""DuckDB statements that say independently what the queries return. The tests compare the two.

A line `-- uses: a, b as c` lets a file select from the result of `a.sql` under the name `a`, and
from that of `b.sql` under the name `c`.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def _read(name: str, definitions: dict[str, str]) -> str:
    """A file's text. What it uses is added to `definitions`, in an order that SQL accepts."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.*)$", text, re.MULTILINE):
        for used, alias in re.findall(r"(\w+)(?: as (\w+))?", line):
            definitions.setdefault(alias or used, _read(used, definitions))
    return text


def statement(name: str) -> str:
    """A self-contained SELECT over views named after the input and shop tables."""
    definitions: dict[str, str] = {}
    body = _read(name, definitions)
    if not definitions:
        return body
    clauses = ",\n".join(f"{used} AS (\n{text})" for used, text in definitions.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{body})\n"
