"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each file is named after the job it describes and reads the input tables as
views under their own names.  The test suite runs them and compares results.
"""

from __future__ import annotations

import re
from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """The SQL of ``name`` with shared fragments (files starting with ``_``) filled in."""
    fragments = {
        p.name[1:-4]: _text(p.name[:-4]).strip()
        for p in resources.files(__package__).iterdir()
        if p.name.startswith("_") and p.name.endswith(".sql")
    }
    text = _text(name)
    pattern = re.compile(r"\{(" + "|".join(map(re.escape, fragments)) + r")\}")
    for _ in range(10):
        expanded = pattern.sub(lambda m: fragments[m.group(1)], text)
        if expanded == text:
            return text
        text = expanded
    raise ValueError(f"fragments of {name} nest too deeply")


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
