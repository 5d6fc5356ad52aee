"""DuckDB statements of what the queries return, used to test the Spark jobs.

Each file is one query over the input tables registered as views under
their own names.  ``@name@`` inlines another file of this folder as a
subquery, so shared steps are written once.  A line ``-- using a=b, c=d``
makes every ``@a@`` below that file (at any depth) inline ``b`` instead,
so a statement written for the whole history can be reused on a split.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).parent
_REF = re.compile(r"@([a-z_]+)@")


def load(name: str, folder: Path = FOLDER, overrides: dict | None = None) -> str:
    """The statement ``name`` with every ``@other@`` placeholder inlined."""
    overrides = dict(overrides or {})
    lines = (folder / f"{name}.sql").read_text().splitlines()
    for line in lines:
        if line.startswith("-- using "):
            for pair in line[len("-- using "):].split(","):
                key, value = (x.strip() for x in pair.split("="))
                overrides[key] = value
    text = "\n".join(line for line in lines if not line.startswith("--"))

    def inline(match: re.Match) -> str:
        ref = match.group(1)
        target = overrides.get(ref, ref)
        inner = {k: v for k, v in overrides.items() if k != ref}
        return load(target, folder, inner)

    return _REF.sub(inline, text)


def names(folder: Path = FOLDER) -> list[str]:
    return sorted(p.stem for p in folder.glob("*.sql"))
