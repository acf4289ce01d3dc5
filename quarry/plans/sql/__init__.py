"""SQL restatements of the reports, one file per report, for checking them with another engine.

Each `<report>.sql` states what the report of that name returns, over views
named after the input tables. The statements avoid engine-specific syntax
where they can; they are tests of the Spark jobs, not a second
implementation to run at scale.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
