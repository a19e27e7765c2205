"""Reference SQL of the reports, for DuckDB over the four exports registered as views.

Each ``<report>.sql`` is a SELECT over the shared stages in ``scorecard_inputs.sql`` (or a
standalone query marked ``-- standalone``). The SQL
states what each report returns in plain relational terms and is used to test the Spark plans.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

DEFAULT_AS_OF = "(SELECT max(order_date) FROM po_header)"


def names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "scorecard_inputs.sql")


def report_sql(name: str, as_of: dt.date | str | None = None) -> str:
    """Full SQL text of report ``name`` as of a date (default: the newest order date)."""
    if isinstance(as_of, dt.date):
        as_of = f"DATE '{as_of.isoformat()}'"
    pkg = resources.files(__package__)
    body = pkg.joinpath(f"{name}.sql").read_text()
    if body.lstrip().startswith("-- standalone"):
        text = body
    else:
        # A body starting with a comma adds stages to the shared list before its SELECT.
        text = pkg.joinpath("scorecard_inputs.sql").read_text() + "\n" + body
    return text.replace("{as_of}", as_of or DEFAULT_AS_OF)
