"""DataFrame operators: cleaning, panel, plans, schedules and audits.

Some operators have a reference SQL statement beside their module (``*.sql``):
the same result stated over the raw tables, used to test the operator.
"""

from pathlib import Path


def reference_sql(name: str) -> str:
    """Text of the reference SQL statement ``<name>.sql`` kept beside these operators."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
