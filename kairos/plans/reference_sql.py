"""Reference SQL of the jobs, one DuckDB query per file in ``sql/`` named after its job.

Each query states what a job returns over the raw tables, registered as views
under their table names.  Tests compare the Spark job with it.  Jobs whose
answer is approximate or needs a recursion (partial autocorrelation, the
smoother, the approximate median) have no entry; they are tested against
brute-force NumPy versions instead.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("kairos.plans").joinpath("sql")
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}


REFERENCE_SQL: dict[str, str] = _load()
