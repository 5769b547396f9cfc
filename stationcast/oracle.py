"""Reference SQL (DuckDB dialect) stating the expected result of jobs.

A job's reference SQL is a ``<JOB>_SQL`` constant in the ``reference_sql``
module beside the modules that implement the job. It reads the input
tables as views named after them. The tests run each statement in DuckDB
and compare it with the Spark job.
"""

from __future__ import annotations

import importlib

_MODULES = ("stationcast.sources.reference_sql", "stationcast.operators.reference_sql",
            "stationcast.plans.reference_sql", "stationcast.streaming.reference_sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text."""
    out = {}
    for name in _MODULES:
        module = importlib.import_module(name)
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and attr.isupper() and isinstance(value, str):
                out[attr[:-4].lower()] = value
    return dict(sorted(out.items()))
