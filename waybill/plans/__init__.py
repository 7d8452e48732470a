"""ERP migration jobs that apply the operators to the tables in `waybill.sources.tables`.

A job takes `(spark, data_dir)` and returns its report as a DataFrame. Jobs that write output also take `out`, which
defaults to a new directory under `spark.checkpoint.dir`. An output directory belongs to a single run: rerunning a job
there keeps completed output and resumes the remaining work, or raises StaleOutputError if the existing output came
from different input.

Where a report can be expressed in SQL, `sql/<job>.sql` holds a DuckDB reference query that the job is tested against.
"""

from importlib import resources


def get_reference_sql(job_name: str) -> str:
    """Return the reference SQL that defines a job's expected output."""
    return (resources.files(__name__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
