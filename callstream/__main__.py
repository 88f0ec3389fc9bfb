"""Run one job from the command line and write its result as Parquet.

    python -m callstream <job> <tables_dir> <out_dir> [key=value ...]
    python -m callstream <job> <tables_dir> --explain [key=value ...]

``job`` is a job name such as ``call_kpis`` or ``rebuild_calls_stream``;
extra ``key=value`` pairs become keyword arguments (numbers are converted).
``--explain`` prints the job's formatted physical plan instead of writing
(jobs that deliver output while they run, such as streams, still run).
The session runs without Spark's web UI.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from callstream.plans import config, generation, kpis, lifecycle, records, serving
from callstream.streaming import jobs

JOB_MODULES = (kpis, records, lifecycle, generation, serving, config, jobs)


def find_job(name: str):
    """The job function called ``name`` (or ``name_job``) defined in one of the job modules."""
    for module in JOB_MODULES:
        for candidate in (f"{name}_job", name):
            job = getattr(module, candidate, None)
            if callable(job) and getattr(job, "__module__", None) == module.__name__:
                return job
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str]) -> None:
    if len(argv) < 3:
        raise SystemExit(__doc__)
    name, tables_dir, out_dir, *pairs = argv
    kwargs = {k: _value(v) for k, v in (p.split("=", 1) for p in pairs)}
    spark = SparkSession.builder.appName(f"callstream-{name}").config("spark.ui.enabled", "false").getOrCreate()
    result = find_job(name)(spark, tables_dir, **kwargs)
    if out_dir == "--explain":
        result.explain(mode="formatted")
    else:
        result.write.mode("errorifexists").parquet(out_dir)


if __name__ == "__main__":
    main(sys.argv[1:])
