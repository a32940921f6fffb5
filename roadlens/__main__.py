"""Run one job over a folder of input tables.

    python -m roadlens <job> <source> [--as-of T] [--days-back N] [--devid ID] [--model-advice]
                       [--show N] [--out TARGET]

``<job>`` is any job of ``roadlens.plans`` (for example ``rest_recommendation``). The source is
a folder of Parquet tables, or the ``jdbc:`` address of a database for jobs over tables without
lists. ``--out`` writes the result as Parquet, or as table ``<job>`` of a database; otherwise
the first rows are shown. The other options set the arguments of the same names of jobs that
have them.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans import advice, areas, fatigue, marts, network, spatial, streams, trips
from roadlens.sources.sinks import write_jdbc
from roadlens.sources.tables import is_database

MODULES = (trips, marts, fatigue, spatial, network, areas, advice, streams)


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, base_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base_dir"]:
                    found[name] = fn
    return found


def run_job(spark: SparkSession, job: str, source: str, out: str | None = None, **arguments) -> DataFrame:
    """Run one job; ``arguments`` that are None keep the job's own defaults."""
    function = jobs()[job]
    given = {name: value for name, value in arguments.items() if value is not None}
    if unknown := set(given) - set(inspect.signature(function).parameters):
        raise ValueError(f"{job} takes no {', '.join(sorted(unknown))}")
    result = function(spark, source, **given)
    if out and is_database(out):
        write_jdbc(result, out, job)
    elif out:
        result.write.mode("overwrite").parquet(out)
    return result


def main() -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m roadlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source")
    parser.add_argument("--as-of", type=int, help="analysis time in epoch seconds")
    parser.add_argument("--days-back", type=int, help="days that the look-back covers")
    parser.add_argument("--devid", help="one driver instead of the fleet")
    parser.add_argument("--model-advice", action="store_true", default=None, help="use stored model replies")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"roadlens-{args.job}").getOrCreate()
    result = run_job(spark, args.job, args.source, args.out, as_of=args.as_of, days_back=args.days_back,
                     devid=args.devid, model_advice=args.model_advice)
    if not args.out:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
