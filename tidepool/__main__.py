"""Run one job over a data folder from the command line.

    python -m tidepool JOB DATA_DIR [--out PATH] [--master local[8]] [--show N]

JOB is the name of a function ``job(spark, data_dir)`` in one of the modules of
``tidepool.plans`` (for example ``build_customer_insights`` or ``churn_risk``).
The result is written as Parquet to ``--out`` or shown on the console.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import DataFrame

from tidepool import plans
from tidepool.session import build_session


def available_jobs() -> dict:
    """Public functions of the plan modules whose first two parameters are (spark, data_dir)."""
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"tidepool.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])
                    and str(sig.return_annotation) in ("DataFrame", str(DataFrame))):
                jobs[name] = fn
    return jobs


def main() -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tidepool", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args()
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
