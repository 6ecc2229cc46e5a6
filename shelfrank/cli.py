"""Command line: run one job with spark-submit and print or write its result.

    spark-submit shelfrank/cli.py prepare --data /data/ratings
    spark-submit shelfrank/cli.py tune --data /data/ratings --pct 25
    spark-submit shelfrank/cli.py evaluate --data /data/ratings
    spark-submit shelfrank/cli.py warp --data /data/ratings --pct 25
    spark-submit shelfrank/cli.py run-all --data /data/ratings --pct 25 --out /results/run

The session comes from spark-submit (master, memory and ``spark.checkpoint.dir`` are
deployment settings). Small results are shown; ``--out`` writes any result as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shelfrank.plans import evaluate, prepare, ranking_model, tuning


def _jobs(args):
    return {
        "prepare": lambda s: prepare.prepared_sample_sizes(s, args.data),
        "tune": lambda s: tuning.tune_and_save(s, args.data, args.pct, overwrite=args.overwrite)[0],
        "evaluate": lambda s: evaluate.evaluate_saved_model(s, args.data, args.split),
        "warp": lambda s: ranking_model.warp_report(s, args.data, args.pct),
        "compare": lambda s: ranking_model.compare(s, args.data, args.pct),
        "run-all": lambda s: tuning.run_all_stages(s, args.data, args.pct),
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shelfrank")
    parser.add_argument("job", choices=["prepare", "tune", "evaluate", "warp", "compare", "run-all"])
    parser.add_argument("--data", required=True, help="folder holding the rating tables")
    parser.add_argument("--pct", type=int, default=100, help="data size: 1, 5, 25 or 100")
    parser.add_argument("--split", default="test", help="split scored by evaluate")
    parser.add_argument("--overwrite", action="store_true", help="replace a saved model")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shelfrank-{args.job}").getOrCreate()
    result = _jobs(args)[args.job](spark)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
