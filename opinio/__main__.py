"""Command line for spark-submit: ``python -m opinio <command> ...``.

Commands:

* ``query NAME --data DIR --out PATH`` runs a named query over a data folder
  and writes its result as Parquet (``list`` prints the names);
* ``prepare --feed PATH --processed PATH --rejects PATH`` lands raw JSON
  Lines files (``--feed`` may be a glob) as processed reviews and rejects;
* ``train --processed PATH --run-root PATH`` trains, evaluates and saves the
  winning model from a processed review table;
* ``pipeline --feed PATH --root PATH`` runs preparation, training and
  publishing in one call and prints the run summary.

Outputs and checkpoints go below ``spark.checkpoint.dir`` unless a path is
given; set it with ``--conf spark.checkpoint.dir=...`` on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="opinio")
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    pr = sub.add_parser("prepare")
    pr.add_argument("--feed", required=True)
    pr.add_argument("--processed", required=True)
    pr.add_argument("--rejects", required=True)
    tr = sub.add_parser("train")
    tr.add_argument("--processed", required=True)
    tr.add_argument("--run-root", required=True)
    pl = sub.add_parser("pipeline")
    pl.add_argument("--feed", required=True)
    pl.add_argument("--root", required=True)
    pl.add_argument("--project")
    pl.add_argument("--lineage")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from opinio.plans.catalog import QUERIES

    if args.command == "list":
        print("\n".join(sorted(QUERIES)))
        return 0
    spark = SparkSession.builder.appName(f"opinio-{args.command}").getOrCreate()
    if args.command == "query":
        QUERIES[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
    elif args.command == "prepare":
        from opinio.plans.feed import prepare_feed
        from opinio.sources.feed import read_json_lines

        result = prepare_feed(read_json_lines(spark, args.feed), args.processed, args.rejects)
        result.row_count().show()
        result.sentiment_distribution().show()
        result.stars_distribution().show()
    elif args.command == "train":
        from opinio.plans.training import train_models

        result = train_models(spark.read.parquet(args.processed), args.run_root)
        result.metrics.show(truncate=False)
        print(f"best model: {result.best_model} saved to {result.model_path}")
    elif args.command == "pipeline":
        from opinio.plans import publish
        from opinio.plans.end_to_end import run_pipeline
        from opinio.sources.feed import read_json_lines

        summary = run_pipeline(read_json_lines(spark, args.feed), args.root,
                               project=args.project or publish.DEFAULT_PROJECT,
                               lineage=args.lineage or publish.DEFAULT_LINEAGE)
        summary.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
