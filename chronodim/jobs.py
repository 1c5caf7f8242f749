"""The jobs as commands: ``spark-submit run_job.py JOB ...`` or ``python -m chronodim.jobs JOB ...``.

Every table is named by its location.  Generated and copied rows are appended to
their target.  ``optimize`` and ``merge`` give a table new contents as a whole: they
write these next to it and then put them in its place.  The earlier contents are set aside
in the same folder (``_replaced-...``), and may be deleted once nobody reads them.
"""

from __future__ import annotations

import argparse
import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from chronodim.config import build_session
from chronodim.functions.time import ts_lit
from chronodim.operators import generate
from chronodim.plans import stored
from chronodim.sources.files import Workspace
from chronodim.sources.tables import with_data_file
from chronodim.spec import PRODUCT_COLUMNS

log = logging.getLogger(__name__)


def beside(spark: SparkSession, table: str) -> Workspace:
    """Where a job prepares new contents for ``table``: next to it, so that a rename can put them in place."""
    return Workspace(spark, "job", f"{table.rstrip('/')}_jobs")


def _append(spark: SparkSession, numbers: DataFrame, target: str, args: argparse.Namespace) -> None:
    rows = generate.product_rows(numbers, ts_lit(args.start), args.seed)
    stored.append_rows(beside(spark, target), rows, target)


def _fresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    generate.check_start_id(args.start_id)
    return generate.numbers_from(spark, args.start_id, args.new)


def generate_products(spark: SparkSession, args: argparse.Namespace) -> None:
    _append(spark, generate.numbers_from(spark, 1, args.products), args.table, args)


def new_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    _append(spark, _fresh(spark, args), args.batch, args)


def random_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    drawn = generate.drawn_numbers(spark, args.start_id, args.updates, args.seed)
    _append(spark, _fresh(spark, args).unionByName(drawn), args.batch, args)


def targeted_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    fresh = _fresh(spark, args)
    products = with_data_file(spark.read.parquet(args.table))
    chosen = generate.targeted_keys(products, args.percent, args.updates).select("n")
    _append(spark, fresh.unionByName(chosen), args.batch, args)


def copy(spark: SparkSession, args: argparse.Namespace) -> None:
    stored.copy_table_to(spark, args.table, args.target, beside(spark, args.target))


def optimize(spark: SparkSession, args: argparse.Namespace) -> None:
    stored.optimize_in_place(spark, args.table, beside(spark, args.table), args.rows_per_file)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    batch = spark.read.parquet(args.batch).select(*PRODUCT_COLUMNS)
    stored.merge_in_place(spark, args.table, batch, beside(spark, args.table))


def parser() -> argparse.ArgumentParser:
    whole = argparse.ArgumentParser(prog="chronodim.jobs", description="Generate, optimize, copy and merge product tables.")
    jobs = whole.add_subparsers(dest="job", required=True)

    def job(name: str, run, text: str, *arguments: str) -> argparse.ArgumentParser:
        one = jobs.add_parser(name, help=text, description=text)
        one.set_defaults(run=run)
        for argument in arguments:
            one.add_argument(argument, help=f"location of the {argument} table" if argument != "start_id" else
                             "number of the first new product, above 1,000,000", type=int if argument == "start_id" else str)
        return one

    def generated(one: argparse.ArgumentParser, seed: int, **counts: int) -> None:
        for name, default in counts.items():
            one.add_argument(f"--{name}", type=int, default=default)
        one.add_argument("--start", default=datetime.now(timezone.utc).isoformat(), help="start of the rows' validity")
        one.add_argument("--seed", type=int, default=seed, help="the same seed gives the same rows")

    generated(job("generate", generate_products, "append open products numbered from 1", "table"), 1, products=1_000_000)
    generated(job("new", new_batch, "append a batch of new products", "start_id", "batch"), 2, new=1_000_000)
    generated(job("random", random_batch, "append a batch of products drawn at random, and new ones", "start_id", "batch"), 3,
              updates=750_000, new=250_000)
    targeted = job("targeted", targeted_batch, "append a batch of products from some of a table's files, and new ones",
                   "start_id", "table", "batch")
    targeted.add_argument("percent", type=int, help="share of the table's files to take products from")
    generated(targeted, 4, updates=750_000, new=250_000)
    job("copy", copy, "append all rows of a table to another one", "table", "target")
    job("optimize", optimize, "cluster a table by id into large files, in place", "table").add_argument(
        "--rows-per-file", type=int, default=2_000_000)
    job("merge", merge, "merge a batch into a table as type 2 changes, in place", "batch", "table")
    return whole


def main(arguments: list[str] | None = None) -> None:
    args = parser().parse_args(arguments)
    args.run(build_session(f"chronodim-{args.job}"), args)
    log.info("%s is done", args.job)


if __name__ == "__main__":
    main()
