"""Command-line interface to inspect an archive, convert it, or run a job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from mapsheaf import plans, runtime
from mapsheaf.operators.conversion import convert_archive
from mapsheaf.plans.areas import summarize_areas
from mapsheaf.sources import catalog
from mapsheaf.sources.layers import read_layer


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that the ``mapsheaf.plans`` modules export in ``__all__``, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The Spark session is configured through spark-submit or spark-defaults.conf."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
        return
    if (
        args.command == "run"
        and args.output
        and "output" not in inspect.signature(jobs()[args.job]).parameters
    ):
        parser.error(f"{args.job} stores nothing, so it takes no --output")
    result_df = args.action(runtime.session_builder().getOrCreate(), args)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.printSchema()
        result_df.show(args.rows, truncate=100)


def _layers(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    layers = catalog.with_headers(catalog.find_sets(spark, given.path)).groupBy(
        "own_layer", "family"
    )
    return layers.agg(
        count("*").alias("n_sets"), F.sum("n_records").alias("n_records")
    ).orderBy("own_layer", "family")


def _check(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return (
        catalog.with_integrity_check(catalog.find_sets(spark, given.path))
        .select("file_path", "damage")
        .dropna()
    )


def _show(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return read_layer(spark, given.path, given.layer, featureId=True)


def _summary(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return summarize_areas(spark, given.path, given.layer)


def _convert(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    tables = convert_archive(spark, given.path, given.target, given.folder_key)
    folders = [
        (layer, folder)
        for layer, table in sorted(tables.items())
        for folder in table.folders()
    ]
    return spark.createDataFrame(folders, "own_layer string, folder string")


def _run(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return jobs()[given.job](
        spark, given.data_dir, **({"output": given.output} if given.output else {})
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mapsheaf", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    def add_command(
        name: str, action: Callable, help_text: str, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        for argument in positional:
            subparser.add_argument(
                argument,
                metavar=argument,
                choices=jobs() if argument == "job" else None,
            )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of printing it",
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("layers", _layers, "list the layers under a folder or pattern", "path")
    add_command(
        "check", _check, "list the damaged sets under a folder or pattern", "path"
    )
    add_command(
        "show", _show, "print the schema and first features of a layer", "path", "layer"
    )
    add_command(
        "summary",
        _summary,
        "summarize a layer of administrative areas",
        "path",
        "layer",
    )
    convert_parser = add_command(
        "convert",
        _convert,
        "convert an archive into one table per layer, or go on doing so",
        "path",
        "target",
    )
    convert_parser.add_argument(
        "--folder-key",
        default="region",
        help="the key=<integer> folder to partition by",
    )
    run_parser = add_command(
        "run", _run, "run a job on a folder of Parquet tables", "job", "data_dir"
    )
    run_parser.add_argument("--output", help="where the job keeps what it stores")
    return parser
