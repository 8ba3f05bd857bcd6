"""Run any job from the command line: ``python -m creditloom JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from creditloom.errors import (
    DamagedInputError,
    MissingInputError,
    ModelTooLargeError,
    StorageError,
)
from creditloom.plans import (
    applications,
    customers,
    end_to_end,
    evidence,
    explanations,
    exploration,
    feature_tables,
    ingestion,
    monitoring,
    portfolio,
    promotion,
    segmentation,
    training,
    transactions,
)
from creditloom.session import create_session
from creditloom.sources.tables import write_csv, write_parquet
from creditloom.streaming import jobs as streams

JOB_MODULES = (
    ingestion,
    exploration,
    transactions,
    customers,
    segmentation,
    evidence,
    feature_tables,
    training,
    promotion,
    applications,
    portfolio,
    explanations,
    monitoring,
    end_to_end,
    streams,
)


def whole_numbers(text: str) -> list[int]:
    """Parse a comma-separated list of integers."""
    return [int(number) for number in text.split(",")]


# Each option is exposed only for jobs whose function has a parameter of the same name.
_OPTIONS = {
    "output_dir": (
        str,
        "folder for the job's files (default: a new one in spark.checkpoint.dir)",
    ),
    "labels_dir": (
        str,
        "folder with the risk_labels to use instead of the data folder's",
    ),
    "champion_dir": (
        str,
        "folder with a trained model to use instead of the one in service",
    ),
    "centres_dir": (
        str,
        "output folder of an earlier refit_segments, to take centres from",
    ),
    "aggregates_dir": (
        str,
        "output of build_customer_aggregates, to read in place of payments",
    ),
    "clusters": (int, "number of customer segments"),
    "cluster_counts": (
        whole_numbers,
        "numbers of customer segments to try, such as 3,4",
    ),
    "target": (
        str,
        "name of the 0/1 column that Weight of Evidence is measured against",
    ),
    "forms_dir": (str, "folder with files of one JSON form per line"),
    "forest_depth": (int, "greatest depth of the forest's trees, up to 30"),
    "rows_per_task": (
        int,
        "training rows per Spark task; it also fixes the forest's samples",
    ),
    "on_invalid": (
        str,
        "what to do with an unreadable time: fail, keep (as null) or drop",
    ),
    "history_end": (
        date.fromisoformat,
        "first day whose loads count as new, as YYYY-MM-DD",
    ),
    "until": (date.fromisoformat, "leave this day's month and later ones unmerged"),
    "every": (str, "keep running at this interval, such as '30 seconds'"),
    "max_bytes": (int, "input bytes at which a micro-batch takes no further file"),
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Credit analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result here, as CSV if PATH ends in .csv, instead of showing it",
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in _OPTIONS:
                converter, help_text = _OPTIONS[option]
                subparser.add_argument(
                    "--" + option.replace("_", "-"),
                    type=converter,
                    default=argparse.SUPPRESS,
                    required=parameter.default is parameter.empty,
                    help=help_text,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job and return the exit status."""
    args = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[args.pop("job")]
    result_path = args.pop("save_result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    try:
        result_df = job(create_session(), **args)
        if result_path is None:
            result_df.show(truncate=40)
        elif result_path.endswith(".csv"):
            write_csv(result_df, result_path)
        else:
            write_parquet(result_df, result_path)
    except (
        DamagedInputError,
        MissingInputError,
        ModelTooLargeError,
        StorageError,
    ) as error:
        print(f"creditloom: {error}", file=sys.stderr)
        return 1
    return 0
