"""Command-line interface: `python -m queixario <job> <landing folder> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from queixario.jobs import JOBS, JOB_GROUPS
from queixario.operators.checks import DataQualityError
from queixario.pipelines.stages import UnknownStageError
from queixario.session import get_session
from queixario.storage.warehouse import MissingTableError, Warehouse

log = logging.getLogger(__name__)

# Each job exposes only the options that appear in its function signature.
_OPTIONS = {
    "warehouse": {
        "metavar": "FOLDER",
        "help": "the tables to build on and write to (default: a scratch folder)",
    },
    "drop_folder": {
        "metavar": "FOLDER",
        "help": "read the files below this folder instead of the table site_files",
    },
    "years": {
        "type": int,
        "nargs": "+",
        "metavar": "YEAR",
        "help": "the years of bank complaints to load",
    },
    "quarters": {
        "type": int,
        "nargs": "+",
        "metavar": "QUARTER",
        "help": "the quarters of bank complaints to load",
    },
    "strict": {
        "action": "store_true",
        "help": "fail if any cell cannot be read as its number type",
    },
    "stage": {"help": "run only this stage"},
    "from_layer": {
        "metavar": "LAYER",
        "help": "start at this layer, from the stored tables of the one before",
    },
    "fresh": {
        "action": "store_true",
        "help": "start over even if the last run was stopped",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running and look for new files this often, such as '5 minutes'",
    },
    "year": {"type": int, "help": "the year to look at"},
    "quarter": {"type": int, "help": "the quarter to look at"},
    "last_training_year": {
        "type": int,
        "metavar": "YEAR",
        "help": "learn from the grades up to this year",
    },
    "topics": {"type": int, "help": "how many themes to form"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="queixario",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="one of the jobs below"
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), argument_default=argparse.SUPPRESS
        )
        subparser.add_argument(
            "data_dir", help="the landing folder with the input tables"
        )
        _, _, *options = inspect.signature(job).parameters
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
        if "warehouse" in options:
            subparser.add_argument(
                "--catalog",
                metavar="PREFIX",
                help="show the tables in the schemas PREFIX_<layer>",
            )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="else print this many result rows",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if "catalog" in options and "warehouse" not in options:
        parser.error("--catalog needs --warehouse")
    job = JOBS[options.pop("job")]
    num_rows = options.pop("show")
    output_path = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("queixario").setLevel(logging.INFO)

    spark = get_session()
    if "warehouse" in options:
        options["warehouse"] = Warehouse(
            spark, options["warehouse"], options.pop("catalog", None)
        )
    try:
        result = job(spark, **options)
    except (DataQualityError, MissingTableError, UnknownStageError) as error:
        log.error("%s", error)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=80)
    return 0


def _format_job_list() -> str:
    lines = []
    for title, jobs in JOB_GROUPS.items():
        lines += [
            "",
            f"{title}:",
            *(
                f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    return "\n".join(lines)
