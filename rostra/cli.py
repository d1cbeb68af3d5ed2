"""Command-line interface: ``python -m rostra NAME SOURCE [options]`` runs one query or job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from rostra.catalog import all_queries
from rostra.jobs.change import ChangeRejectedError
from rostra.plans.reports import run_sql
from rostra.session import build_session
from rostra.sources.tables import open_tables
from rostra.streaming.runner import TriggerConfig

_OPTION_HELP_TEXT = {
    "output_dir": "where to publish; a new folder under spark.checkpoint.dir by default",
    "strict": "publish nothing if any row is rejected",
    "buckets": "lay instances, plans and allocations out in so many buckets",
    "course_code": "the course whose runs are listed",
    "limits": "the workload limits to try",
    "count": "how many instances to list per term",
    "clusters": "the most clusters to form",
    "first_live_year": "the earliest study year that stays out of the archive",
    "archive_dir": "where to keep the archive; inside the output folder by default",
    "within_hours": "how far apart a request and its announcement may be sent",
}


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rostra").setLevel(logging.INFO)

    query, save_path, num_rows = (
        options.pop(name) for name in ("query", "save", "show")
    )
    spark = build_session(options.pop("master"))
    source = options.pop("source")
    feeds = options.pop("feeds")
    tables = open_tables(spark, source, feeds) if feeds else source
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    try:
        result = query(spark, tables, **options)
    except ChangeRejectedError as error:
        logging.getLogger("rostra").error("nothing was published: %s", error)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rostra", description="Teaching workload and staffing cost."
    )
    commands = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in sorted((all_queries() | {"sql": run_sql}).items()):
        doc = inspect.getdoc(query)
        command = commands.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(query=query)
        command.add_argument(
            "source", help="folder of exports, or of published snapshots"
        )
        command.add_argument("--feeds", help="take the feeds from this folder instead")
        command.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        _add_query_options(command, query)
    return parser


def _add_query_options(command: argparse.ArgumentParser, query: Callable) -> None:
    """Add a CLI argument per parameter after ``(spark, source)``, inferring types from defaults."""
    for name, parameter in list(inspect.signature(query).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        help_text = _OPTION_HELP_TEXT.get(name)
        if default is parameter.empty:
            command.add_argument(name)
        elif isinstance(default, TriggerConfig):
            command.add_argument(
                "--files-per-batch", type=int, help="the most files in one batch"
            )
            command.add_argument(
                "--interval", help='keep running, for example every "1 minute"'
            )
        elif isinstance(default, bool):
            command.add_argument(flag, action="store_true", help=help_text)
        elif isinstance(default, tuple):
            arg_type = type(default[0])
            command.add_argument(
                flag, type=arg_type, nargs="+", default=default, help=help_text
            )
        else:
            arg_type = str if default is None else type(default)
            command.add_argument(flag, type=arg_type, default=default, help=help_text)
