"""List, describe and run the jobs, and import CSV files as their input tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence

from kerbstone.jobs import Job, get_all_jobs
from kerbstone.plans.ingestion import import_table
from kerbstone.schema import TABLE_SCHEMAS
from kerbstone.session import build_session
from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import store

# Job parameters of these types are exposed as CLI options, such as --csv-dir or --count.
_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "str | None": {},
    "Sequence[str]": {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI."""
    run_command(_build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse the arguments and dispatch to the selected subcommand."""
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerbstone").setLevel(logging.INFO)
    options.pop("action")(**options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbstone", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    import_parser = subparsers.add_parser(
        "import_csv", **_get_help_kwargs(import_table)
    )
    import_parser.add_argument("table", choices=TABLE_SCHEMAS)
    import_parser.add_argument("source", help="a CSV file or a folder of them")
    import_parser.add_argument("data_dir", help="the folder of the input tables")
    import_parser.add_argument(
        "--rename", action="append", default=[], type=_rename, metavar="OLD=NEW"
    )
    import_parser.add_argument(
        "--multiline", action="store_true", help="values hold line breaks"
    )
    import_parser.set_defaults(action=_import_csv)

    add_job_commands(subparsers.add_parser, get_all_jobs().values())
    return parser


def add_job_commands(
    add_parser: Callable[..., argparse.ArgumentParser], jobs: Iterable[Job]
) -> None:
    """Add a subcommand for each job, with an option for each parameter of a supported type."""
    for job in jobs:
        job_parser = add_parser(job.__name__, **_get_help_kwargs(job))
        job_parser.add_argument("data_dir", help="the folder of the input tables")
        job_parser.add_argument(
            "out_dir", help="the folder for this job's outputs and its result"
        )
        job_parser.add_argument(
            "--skip-result", action="store_true", help="store only the outputs"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if (
                parameter.name != "out_dir"
                and parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE
            ):
                job_parser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    default=parameter.default,
                    **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                )
        job_parser.set_defaults(action=_run_job, job=job)


def _get_help_kwargs(func: object) -> dict[str, str]:
    description = inspect.getdoc(func).replace("``", "")
    return {"help": description.splitlines()[0], "description": description}


def _rename(text: str) -> tuple[str, str]:
    old_name, separator, new_name = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected OLD=NEW, not {text}")
    return old_name, new_name


def _import_csv(
    table: str,
    source: str,
    data_dir: str,
    rename: list[tuple[str, str]],
    multiline: bool,
) -> None:
    import_table(
        Folder(build_session(), source), data_dir, table, dict(rename), multiline
    )


def _run_job(
    job: Job, data_dir: str, out_dir: str, skip_result: bool, **options: object
) -> None:
    spark = build_session()
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = out_dir
    result = job(spark, data_dir, **options)
    if not skip_result:
        store(result, Folder(spark, out_dir) / "result").show()
