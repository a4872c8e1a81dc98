"""Load tables, run a task's stages, search and submit its models, or run a single job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from foldcraft import streaming
from foldcraft.plans import accounts, claims, images, scores, seasons, tuning
from foldcraft.plans.accounts.task import TASK as ACCOUNTS
from foldcraft.plans.claims.task import TASK as CLAIMS
from foldcraft.plans.images.task import TASK as IMAGES
from foldcraft.plans.seasons.task import TASK as SEASONS
from foldcraft.plans.stages import STAGES, TabularTask
from foldcraft.plans.tabular import TableSpec, run_tabular_pipeline
from foldcraft.runtime import start_session
from foldcraft.sources.csv import LineOptions
from foldcraft.sources.loading import load_tables
from foldcraft.sources.project import Project
from foldcraft.sources.tables import SCHEMAS

TASKS = {"claims": CLAIMS, "accounts": ACCOUNTS, "seasons": SEASONS, "images": IMAGES}

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (claims, accounts, seasons, images, scores, tuning, streaming)
    for name in package.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("foldcraft").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: error: {exc}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foldcraft", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    project_args = argparse.ArgumentParser(add_help=False)
    project_args.add_argument(
        "--project-dir",
        required=True,
        help="where tables, sets, models and predictions are kept",
    )

    csv_args = argparse.ArgumentParser(add_help=False, parents=[project_args])
    csv_args.add_argument(
        "--crlf", action="store_true", help="the CSV files have Windows line ends"
    )
    csv_args.add_argument(
        "--quoted-breaks",
        action="store_true",
        help="text may hold line breaks; one task reads a file",
    )

    load_parser = subparsers.add_parser(
        "load", parents=[csv_args], help="turn CSV files and pictures into raw tables"
    )
    load_parser.add_argument(
        "sources",
        nargs="+",
        metavar="TABLE=PATH",
        help="CSV, or for image_files a folder of pictures",
    )
    load_parser.add_argument(
        "--schema",
        help="the DDL schema of the CSV files, if they are not tables of a ready-made task",
    )
    load_parser.set_defaults(command=_run_load)

    table_parser = subparsers.add_parser(
        "table",
        parents=[csv_args],
        help="take your own CSV tables to a prediction file",
    )
    table_parser.add_argument("train_csv")
    table_parser.add_argument("test_csv")
    table_parser.add_argument(
        "--schema",
        required=True,
        help="the training rows' DDL schema; test rows lack the label",
    )
    table_parser.add_argument("--id", required=True, help="the column that names a row")
    table_parser.add_argument(
        "--label", required=True, help="the column of zeros and ones to predict"
    )
    table_parser.add_argument(
        "--drop", nargs="+", default=(), help="columns that are no features"
    )
    table_parser.add_argument(
        "--no-indicators",
        nargs="+",
        default=(),
        help="text columns with too many levels",
    )
    table_parser.set_defaults(command=_run_table)

    for name, task in TASKS.items():
        task_parser = subparsers.add_parser(
            name, parents=[project_args], help=f"run stages of the {name} task"
        )
        task_parser.add_argument(
            "--stages", nargs="+", choices=STAGES, default=STAGES, help="default: all"
        )
        task_parser.add_argument(
            "--data-dir", help="the folder of the raw tables; the data stage needs it"
        )
        task_parser.add_argument(
            "--model", choices=list(task.models), help="default: the first"
        )
        task_parser.add_argument(
            "--resume",
            action="store_true",
            help="skip the data stage if it has run to its end",
        )
        task_parser.set_defaults(command=_run_task, task=name)

    model_args = argparse.ArgumentParser(add_help=False, parents=[project_args])
    model_args.add_argument(
        "task",
        choices=[name for name, task in TASKS.items() if isinstance(task, TabularTask)],
    )
    model_args.add_argument("--model", help="default: the task's first")
    search_parser = subparsers.add_parser(
        "search",
        parents=[model_args],
        help="choose a model's settings on the stored sets",
    )
    search_parser.add_argument(
        "--one-at-a-time",
        action="store_true",
        help="vary each setting alone, not in combinations",
    )
    search_parser.set_defaults(command=_search)
    submit_parser = subparsers.add_parser(
        "submit", parents=[model_args], help="retrain from saved settings and predict"
    )
    submit_parser.set_defaults(command=_submit)

    job_parser = subparsers.add_parser(
        "job", help="run one job and show or store its result"
    )
    job_parser.add_argument(
        "name", choices=list(JOBS), metavar="name", help="see the command 'jobs'"
    )
    job_parser.add_argument(
        "--data-dir", required=True, help="the folder of the raw tables"
    )
    job_parser.add_argument(
        "--project-dir",
        help="where the job keeps what it stores, if it stores anything",
    )
    job_parser.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it, its first rows are shown",
    )
    job_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _open_project(options: argparse.Namespace) -> Project:
    return Project.at(start_session(), options.project_dir)


def _run_load(options: argparse.Namespace) -> None:
    if not all("=" in source for source in options.sources):
        raise ValueError("Give each source as TABLE=PATH.")
    sources = dict(source.split("=", 1) for source in options.sources)
    schemas = dict.fromkeys(sources, options.schema) if options.schema else SCHEMAS
    load_tables(_open_project(options), sources, _get_line_format(options), schemas)


def _run_table(options: argparse.Namespace) -> None:
    spec = TableSpec(
        options.schema, options.id, options.label, options.drop, options.no_indicators
    )
    run_tabular_pipeline(
        _open_project(options),
        spec,
        options.train_csv,
        options.test_csv,
        _get_line_format(options),
    )


def _get_line_format(options: argparse.Namespace) -> LineOptions:
    return LineOptions("\r\n" if options.crlf else "\n", options.quoted_breaks)


def _run_task(options: argparse.Namespace) -> None:
    spark = start_session(f"foldcraft {options.task}")
    task = TASKS[options.task]
    task.run(
        spark,
        options.stages,
        options.project_dir,
        options.data_dir,
        options.model,
        options.resume,
    )


def _search(options: argparse.Namespace) -> None:
    TASKS[options.task].search(
        _open_project(options), options.model, options.one_at_a_time
    ).orderBy("mean_log_loss").show()


def _submit(options: argparse.Namespace) -> None:
    TASKS[options.task].submit(_open_project(options), options.model)


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    job_kwargs = (
        {"project_dir": options.project_dir}
        if "project_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(
        start_session(f"foldcraft {options.name}"), options.data_dir, **job_kwargs
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")
