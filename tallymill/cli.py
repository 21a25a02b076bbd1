"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Collection, Mapping, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial
from types import NoneType
from typing import Any, get_args

from pyspark.sql import DataFrame

from tallymill.catalog import JOBS, Job
from tallymill.plans.averages import Pairs, state_averages
from tallymill.plans.recommendations import recommend_for_user
from tallymill.plans.words import top_words
from tallymill.session import build_session
from tallymill.sources.tables import SCHEMAS, DataLocation, table_path
from tallymill.streaming.run import StreamRun

# Help text by option name. An option has the same meaning in every job that accepts it.
OPTION_HELP = {
    "block_size": "raters of a movie that are compared with each other",
    "budget": "size of the mix against that of the corpus",
    "end": "first moment after the period, as an ISO date or time in UTC",
    "end_id": "id that closes every document",
    "files_per_batch": "most files to take in at once",
    "first_day": "weekday on which weeks begin",
    "folds": "number of folds",
    "gap": "longest pause within a session, in seconds",
    "hub": "id of the airport to start from",
    "interval": "keep watching for files this often, such as '1 minute'",
    "iterations": "number of iterations",
    "late_from": "minutes of delay from which a flight is late",
    "length": "movies on a user's list",
    "max_epochs": "most passes over one source",
    "min_common": "fewest shared movies, or raters, for a pair to count",
    "min_length": "fewest code points in a word",
    "model_path": "folder of the stored model",
    "n_factors": "latent factors per user and movie",
    "neighbors": "nearest neighbours per user",
    "penalty": "regularization of the factors",
    "predicate": "SQL condition on the edges",
    "quarantine": "new folder for the refused lines",
    "query_every": "every id that this divides is a query",
    "reset": "probability that a walk restarts",
    "seed": "seed of the random choices",
    "source": "id of the person to start from",
    "sql": "query on the view",
    "start": "first moment of the period, as an ISO date or time in UTC",
    "store": "folder in which the job keeps its tables between runs",
    "strict": "fail on the first malformed line",
    "support": "share of all occurrences that makes a word frequent",
    "threshold": "least similarity or score",
    "tokenizer": "vocabulary file (default: the usual one in TOKENIZER_DIR)",
    "tolerance": "largest relative error",
    "top": "rows in the ranking",
    "train_share": "share of the records to train on",
    "user": "id of the user",
    "width": "words in a shingle",
}

# Required on the CLI: in the Python API these default to scratch directories deleted on exit.
_PERSISTENT_PATH_OPTIONS = ("model_path", "quarantine", "store")


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    tables: Collection[str] = SCHEMAS,
) -> None:
    """Run the job selected by the arguments, and write or print its result."""
    parser = build_parser(jobs, tables)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    data = _resolve_inputs(args, tables)
    if not data:
        parser.error("say where the input is, with --data or --table")
    result_df = job(build_session(args.job), data, **_build_job_kwargs(job, args))
    if args.output:
        result_df.write.parquet(args.output)
    elif job in _PRINTERS:
        _PRINTERS[job](result_df)
    else:
        result_df.show(args.rows, truncate=False)


def build_parser(jobs: Mapping[str, Job], tables: Collection[str]) -> ArgumentParser:
    """Build the argument parser for the given jobs and input table names."""
    parser = ArgumentParser(
        prog="tallymill", description="Run one analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_input_and_output(subparser, job, tables)
        for option in _get_job_options(job):
            if option.annotation is StreamRun:
                for field in fields(StreamRun):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def _add_input_and_output(
    parser: ArgumentParser, job: Job, tables: Collection[str]
) -> None:
    parser.add_argument(
        "--data", metavar="FOLDER", help="holds each table as NAME.parquet"
    )
    parser.add_argument(
        "--table",
        action="append",
        type=partial(_table, names=tables),
        metavar="NAME=PATH",
        help="read one table from this path: Parquet, text or CSV",
    )
    if job is state_averages:
        parser.add_argument(
            "--pair",
            action="append",
            type=_parse_pair,
            metavar="KEY=AMOUNT",
            help="one input row",
        )
    parser.add_argument(
        "--output", metavar="FOLDER", help="write Parquet to this new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )


def _add_option(
    parser: ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    option_type = next(
        (arg for arg in get_args(annotation) if arg is not NoneType), annotation
    )
    converter = datetime.fromisoformat if option_type is date else option_type
    help_text = OPTION_HELP.get(name, "")
    if option_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif default is inspect.Parameter.empty or name in _PERSISTENT_PATH_OPTIONS:
        parser.add_argument(flag, type=converter, required=True, help=help_text)
    else:
        help_text += "" if default is None else " (default: %(default)s)"
        parser.add_argument(flag, type=converter, default=default, help=help_text)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _build_job_kwargs(job: Job, args: Namespace) -> dict[str, Any]:
    def get_option_value(option: inspect.Parameter) -> Any:
        if option.annotation is StreamRun:
            return StreamRun(
                *(getattr(args, field.name) for field in fields(StreamRun))
            )
        return getattr(args, option.name)

    return {option.name: get_option_value(option) for option in _get_job_options(job)}


def _resolve_inputs(args: Namespace, tables: Collection[str]) -> DataLocation | Pairs:
    default_paths = (
        {name: table_path(args.data, name) for name in tables} if args.data else {}
    )
    return getattr(args, "pair", None) or default_paths | dict(args.table or [])


def _table(text: str, names: Collection[str]) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in names or not path:
        raise ArgumentTypeError(
            f"expected NAME=PATH with a NAME among {', '.join(names)}"
        )
    return name, path


def _parse_pair(text: str) -> tuple[str, int]:
    key, amount = text.rsplit("=", 1)
    return key, int(amount)


def _print_words(words: DataFrame) -> None:
    for row in sorted(words.collect(), key=lambda row: row.rank):
        print(f"{row.word}\t{row.n}")


def _print_titles(movies: DataFrame) -> None:
    for row in sorted(movies.collect(), key=lambda row: row.rank):
        title = (
            f"(movie {row.movie_id}, not in the catalog)"
            if row.title is None
            else row.title
        )
        print(f"{row.rank}. {title}")


# Short ranked lists that read better as plain lines than as a table.
_PRINTERS = {top_words: _print_words, recommend_for_user: _print_titles}
