"""Run a billing job on a folder of Parquet tables or on catalog tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from outfall.catalog import Job, jobs
from outfall.config import BillingRules, InvalidParameter
from outfall.session import get_session
from outfall.sources.schemas import SchemaError
from outfall.sources.stored import overwrite_table

PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job_name, input_dir, table_mappings, output = (
        options.pop(key) for key in ("job", "input", "table", "output")
    )
    job = jobs()[job_name]
    source = input_dir or dict(pair.partition("=")[::2] for pair in table_mappings)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("outfall").setLevel(logging.INFO)
    spark = get_session(f"outfall {job_name}")
    try:
        if "output" in inspect.signature(job).parameters:
            result_df = job(spark, source, output, **options)
        else:
            result_df = job(spark, source, **options)
            result_df = (
                overwrite_table(result_df, output, job_name) if output else result_df
            )
    except (InvalidParameter, SchemaError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog} {job_name}: {error}\n")
    result_df.show(PREVIEW_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="outfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        input_group = subparser.add_mutually_exclusive_group(required=True)
        input_group.add_argument(
            "--input", help="folder with one <table>.parquet per input table"
        )
        input_group.add_argument(
            "--table",
            nargs="+",
            metavar="TABLE=NAME",
            help="catalog name of each input table",
        )
        subparser.add_argument("--output", help="folder for the job's tables")
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each keyword-only parameter, inferring its type from the default. Rules take JSON."""
    for name, default in (job.__kwdefaults__ or {}).items():
        if isinstance(default, BillingRules):
            kwargs = {"type": billing_rules, "metavar": "JSON"}
        elif name == "cycles" or isinstance(default, tuple):
            kwargs = {"type": int if name == "cycles" else str, "nargs": "+"}
        else:
            kwargs = (
                {"action": "store_true"}
                if default is False
                else {"type": type(default)}
            )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )


def billing_rules(text: str) -> BillingRules:
    """Parse billing rules from a JSON object; omitted fields keep their defaults."""
    return BillingRules(**json.loads(text))
