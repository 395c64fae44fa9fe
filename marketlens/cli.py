"""Command-line interface for listing and running jobs."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from marketlens.catalog import Job, get_jobs
from marketlens.listings.sample import DEFAULT_RULES
from marketlens.session import build_session
from marketlens.sources.dumps import write_dump


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run a CLI command against the jobs in `offered`, which defaults to all registered jobs."""
    offered = offered or get_jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        lines = (
            f"{name:28} {job.__doc__.splitlines()[0]}" for name, job in offered.items()
        )
        print("\n".join(lines))
        return

    job = offered.get(args.job)
    if job is None:
        parser.error(f"there is no job {args.job}; the command 'list' shows them all")
    parameters = _build_job_parameters(job, args)
    if unsupported := _find_unsupported_parameters(job, parameters):
        parser.error(f"{args.job} has no use for: {', '.join(unsupported)}")
    if missing := _find_missing_parameters(job, parameters):
        parser.error(f"{args.job} needs: {', '.join(f'--{name}' for name in missing)}")

    result = job(build_session(args.master), args.data_dir, **parameters)
    if args.parquet:
        result.write.parquet(args.parquet)
    elif args.csv:
        write_dump(result, args.csv)
    else:
        result.show(args.show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", help="the job's name")
    run.add_argument(
        "data_dir", help="the folder of the tables, or catalog:<schema>,<schema>"
    )
    run.add_argument("--master", help="the Spark master, unless spark-submit names one")
    run.add_argument("--output-dir", help="where a job that stores tables keeps them")
    run.add_argument(
        "--core-city", help="the city that forms the core region of the sample"
    )
    run.add_argument(
        "--settlement-type", help="the settlement type that the sample keeps"
    )
    range_kwargs = {"type": int, "nargs": 2, "metavar": ("FROM", "TO")}
    run.add_argument(
        "--years", **range_kwargs, help="the years of publication that are studied"
    )
    run.add_argument(
        "--unit-prices", **range_kwargs, help="the plausible prices per square metre"
    )
    run.add_argument(
        "--town-share", type=float, help="the share of towns in the scorecard"
    )
    run.add_argument(
        "--min-purchases", type=int, help="the purchases that make a regular buyer"
    )
    for role in ("adverts", "game", "output"):
        run.add_argument(
            f"--{role}-schema", help=f"the catalog schema of the {role} tables"
        )
    run.add_argument("--report", help="the one report of the studies that is asked for")
    run.add_argument(
        "--buckets", type=int, help="the buckets of each large table that is loaded"
    )
    flag_kwargs = {"action": "store_true", "default": None}
    run.add_argument(
        "--allow-expiry",
        **flag_kwargs,
        help="let a stream go on without files it has taken",
    )
    run.add_argument("--seed", type=int, help="the seed of a job that draws at random")
    output = run.add_mutually_exclusive_group()
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print so many rows"
    )
    output.add_argument(
        "--parquet", metavar="FOLDER", help="write the result to a new folder"
    )
    output.add_argument(
        "--csv", metavar="FOLDER", help="write the result to a new folder as CSV"
    )
    return parser


def _build_job_parameters(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    def get_args(*names: str) -> dict[str, Any]:
        return {
            name: value for name in names if (value := getattr(args, name)) is not None
        }

    parameters = get_args(
        "output_dir", "seed", "years", "town_share", "min_purchases", "allow_expiry"
    )
    parameters |= get_args(
        "adverts_schema", "game_schema", "output_schema", "report", "buckets"
    )
    rule_overrides = get_args("core_city", "settlement_type")
    price_args = get_args("unit_prices")
    # The price range overrides a sample rule unless the job accepts it as its own parameter.
    (
        rule_overrides if _find_unsupported_parameters(job, price_args) else parameters
    ).update(price_args)
    if rule_overrides:
        parameters["rules"] = replace(DEFAULT_RULES, **rule_overrides)
    return parameters


def _find_unsupported_parameters(job: Job, parameters: dict[str, Any]) -> list[str]:
    return [
        name for name in parameters if name not in inspect.signature(job).parameters
    ]


def _find_missing_parameters(job: Job, parameters: dict[str, Any]) -> list[str]:
    _, _, *job_params = inspect.signature(job).parameters.values()
    required = (param.name for param in job_params if param.default is param.empty)
    return [name for name in required if name not in parameters]
