"""Command-line interface: ``python -m barloom JOB DATA_DIR [options]``.

Each job's keyword parameters are exposed as options, so ``as_of`` is set with ``--as-of``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame

from barloom.operators.checks import QualityError
from barloom.plans import (
    alerts,
    audits,
    comovement,
    deliveries,
    estimates,
    marts,
    nightly,
    quality,
    reports,
    revisions,
    risk,
    storage,
    streams,
)
from barloom.session import build_session
from barloom.sources.inputs import OPTIONAL_TABLES_SETTING

_JOB_MODULES = (
    nightly,
    deliveries,
    storage,
    marts,
    quality,
    audits,
    alerts,
    revisions,
    reports,
    risk,
    comovement,
    estimates,
    streams,
)

# argparse settings by parameter type. Parameters of other types can only be set from Python.
_OPTIONS = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    tuple[str, ...]: {"nargs": "+"},
    tuple[date, ...]: {
        "nargs": "+",
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
    },
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barloom", description="Run a market data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        subparser.add_argument(
            "--result", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--optional",
            nargs="+",
            metavar="TABLE",
            help="if missing, take these snapshots as empty and these settings as built in",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            param_type = parameter.annotation
            if isinstance(param_type, UnionType):
                (param_type,) = set(get_args(param_type)) - {NoneType}
            if param_type in _OPTIONS:
                flag = "--" + parameter.name.replace("_", "-")
                defaults = {
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    **({"required": True} if required else defaults),
                    **_OPTIONS[param_type]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show or save its result. Return 1 if a strict data quality check fails."""
    options = vars(_parser().parse_args(argv))
    job = jobs()[options.pop("job")]
    cores = options.pop("local")
    path = options.pop("result")
    optional_tables = options.pop("optional")
    spark_conf = (
        {OPTIONAL_TABLES_SETTING: ",".join(optional_tables)} if optional_tables else {}
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("barloom")
    logger.setLevel(logging.INFO)
    try:
        result_df = job(build_session(cores, spark_conf), **options)
    except QualityError as error:
        logger.error("%s", error)
        return 1
    if path:
        result_df.write.parquet(path)
    else:
        result_df.show(truncate=60)
    return 0
