"""Command-line interface for running jobs and listing tables and releases.

Each job has a subcommand whose options are generated from the job's keyword-only parameters.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from costloom import session
from costloom.jobs import JOBS
from costloom.rules import BASE, REVISED, Rules
from costloom.sources import schemas
from costloom.sources.releases import ReleaseStore
from costloom.sources.warehouse import Warehouse

_RULE_SETS = {rules.name: rules for rules in (BASE, REVISED)}


def rule_set(choice: str) -> Rules:
    """Look up a built-in rule set by name, or load a custom one from a JSON file of :class:`Rules` fields."""
    if choice in _RULE_SETS:
        return _RULE_SETS[choice]
    path = Path(choice)
    if not path.is_file():
        raise argparse.ArgumentTypeError(
            f"expected {', '.join(_RULE_SETS)} or a JSON file, not {choice!r}"
        )
    fields = {"name": path.stem, **json.loads(path.read_text())}
    return Rules(
        **{
            field: tuple(value) if isinstance(value, list) else value
            for field, value in fields.items()
        }
    )


def input_path(choice: str) -> tuple[str, str]:
    """Parse a ``TABLE=PATH`` argument into a table name and its input path."""
    table, _, path = choice.partition("=")
    if table not in schemas.INPUTS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH for one of {', '.join(schemas.INPUTS)}"
        )
    return table, path


_ARGUMENT_OPTIONS_BY_TYPE = {
    Rules: {"type": rule_set},
    bool: {"action": argparse.BooleanOptionalAction},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="costloom", description="Encounter costs from negotiated rates."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    doc = "List the published tables, a JSON line each: the paths to read, and the versions that can be deleted."
    subparsers.add_parser("tables", help=doc, description=doc).add_argument(
        "folder", help="such as <output>/base"
    )
    doc = "List the tables of all releases, a JSON line each: whether it is current or superseded, and where it is."
    releases_parser = subparsers.add_parser("releases", help=doc, description=doc)
    releases_parser.add_argument("folder", help="the output folder of the releases")
    releases_parser.add_argument(
        "--reinstate",
        metavar="NAME",
        help="first make this superseded release current again",
    )
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument("input_dir", help="the folder of the input tables")
        job_parser.add_argument("output_dir", help="the folder to publish to")
        job_parser.add_argument(
            "--input",
            type=input_path,
            action="append",
            metavar="TABLE=PATH",
            help="read a table from another path",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                required = param.default is param.empty
                job_parser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    **_ARGUMENT_OPTIONS_BY_TYPE.get(
                        param.annotation, {"type": param.annotation}
                    ),
                    required=required,
                    default=argparse.SUPPRESS,
                    help=(
                        None
                        if required
                        else f"default: {getattr(param.default, 'name', param.default)!r}"
                    ),
                )
    return parser


def _list_tables(warehouse: Warehouse) -> None:
    for table in warehouse.tables():
        version = warehouse.current(table)
        metadata = {
            "format": version.file_format,
            "rows": version.rows,
            "paths": version.paths,
        }
        print(
            json.dumps(
                {"table": table, **metadata, "superseded": warehouse.superseded(table)}
            )
        )


def _list_releases(store: ReleaseStore, release_to_reinstate: str | None) -> None:
    if release_to_reinstate is not None:
        store.reinstate(release_to_reinstate)
    for table in store.tables():
        print(json.dumps(table._asdict()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. If a job does not publish its own tables, write its result to ``reports/<job>``."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("costloom").setLevel(logging.INFO)
    name = options.pop("job")
    job = JOBS.get(name)
    spark = session.create_builder().getOrCreate()
    for table, path in options.pop("input", None) or ():
        spark.conf.set(session.INPUT_PATH_PREFIX + table, path)
    if name == "tables":
        _list_tables(Warehouse(spark, options["folder"]))
    elif name == "releases":
        _list_releases(ReleaseStore(spark, options["folder"]), options["reinstate"])
    elif "output_dir" in inspect.signature(job).parameters:
        job(spark, **options)
    else:
        reports = Warehouse(spark, options.pop("output_dir")).section("reports")
        reports.publish(name, job(spark, **options))
