"""The command line: one subcommand per job."""

from __future__ import annotations

import logging
from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
)
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from rideshed import settings
from rideshed.execution import create_local_df
from rideshed.operators.origin_ranges import in_range
from rideshed.plans import deliveries, imports, stages
from rideshed.plans.matrix_run import MatrixRun
from rideshed.plans.reports import REPORTS, Study
from rideshed.queries.catalog import QUERIES
from rideshed.session import create_session
from rideshed.settings import CentreGroup, Period, Routing
from rideshed.sources.matrix_table import MatrixTable
from rideshed.sources.schemas import CENTRES, OD_LINES, SCENARIOS
from rideshed.sources.study_files import PointColumns, read_input
from rideshed.sources.tables import StudyData
from rideshed.streaming import jobs
from rideshed.streaming.inbox import Inbox

Job = Callable[[SparkSession, Namespace], None]
OptionsBuilder = Callable[[ArgumentParser], None]

STREAM_JOBS: dict[str, Callable[[StudyData, str], jobs.StreamJob]] = {
    "lines": lambda data, folder: jobs.LineLoader(data.spark, folder),
    "matrix": lambda data, folder: jobs.BestMatrixJob(data.spark, folder),
    "service-area": lambda data, folder: jobs.ServiceAreaJob(
        folder, data.centres, data.scenarios
    ),
    "districts": lambda data, folder: jobs.DistrictAccessJob(
        folder, data.centres, data.scenarios, data.meshblocks
    ),
    "progress": lambda data, folder: jobs.SolverProgressJob(data.spark, folder),
}


def _period_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", default=str(settings.MORNING_PEAK.start), help="first departure"
    )
    parser.add_argument(
        "--end", default=str(settings.MORNING_PEAK.end), help="last departure"
    )


def _scenario_options(parser: ArgumentParser) -> None:
    _period_options(parser)
    parser.add_argument(
        "--scenarios",
        help="table of scenarios, in place of the default ones for --start to --end",
    )


def _routing_options(parser: ArgumentParser) -> None:
    _period_options(parser)
    parser.add_argument(
        "--step",
        type=int,
        default=settings.MORNING_PEAK.step_s,
        help="seconds between departures",
    )
    parser.add_argument(
        "--cutoff",
        type=float,
        default=settings.DEFAULT_ROUTING.cutoff_minutes,
        help="journey limit, minutes",
    )
    parser.add_argument(
        "--tolerance",
        type=float,
        default=settings.DEFAULT_ROUTING.tolerance_m,
        help="snapping limit, metres",
    )
    parser.add_argument(
        "--mode",
        choices=settings.TRAVEL_MODES,
        default=settings.DEFAULT_ROUTING.mode.name,
        help="travel mode",
    )
    parser.add_argument(
        "--ranges-per-wave",
        type=int,
        default=settings.RANGES_PER_BATCH,
        help="ranges recorded at once",
    )
    _range_options(parser)


def _range_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--range-width",
        type=int,
        default=settings.ORIGIN_RANGE_WIDTH,
        help="origin ids per range",
    )


def _threshold_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--threshold",
        type=float,
        default=settings.THRESHOLD_MINUTES,
        help="time budget, minutes",
    )


def _table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", default="matrix", help="name of the matrix table in the catalog"
    )


def _csv_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--line-breaks",
        action=BooleanOptionalAction,
        help="whether CSV values may hold line breaks",
    )


def _folder_options(parser: ArgumentParser) -> None:
    _csv_options(parser)
    parser.add_argument(
        "--recursive",
        action="store_true",
        help="read all subfolders, not only origin ranges",
    )


def _summary_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--region",
        default=settings.REGION_NAME,
        help="name of the rows for the whole region",
    )
    parser.add_argument(
        "--centre-type",
        action="append",
        metavar="NAME[=PATTERN]",
        type=lambda text: CentreGroup(*text.split("=", 1)),
        help="a type of centre to report instead of Strategic, Metro and Any; may be repeated",
    )


def _column_options(parser: ArgumentParser) -> None:
    for role, name in asdict(PointColumns()).items():
        parser.add_argument(
            f"--{role.replace('_', '-')}",
            default=name,
            help="column in the point files",
        )


def _parse_period_and_routing(args: Namespace) -> tuple[Period, Routing]:
    routing = Routing(args.cutoff, args.tolerance, settings.travel_mode(args.mode))
    return Period(args.start, args.end, args.step), routing


def _get_read_options(args: Namespace) -> dict:
    return {"line_breaks": args.line_breaks, "recursive": args.recursive}


def _open_matrix_table(spark: SparkSession, args: Namespace) -> MatrixTable:
    return MatrixTable(spark, args.table, args.table_folder).open()


def import_network(spark: SparkSession, args: Namespace) -> None:
    """Store and check nodes and walk_edges from CSV."""
    imports.import_network(spark, args.csv_folder, args.data_folder).groupBy(
        "problem"
    ).count().show()


def import_feed(spark: SparkSession, args: Namespace) -> None:
    """Store and check a GTFS feed. Import the network first."""
    nodes = StudyData(spark, args.data_folder).nodes
    calls = imports.import_transit_feed(
        spark, args.feed_folder, nodes, args.data_folder, args.line_breaks
    )
    calls.groupBy("status").count().show()


def import_inputs(spark: SparkSession, args: Namespace) -> None:
    """Store and check origins, destinations, centres, meshblocks and scenarios from CSV."""
    columns = PointColumns(
        **{role: getattr(args, role) for role in asdict(PointColumns())}
    )
    points = imports.import_study_inputs(
        spark, args.csv_folder, args.data_folder, columns
    )
    points.groupBy("role", "status").count().show()


def study(spark: SparkSession, args: Namespace) -> None:
    """Run all four stages."""
    stages.run_study(
        StudyData(spark, args.data_folder),
        args.output_folder,
        *_parse_period_and_routing(args),
        threshold_minutes=args.threshold,
        centre_types=args.centre_type or settings.CENTRE_TYPES,
        region_name=args.region,
        range_width=args.range_width,
        table_name=args.table,
        ranges_per_wave=args.ranges_per_wave,
    )


def matrix(spark: SparkSession, args: Namespace) -> None:
    """Stage 1: route the unfinished origin ranges, and print the folder of the matrix files."""
    data = StudyData(spark, args.data_folder)
    run = MatrixRun(
        data.origins,
        data.destinations,
        data.network,
        args.output_folder,
        *_parse_period_and_routing(args),
        args.range_width,
    )
    run.compute(
        in_range(*args.ranges_from, "range_start") if args.ranges_from else None,
        args.ranges_per_wave,
    )
    print(run.matrix_folder)


def load(spark: SparkSession, args: Namespace) -> None:
    """Stage 2: rebuild the matrix table from a folder of CSV files."""
    stages.load_matrix(
        spark, args.csv_folder, args.table, args.table_folder, **_get_read_options(args)
    )


def append(spark: SparkSession, args: Namespace) -> None:
    """Add a folder of CSV files to the matrix table."""
    stages.append_matrix(
        spark, args.csv_folder, args.table, args.table_folder, **_get_read_options(args)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the matrix table with only the fastest stop per meshblock, centre and departure."""
    table = _open_matrix_table(spark, args)
    deliveries.compact_matrix(table.read(), table)


def service_area(spark: SparkSession, args: Namespace) -> None:
    """Stage 3: write the service areas of the matrix table."""
    centres = read_input(spark, args.centres_path, CENTRES)
    if args.scenarios:
        scenarios = read_input(spark, args.scenarios, SCENARIOS)
    else:
        scenarios = create_local_df(
            spark, settings.default_scenarios(Period(args.start, args.end)), SCENARIOS
        )
    stages.build_service_areas(
        _open_matrix_table(spark, args),
        centres,
        scenarios,
        args.output_folder,
        args.threshold,
    )


def summary(spark: SparkSession, args: Namespace) -> None:
    """Stage 4: write the access summary from CSV or Parquet files."""
    inputs = (args.service_area_path, args.centres_path, args.meshblocks_path)
    stages.summarise_files(
        spark,
        *inputs,
        args.output_folder,
        args.centre_type or settings.CENTRE_TYPES,
        args.region,
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Sort the data folder's solver lines into accepted and quarantined ones."""
    data = StudyData(spark, args.data_folder)
    verdicts = deliveries.validate_lines(
        data.od_lines, data.meshblocks, data.centres, args.output_folder
    )
    verdicts.groupBy("verdict").sum("n_lines", "n_repeats").show()


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the data folder's solver lines as matrix CSV per origin range."""
    data = StudyData(spark, args.data_folder)
    deliveries.export_matrix(
        data.od_lines, data.origins, args.output_folder, args.range_width
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet delivery into a stored matrix in which the newest solve wins."""
    deliveries.SolvedMatrix(spark, args.store_folder).apply(
        spark.read.schema(OD_LINES).parquet(args.delivery)
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Fold a Parquet delivery into stored service areas."""
    data = StudyData(spark, args.data_folder)
    store = deliveries.ServiceAreaStore(
        args.store_folder, data.centres, data.scenarios, args.threshold
    )
    store.refresh(spark.read.schema(OD_LINES).parquet(args.delivery)).groupBy(
        "change"
    ).count().show()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a result current while solver lines land in an inbox folder."""
    job = STREAM_JOBS[args.keep](StudyData(spark, args.data_folder), args.output_folder)
    options = {"interval": args.interval, "line_breaks": args.line_breaks is not False}
    job.start(
        Inbox(spark, args.inbox_folder, args.format, **options)
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and write its rows as Parquet to the new subfolder 'result'."""
    chosen = (Period(args.start, args.end), args.threshold)
    if args.name in REPORTS:
        rows = _open_matrix_table(spark, args).read() if args.table_folder else None
        result = REPORTS[args.name](
            Study(StudyData(spark, args.data_folder), args.output_folder, *chosen, rows)
        )
    elif (
        chosen != (settings.MORNING_PEAK, settings.THRESHOLD_MINUTES)
        or args.table_folder
    ):
        raise ValueError(
            f"a period, threshold or matrix table applies only to: {', '.join(REPORTS)}"
        )
    else:
        result = QUERIES[args.name](spark, args.data_folder)
    result.write.parquet(f"{args.output_folder}/result")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "rideshed",
        description="Public-transport accessibility analysis on Apache Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(job: Job, paths: str, *option_groups: OptionsBuilder) -> ArgumentParser:
        texts = {
            "help": job.__doc__,
            "description": job.__doc__,
            "formatter_class": ArgumentDefaultsHelpFormatter,
        }
        command = commands.add_parser(job.__name__.replace("_", "-"), **texts)
        command.set_defaults(job=job)
        for path in paths.split():
            command.add_argument(path)
        for add_options in option_groups:
            add_options(command)
        return command

    add(import_network, "csv_folder data_folder")
    add(import_feed, "feed_folder data_folder", _csv_options)
    add(import_inputs, "csv_folder data_folder", _column_options)
    add(
        study,
        "data_folder output_folder",
        _routing_options,
        _threshold_options,
        _summary_options,
        _table_options,
    )
    add(matrix, "data_folder output_folder", _routing_options).add_argument(
        "--ranges-from",
        nargs=2,
        type=int,
        metavar=("LOW", "HIGH"),
        help="only ranges that start in [LOW, HIGH)",
    )
    add(load, "csv_folder table_folder", _table_options, _folder_options)
    add(append, "csv_folder table_folder", _table_options, _folder_options)
    add(compact, "table_folder", _table_options)
    add(
        service_area,
        "table_folder centres_path output_folder",
        _table_options,
        _threshold_options,
        _scenario_options,
    )
    add(
        summary,
        "service_area_path centres_path meshblocks_path output_folder",
        _summary_options,
    )
    add(validate, "data_folder output_folder")
    add(export, "data_folder output_folder", _range_options)
    add(upsert, "delivery store_folder")
    add(refresh, "data_folder delivery store_folder", _threshold_options)
    streaming = add(stream, "data_folder inbox_folder output_folder", _csv_options)
    streaming.add_argument(
        "--keep", choices=STREAM_JOBS, required=True, help="the result to keep current"
    )
    streaming.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="format of the deliveries",
    )
    streaming.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    querying = add(
        query,
        "data_folder output_folder",
        _period_options,
        _threshold_options,
        _table_options,
    )
    querying.add_argument(
        "--name",
        choices=QUERIES,
        required=True,
        metavar="NAME",
        help=", ".join(QUERIES),
    )
    querying.add_argument(
        "--table-folder",
        help="report on this matrix table instead of the delivered lines",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rideshed").setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or create_session(), args)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
