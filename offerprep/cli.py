"""Turn supplier price lists into sourcing shortlists. All commands are non-interactive."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from offerprep.functions.brands import FIRST_TOKEN, HYPHEN
from offerprep.jobs import all_jobs
from offerprep.options import MAX_RANK, MIN_STOCK, Options
from offerprep.plans.intake import (
    to_offer_inputs,
    load_workbook_folder,
    report_on_workbooks,
)
from offerprep.plans.staged import STAGES, StagedRun, StageError
from offerprep.session import build_session
from offerprep.sinks.worklists import export_worklist
from offerprep.sources.aliases import build_alias_table
from offerprep.sources.export_files import FILE_FORMATS
from offerprep.sources.exports import scan_table
from offerprep.sources.inputs import InputError, Inputs, read_parquet
from offerprep.sources.workbooks import OfferScan
from offerprep.storage.folders import glob, save_table
from offerprep.streaming.workbooks import InboxReports
from offerprep.upkeep.archive import LineArchive, split_by_month
from offerprep.upkeep.index import ListingIndex, open_run
from offerprep.upkeep.lookups import LookupStore

_PARQUET_INPUTS = ("offer_files", "offer_lines", "header_aliases")
_EXPORTED_INPUTS = {
    "catalog": "catalog_listings",
    "restrictions": "restricted_brands",
    "lookup": "lookup_listings",
    "market": "market_listings",
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        args.handler(
            SparkSession.getActiveSession()
            or build_session(args.master, dict(args.conf)),
            args,
        )
    except (InputError, StageError) as error:
        print(f"offerprep: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> None:
    run = open_run(
        _load_inputs(spark, args),
        _options(args),
        not args.same_options,
        _load_listing_index(spark, args),
    )
    print(
        f"{save_table(run.report, f'{args.out}/report').count()} rows in {args.out}/report"
    )


def _cmd_worklist(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = _load_inputs(spark, args)
    folder = f"{args.out}/barcode_worklist"
    if args.inbox:
        inputs = inputs.replacing(**to_offer_inputs(_scan_inbox(inputs, args)))
    missing = open_run(
        inputs, _options(args), index=_load_listing_index(spark, args)
    ).missing_barcodes
    print(
        f"{export_worklist(missing, 'barcode', folder).count()} barcodes in {folder}/list"
    )


def _cmd_workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = _load_inputs(spark, args)
    scan = _scan_inbox(inputs, args)
    index = _load_listing_index(spark, args)
    report_on_workbooks(
        inputs, scan, args.out, args.run_date, _options(args), args.report_name, index
    )
    _print_delivery_summary(spark.read.parquet(f"{args.out}/workbooks/index"), args.out)


def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = _with_default_aliases(_load_inputs(spark, args))
    run_date = None if args.every else args.run_date
    job = InboxReports(
        inputs,
        args.inbox,
        args.out,
        _options(args),
        run_date,
        _load_listing_index(spark, args),
    )
    if args.every:
        job.start(processingTime=f"{args.every} seconds").awaitTermination()
    version_count, report_count = (
        job.catch_up().selectExpr("count(*)", "count(report_path)").first()
    )
    print(
        f"{version_count} versions in {args.out}/ledger, {report_count} reports in {args.out}/workbooks/files"
    )
    if args.compact:
        _print_obsolete_folders(job.compact())


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    index = ListingIndex(spark, f"{args.out}/index")
    index.rebuild(open_run(_load_inputs(spark, args), _options(args)))
    print(f"{index.read().count()} rows in {index.path}")
    _print_obsolete_folders(index.release())


def _cmd_update(spark: SparkSession, args: argparse.Namespace) -> None:
    index = ListingIndex(spark, f"{args.out}/index")
    inputs = _load_inputs(spark, args)
    folder = f"{args.out}/asin_worklist"
    updaters = {
        "lookup_listings": index.add_lookup,
        "market_listings": index.apply_market,
    }
    provided_tables = [name for name in updaters if name in inputs]
    if not index.exists():
        raise InputError(f"{index.path} holds no listing index.")
    if not provided_tables:
        raise InputError("Name the new exports with --lookup, --market or both.")
    inputs.check(provided_tables)
    for name in provided_tables:
        updaters[name](inputs[name], args.label)
    print(
        f"{export_worklist(index.unpriced_asins(), 'asin', folder).count()} ASINs to request in {folder}/list"
    )


def _cmd_lookups(spark: SparkSession, args: argparse.Namespace) -> None:
    store = LookupStore(spark, args.out)
    if not store.load(args.exports):
        print("These files are loaded already")
    print(
        f"{store.lookup().count()} rows in {args.out}/lookup, {store.rejects().count()} in {args.out}/rejects"
    )
    if skipped_count := store.files().filter("file_format IS NULL").count():
        print(
            f"{skipped_count} files of other formats were not read; see {args.out}/files"
        )


def _cmd_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    archive = LineArchive(spark, f"{args.out}/lines")
    if args.add:
        lines = read_parquet(spark, args.add)
        for label, batch in (
            {args.label: lines} if args.label else split_by_month(lines, args.run_date)
        ).items():
            print(
                f"Batch {label} is {'there already' if archive.has_batch(label) else 'new'}"
            )
            archive.append(batch, label)
    if args.compact:
        _print_obsolete_folders(archive.compact())
    print(f"{archive.read().count()} lines in {archive.path}")


def _cmd_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = _load_inputs(spark, args)
    if args.inbox and args.stage == "prepare":
        inputs = inputs.replacing(
            **to_offer_inputs(_scan_inbox(inputs, args), args.report_name)
        )
    run = StagedRun(inputs, args.out, _options(args))
    getattr(run, args.stage)(redo=args.redo)
    print(f"Stage {args.stage} is complete in {args.out}")
    if args.workbooks and args.stage == "report":
        _print_delivery_summary(run.deliver(args.run_date, args.report_name), args.out)


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    settings = {"out_dir": args.out, "run_date": args.run_date}
    job_kwargs = {
        name: value
        for name, value in settings.items()
        if name in inspect.signature(job).parameters
    }
    result = save_table(job(spark, args.data, **job_kwargs), f"{args.out}/result")
    print(f"{result.count()} rows in {args.out}/result")


def _scan_inbox(inputs: Inputs, args: argparse.Namespace) -> OfferScan:
    scan = load_workbook_folder(_with_default_aliases(inputs), args.inbox, args.out)
    print(f"{scan.rejected.count()} files set aside in {args.out}/rejected")
    return scan


def _with_default_aliases(inputs: Inputs) -> Inputs:
    return (
        inputs
        if "header_aliases" in inputs
        else inputs.replacing(header_aliases=build_alias_table(inputs.spark))
    )


def _load_listing_index(
    spark: SparkSession, args: argparse.Namespace
) -> ListingIndex | None:
    return ListingIndex(spark, args.index) if args.index else None


def _print_obsolete_folders(folders: list[str]) -> None:
    for folder in folders:
        print(f"No longer read, and yours to delete: {folder}")


def _print_delivery_summary(index: DataFrame, out_dir: str) -> None:
    written_count, oversized_count = index.selectExpr(
        "count(path)", "count_if(path IS NULL)"
    ).first()
    print(f"{written_count} reports in {out_dir}/workbooks/files")
    if oversized_count:
        print(
            f"{oversized_count} reports are too large for a sheet; their rows are in {out_dir}/report"
        )


def _load_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    arg_values = vars(args)
    tables = {
        name: read_parquet(spark, arg_values[name])
        for name in _PARQUET_INPUTS
        if arg_values[name]
    }
    for kind, name in _EXPORTED_INPUTS.items():
        if arg_values[kind] and (
            args.format or not _is_parquet_table(spark, arg_values[kind])
        ):
            tables[name] = scan_table(
                spark, arg_values[kind], kind, args.format, multi_line=args.multi_line
            )
        elif arg_values[kind]:
            tables[name] = read_parquet(spark, arg_values[kind])
    return Inputs(spark, args.data, **tables)


def _is_parquet_table(spark: SparkSession, path: str) -> bool:
    return path.rstrip("/").endswith(".parquet") or bool(
        glob(spark, f"{path}/part-00000-*.parquet")
    )


def _options(args: argparse.Namespace) -> Options:
    return Options(
        min_stock=args.min_stock,
        max_rank=args.max_rank,
        use_lookup=not args.skip_lookup,
        drop_restricted=args.drop_restricted,
        brand_rule=args.brand_rule,
        allowed_brands=tuple(args.allow_brand),
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--out", required=True, help="folder for the results")
    common.add_argument("--master", help="Spark master, unless spark-submit sets one")
    common.add_argument(
        "--conf",
        type=lambda text: text.split("=", 1),
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting; may be repeated",
    )
    common.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=datetime.now(timezone.utc).date(),
        help="default: today in UTC",
    )

    sourcing = argparse.ArgumentParser(add_help=False, parents=[common])
    inputs = sourcing.add_argument_group("inputs")
    inputs.add_argument(
        "--data", help="folder of <table>.parquet for the inputs not named below"
    )
    for name in (*_PARQUET_INPUTS, *_EXPORTED_INPUTS):
        inputs.add_argument(f"--{name.replace('_', '-')}", metavar="PATH")
    inputs.add_argument(
        "--format",
        choices=FILE_FORMATS,
        help="of the catalog, restrictions, lookup and market files (default: a Parquet table, or files of any format)",
    )
    inputs.add_argument(
        "--multi-line",
        action=argparse.BooleanOptionalAction,
        help="whether CSV cells may hold line breaks (default: find out)",
    )
    options = sourcing.add_argument_group("thresholds and switches")
    options.add_argument(
        "--min-stock",
        type=int,
        default=MIN_STOCK,
        help="lowest stock kept (default: %(default)s)",
    )
    options.add_argument(
        "--max-rank",
        type=int,
        default=MAX_RANK,
        help="ranks must be below (default: %(default)s)",
    )
    options.add_argument(
        "--skip-lookup",
        action="store_true",
        help="do not recover barcodes that the catalog lacks",
    )
    options.add_argument(
        "--drop-restricted",
        action="store_true",
        help="drop the lines of restricted brands",
    )
    options.add_argument(
        "--brand-rule", choices=(FIRST_TOKEN, HYPHEN), default=FIRST_TOKEN
    )
    options.add_argument(
        "--allow-brand",
        action="append",
        default=[],
        metavar="BRAND",
        help="may be repeated",
    )

    naming = argparse.ArgumentParser(add_help=False, parents=[sourcing])
    naming.add_argument(
        "--report-name",
        metavar="NAME",
        help="of the spreadsheets (default: that of each price list)",
    )

    index_parent = argparse.ArgumentParser(add_help=False)
    index_parent.add_argument(
        "--index",
        metavar="PATH",
        help="a stored index, in place of catalog, lookup and market",
    )

    parser = argparse.ArgumentParser(prog="offerprep", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    report = commands.add_parser(
        "report",
        parents=[sourcing, index_parent],
        help="shortlist offers loaded as tables",
    )
    report.add_argument(
        "--same-options",
        action="store_true",
        help="ignore the offers' own thresholds and switches",
    )
    report.set_defaults(handler=_cmd_report)

    worklist = commands.add_parser(
        "worklist",
        parents=[sourcing, index_parent],
        help="list the barcodes to look up",
    )
    worklist.add_argument(
        "--inbox", help="take the offers from these .xlsx price lists"
    )
    worklist.set_defaults(handler=_cmd_worklist)

    workbooks = commands.add_parser(
        "workbooks",
        parents=[naming, index_parent],
        help="make a report for each workbook",
    )
    workbooks.add_argument("inbox", help="folder of .xlsx price lists, or one of them")
    workbooks.set_defaults(handler=_cmd_workbooks)

    watch = commands.add_parser(
        "watch",
        parents=[sourcing, index_parent],
        help="report on each new version in an inbox",
    )
    watch.add_argument("inbox", help="folder to which .xlsx price lists are delivered")
    watch.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running, and date reports as they arrive",
    )
    watch.add_argument(
        "--compact",
        action="store_true",
        help="compact the stream's tables after catching up",
    )
    watch.set_defaults(handler=_cmd_watch)

    index = commands.add_parser(
        "index",
        parents=[sourcing],
        help="store each barcode's listings and market values",
    )
    index.set_defaults(handler=_index)

    update = commands.add_parser(
        "update",
        parents=[sourcing],
        help="add lookup and market exports to a stored index",
    )
    update.add_argument(
        "--label",
        required=True,
        help="of these exports; those of a known label change nothing",
    )
    update.set_defaults(handler=_cmd_update)

    lookups = commands.add_parser(
        "lookups", parents=[common], help="load hand-saved lookup exports"
    )
    lookups.add_argument("exports", help="folder of CSV, Parquet and .xlsx files")
    lookups.set_defaults(handler=_cmd_lookups)

    archive = commands.add_parser(
        "archive",
        parents=[common],
        help="add to the archive of offer lines, or compact it",
    )
    archive.add_argument("--add", metavar="PATH", help="Parquet table of offer lines")
    archive.add_argument(
        "--label", help="of that batch (default: a batch for each month that is over)"
    )
    archive.add_argument("--compact", action="store_true")
    archive.set_defaults(handler=_cmd_archive)

    stage = commands.add_parser(
        "stage", parents=[naming], help="run one stage and stop for the next export"
    )
    stage.add_argument("stage", choices=STAGES)
    stage.add_argument(
        "--redo", action="store_true", help="run it even if it is complete"
    )
    stage.add_argument(
        "--inbox", help="for prepare: take the offers from these .xlsx price lists"
    )
    stage.add_argument(
        "--workbooks",
        action="store_true",
        help="for report: also write a spreadsheet per offer",
    )
    stage.set_defaults(handler=_cmd_stage)

    run = commands.add_parser(
        "run", parents=[common], help="run any job and save what it returns"
    )
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of <table>.parquet")
    run.set_defaults(handler=_cmd_run)
    return parser
