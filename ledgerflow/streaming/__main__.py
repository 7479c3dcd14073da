"""Command line for the streaming jobs.

    python -m ledgerflow.streaming clean --source s3a://landing/postings \\
        --accounts-root s3a://bank/input --output s3a://bank/stream/cleaned \\
        --quarantine s3a://bank/stream/orphans --checkpoint s3a://bank/stream/_progress

    python -m ledgerflow.streaming loan-report --source s3a://landing/loans \\
        --accounts-root s3a://bank/input --report s3a://bank/stream/report \\
        --checkpoint s3a://bank/stream/_report_progress

The jobs run until stopped; ``--once`` consumes what has landed and exits.
Restarting with the same ``--checkpoint`` resumes without losing or repeating
rows.
"""

from __future__ import annotations

import argparse

from ledgerflow.session import build_session
from ledgerflow.sources.readers import FORMATS, read_table
from ledgerflow.streaming.jobs import run_until_idle, start_clean_stream, start_loan_report_stream


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow.streaming", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--source", required=True, help="landing folder the files arrive in")
    common.add_argument("--accounts-root", required=True, help="root holding the accounts table")
    common.add_argument("--accounts-format", default="parquet", choices=FORMATS)
    common.add_argument("--format", default="parquet", choices=FORMATS, help="layout of the landing files")
    common.add_argument("--checkpoint", required=True, help="folder for the saved progress")
    common.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    common.add_argument("--interval", default="10 seconds", help="trigger interval")
    common.add_argument("--once", action="store_true", help="consume what has landed, then exit")
    common.add_argument("--master", default=None)
    clean = jobs.add_parser("clean", parents=[common], help="clean postings into a table and a quarantine")
    clean.add_argument("--output", required=True)
    clean.add_argument("--quarantine", required=True)
    report = jobs.add_parser("loan-report", parents=[common], help="keep the loan report current")
    report.add_argument("--report", required=True)
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"ledgerflow-{args.job}")
    accounts = read_table(spark, args.accounts_root, "accounts", args.accounts_format)
    options = dict(
        checkpoint=args.checkpoint,
        fmt=args.format,
        max_files_per_trigger=args.max_files,
        available_now=args.once,
        interval=args.interval,
    )
    if args.job == "clean":
        streams = start_clean_stream(spark, args.source, accounts, args.output, args.quarantine, **options)
    else:
        streams = (start_loan_report_stream(spark, args.source, accounts, args.report, **options),)
    run_until_idle(*streams)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
