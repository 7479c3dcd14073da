"""Command line for the batch job.

    spark-submit --py-files ledgerflow.zip -m ledgerflow \\
        --input-root s3a://bank/input --output-root s3a://bank/output --format csv

or, locally, ``python -m ledgerflow --input-root ... --output-root ...``.
Exits non-zero when the run fails; nothing is reported as success unless
both outputs were written.
"""

from __future__ import annotations

import argparse
import json

from ledgerflow.plans.etl import run
from ledgerflow.session import build_session
from ledgerflow.sources.readers import FORMATS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input-root", required=True, help="folder or object-store prefix of the eight tables"
    )
    parser.add_argument("--output-root", required=True, help="folder or prefix receiving the outputs")
    parser.add_argument("--format", default="parquet", choices=FORMATS, help="stored layout of the inputs")
    parser.add_argument("--partitions", type=int, default=None, help="spread the postings outputs over this many tasks")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    result = run(
        spark,
        args.input_root,
        args.output_root,
        fmt=args.format,
        partitions=args.partitions,
    )
    print(json.dumps(result))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
