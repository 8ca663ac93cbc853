"""Run a named job over a folder of tables and write its result.

    spark-submit -m kestrel JOB DATA_DIR OUTPUT [--format parquet|csv|json] [--master local[8]]
    python -m kestrel --list

JOB is any batch job of ``kestrel.plans`` (e.g. loan_payout_totals, management_chain).
"""

from __future__ import annotations

import argparse
import sys

from kestrel.plans import cdc, files, loans, staff, topics

_HELPERS = {"decoded", "images", "changes", "start_table", "paid_out", "deduplicated_images",
            "json_fields_split", "json_lines_split", "register_shared_views", "staff_title_manager",
            "sales_hierarchy_report_jdbc", "publish_file_lines", "publish_keyed_fanout",
            "publish_with_receipts"}


def jobs() -> dict:
    found = {}
    for mod in (cdc, files, loans, staff, topics):
        for name, fn in vars(mod).items():
            if (callable(fn) and not name.startswith("_") and name not in _HELPERS
                    and getattr(fn, "__module__", "") == mod.__name__):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kestrel", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    from kestrel.session import build_session
    spark = build_session(f"kestrel-{args.job}", args.master)
    result = available[args.job](spark, args.data_dir)
    result.write.mode("overwrite").format(args.format).save(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
