"""Run one named job on a folder of tables.

    python -m rsvpflow top_events_job /data/rsvp --show 10
    python -m rsvpflow event_changelog_to_current /data/rsvp --out /data/out/current
    python -m rsvpflow --list
"""

from __future__ import annotations

import argparse
import inspect

from rsvpflow.plans import batch, streams
from rsvpflow.session import build_session


def _jobs() -> dict:
    found = {}
    for module in (batch, streams):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ \
                    and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] \
                    == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rsvpflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as parquet to this folder instead")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(f"rsvpflow-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
