"""Command line: ``python -m tripcast <command> ...``.

Commands:

* ``clean-trips --input_path FILE --output_path DIR``: validate and clean a
  raw trip file into the processed trip folder.
* ``refresh --trips FILE --weather LANDING --warehouse DIR [--weather-format table|json] [--database NAME]``:
  rebuild the whole warehouse in order, from a table of landed weather files or their JSON folder.
* ``stream-weather --landing DIR --output DIR --checkpoint DIR [--table dim_weather|weather_data]
  [--format table|json] [--max-files-per-trigger N]``: ingest newly landed weather files, then stop.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from tripcast.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripcast")
    sub = p.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean-trips")
    clean.add_argument("--input_path", required=True)
    clean.add_argument("--output_path", required=True)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("--trips", required=True)
    refresh.add_argument("--weather", required=True)
    refresh.add_argument("--weather-format", choices=("table", "json"), default="table")
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--database", default=None)
    stream = sub.add_parser("stream-weather")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--table", choices=("dim_weather", "weather_data"), default="dim_weather")
    stream.add_argument("--format", choices=("table", "json"), default="json")
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(f"tripcast-{args.command}")
    if args.command == "clean-trips":
        from tripcast.plans.loads import write_processed_trips
        from tripcast.sources.trips import read_trip_file

        rows = write_processed_trips(read_trip_file(spark, args.input_path), args.output_path)
        print(json.dumps({"processed_rows": rows, "output_path": args.output_path}))
    elif args.command == "refresh":
        from tripcast.plans.loads import refresh_warehouse

        wh, result = refresh_warehouse(
            spark, args.trips, args.weather, args.warehouse, args.database, weather_format=args.weather_format
        )
        print(json.dumps({"database": wh.database, "row_counts": result.row_counts}))
    else:
        from tripcast.streaming import weather_ingest

        start = weather_ingest.stream_dim_weather if args.table == "dim_weather" else weather_ingest.stream_weather_data
        start(spark, args.landing, args.output, args.checkpoint, landing_format=args.format,
              max_files_per_trigger=args.max_files_per_trigger)
        print(json.dumps({"output": args.output}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
