"""Command line: convert, verify, ingest or watch delimited text files, preview, report home matches, run SQL.

Examples::

    python -m ferry convert parquet:/in/users avro:/out/users
    python -m ferry convert avro:/in/episodes csv:/out/episodes --option delimiter='|'
    python -m ferry ingest /in/dumps avro:/out/dump --delimiter '\\u0001' \\
        --names "uno dos tres cuatro cinco seis siete ocho nueve diez once" --rejected /out/rejected
    python -m ferry preview csv_header:/in/roster -n 20
    python -m ferry home-matches /in/match-files --team "CD Montañera" --rejected /out/rejected
    python -m ferry verify parquet:/in/episodes avro:/out/episodes
    python -m ferry watch /landing/matches parquet:/tables/matches --delimiter '::' \\
        --names "match_id season matchday home_team away_team home_goals away_goals match_date epoch_text" \\
        --rejected /tables/match-rejects --checkpoint /checkpoints/matches --every "1 minute"
    python -m ferry sql /warehouse "SELECT season, count(*) FROM matches WHERE home_team = :team GROUP BY season" \\
        --param team="CD Montañera"
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ferry.plans.ingest import ingest_files_resumably, ingest_text_files
from ferry.operators.compare import multiset_diff
from ferry.plans.jobs import convert, preview
from ferry.plans.matches import report_home_matches
from ferry.plans.views import run_sql
from ferry.sinks.writers import write
from ferry.sources.formats import Format, Source, Target
from ferry.sources.readers import load, read_text_lines
from ferry.streaming.files import start_split_files


def _location(text: str) -> tuple[Format, str]:
    fmt, sep, path = text.partition(":")
    if not sep or not path:
        raise argparse.ArgumentTypeError(f"expected FORMAT:PATH, got {text!r}")
    return Format.of(fmt), path


def _options(pairs: list[str]) -> dict[str, str]:
    options = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {pair!r}")
        options[key] = value
    return options


def _delimiter(text: str) -> str:
    return text.encode("utf-8").decode("unicode_escape") if "\\u" in text or "\\x" in text else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ferry", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(dest="command", required=True)

    conv = commands.add_parser("convert", help="copy a table from one format to another")
    conv.add_argument("source", type=_location)
    conv.add_argument("target", type=_location)
    conv.add_argument("--read-option", action="append", default=[], metavar="KEY=VALUE")
    conv.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="writer option")
    conv.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append", "ignore"])

    ing = commands.add_parser("ingest", help="split delimited text files (plain or .gz) into named columns")
    ing.add_argument("path")
    ing.add_argument("target", type=_location)
    ing.add_argument("--delimiter", required=True, type=_delimiter)
    ing.add_argument("--names", help="space-separated column names; default column_1..column_N from the first line")
    ing.add_argument("--rejected", help="Parquet folder for lines with too few fields; without it they fail the job")
    ing.add_argument("--text-copy", help="folder for a decompressed copy of the lines")
    ing.add_argument("--drop-trailing-empty", action="store_true", help="drop trailing empty fields, as the JVM's String.split does")

    res = commands.add_parser("ingest-resumable", help="ingest delimited files into Avro, resuming after a stop")
    res.add_argument("path", help="folder of delivered files, plain or .gz")
    res.add_argument("out_dir", help="folder for data/ (Avro), rejected/ and commits/")
    res.add_argument("--delimiter", required=True, type=_delimiter)
    res.add_argument("--names", required=True, help="space-separated column names")
    res.add_argument("--files-per-commit", type=int, default=None, help="by default 16 for each core")

    prev = commands.add_parser("preview", help="print the schema and the first rows of a table")
    prev.add_argument("source", type=_location)
    prev.add_argument("-n", type=int, default=20)
    prev.add_argument("--order-by", nargs="*", default=None)
    prev.add_argument("--read-option", action="append", default=[], metavar="KEY=VALUE")

    home = commands.add_parser("home-matches", help="one team's home matches from '::'-separated match files")
    home.add_argument("path", help="folder of match text files, plain or .gz")
    home.add_argument("--team", required=True)
    home.add_argument("--rejected", help="Parquet folder for lines with fewer than nine fields")
    home.add_argument("--target", type=_location, help="write the matches here (FORMAT:PATH) instead of printing them")

    sql = commands.add_parser("sql", help="run Spark SQL over views of the stored deliveries")
    sql.add_argument("tables_dir", help="folder holding match_lines.parquet, dump_lines.parquet, ...")
    sql.add_argument("query", help="views: matches, rejected_match_lines, appearances, episodes, users, clubs")
    sql.add_argument("--param", action="append", default=[], metavar="KEY=VALUE", help="named parameter for :KEY")
    sql.add_argument("--target", type=_location, help="write the result here (FORMAT:PATH) instead of printing it")

    ver = commands.add_parser("verify", help="list rows whose number of copies differs between two tables")
    ver.add_argument("source", type=_location)
    ver.add_argument("target", type=_location)
    ver.add_argument("--target", dest="report", type=_location, help="write the differences here (FORMAT:PATH)")

    watch = commands.add_parser("watch", help="split delimited files as they arrive in a folder (Structured Streaming)")
    watch.add_argument("incoming", help="watched folder; files must appear atomically (write elsewhere, then move)")
    watch.add_argument("target", type=_location, help="FORMAT:PATH for accepted rows, one batch_id=<n> folder per micro-batch")
    watch.add_argument("--delimiter", required=True, type=_delimiter)
    watch.add_argument("--names", required=True, help="space-separated column names")
    watch.add_argument("--rejected", required=True, help="Parquet folder for lines with too few fields")
    watch.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    watch.add_argument("--every", default=None, help="trigger interval such as '30 seconds'; default: process what is there and stop")
    watch.add_argument("--files-per-batch", type=int, default=None, help="by default all that have arrived")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ferry-{args.command}").getOrCreate()
    if args.command == "convert":
        (sfmt, spath), (tfmt, tpath) = args.source, args.target
        convert(spark, Source(spath, sfmt, _options(args.read_option)), Target(tpath, tfmt, _options(args.option), args.mode))
    elif args.command == "ingest":
        tfmt, tpath = args.target
        ingest_text_files(
            spark,
            args.path,
            args.delimiter,
            Target(tpath, tfmt),
            names=args.names,
            rejected_target=Target(args.rejected, Format.PARQUET) if args.rejected else None,
            text_copy_target=Target(args.text_copy, Format.TEXT) if args.text_copy else None,
            drop_trailing_empty=args.drop_trailing_empty,
        )
    elif args.command == "ingest-resumable":
        ingest_files_resumably(spark, args.path, args.delimiter, args.names, args.out_dir, args.files_per_commit)
    elif args.command == "watch":
        tfmt, tpath = args.target
        trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
        query = start_split_files(
            spark,
            args.incoming,
            args.delimiter,
            args.names,
            tpath,
            args.rejected,
            args.checkpoint,
            out_format=tfmt,
            trigger=trigger,
            max_files_per_trigger=args.files_per_batch,
        )
        query.awaitTermination()
    elif args.command == "verify":
        (sfmt, spath), (tfmt, tpath) = args.source, args.target
        source = load(spark, Source(spath, sfmt))
        target = load(spark, Source(tpath, tfmt, schema=source.schema if tfmt in (Format.CSV, Format.JSON) else None))
        target = target.select(*[target[f.name].cast(f.dataType).alias(f.name) for f in source.schema.fields])
        differences = multiset_diff(source, target)
        if args.report:
            rfmt, rpath = args.report
            write(differences, Target(rpath, rfmt))
        else:
            differences.show(truncate=False)
    elif args.command == "sql":
        result = run_sql(spark, args.tables_dir, args.query, _options(args.param))
        if args.target:
            tfmt, tpath = args.target
            write(result, Target(tpath, tfmt))
        else:
            result.show(truncate=False)
    elif args.command == "home-matches":
        matches = report_home_matches(spark, read_text_lines(spark, args.path), args.team, args.rejected)
        if args.target:
            tfmt, tpath = args.target
            write(matches, Target(tpath, tfmt))
        else:
            matches.show(truncate=False)
    else:
        fmt, path = args.source
        df = load(spark, Source(path, fmt, _options(args.read_option)))
        df.printSchema()
        preview(df, args.n, args.order_by).show(args.n, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
