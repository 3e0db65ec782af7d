"""Run a named query from the command line: `python -m tallyloom <query> <data_dir>`."""

import argparse
import inspect
from collections.abc import Sequence

from tallyloom.plans.catalog import discover_queries
from tallyloom.runtime import temporary_stages
from tallyloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """List the available queries, or run one and show or save its result."""
    queries = discover_queries()
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Without arguments, lists the queries."
    )
    parser.add_argument(
        "query", nargs="?", choices=queries, metavar="query", help="the name of a query"
    )
    parser.add_argument("data_dir", nargs="?", help="the folder with the input tables")
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; otherwise its start is shown",
    )
    parser.add_argument(
        "--master", help="the Spark master; leave out under spark-submit"
    )
    args = parser.parse_args(argv)
    if args.query is None:
        for name, query in queries.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    if args.data_dir is None:
        parser.error("a query needs a data folder")
    spark = build_session(args.master)
    with temporary_stages(spark):
        result_df = queries[args.query](spark, args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
