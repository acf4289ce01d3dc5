"""Command line: number of distinct words of a text source.

    python -m quarry.plans.word_count_cli <folder> [table] [--column value]

`folder` holds the input tables; `table` (default book_lines) is a table of
text lines. Prints the source and its distinct word count.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quarry.operators import text_stats as ts
from quarry.sources.feeds import FeedTables


def distinct_words(spark: SparkSession, folder: str, table: str = "book_lines", column: str = "value") -> int:
    lines = FeedTables(spark, folder).table(table)
    return ts.distinct_count(ts.tokenize_lines(lines, column)).first().distinct_count


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Count the distinct words of a table of text lines.")
    parser.add_argument("folder")
    parser.add_argument("table", nargs="?", default="book_lines")
    parser.add_argument("--column", default="value")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("distinct-words").getOrCreate()
    n = distinct_words(spark, args.folder, args.table, args.column)
    print(f"{args.folder}/{args.table}: {n} distinct words")


if __name__ == "__main__":
    main()
