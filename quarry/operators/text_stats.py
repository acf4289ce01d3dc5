"""Word statistics over lines of text.

All statistics count the tokens of `tokenize_lines`. Counting is a
groupBy/count, which Spark runs as a partial (map-side) aggregate, a hash
exchange on the word and a final aggregate, so very frequent words such as
'the' are combined before the shuffle and never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.tokens import first_char, line_pieces, piece_token, split_lines
from quarry.operators.sequence import with_neighbours
from quarry.sources.tables import materialised

VOWELS = ["a", "e", "i", "o", "u"]


def tokenize_lines(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per kept token: the `keep` columns, piece_no (1-based) and token."""
    keep = keep or []
    pieces = lines.select(*keep, F.posexplode(line_pieces(value_col)).alias("_pos", "_piece"))
    tokens = pieces.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("piece_no"),
        piece_token("_piece").alias("token"),
    )
    return tokens.where(F.col("token") != "")


def text_tokens(book_lines: DataFrame) -> DataFrame:
    """line_id, piece_no, token for every token of every line."""
    return tokenize_lines(book_lines, "value", ["line_id"])


def document_lines(documents: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Split multi-line texts into one row per line (CR LF, CR or LF); NULL text gives none."""
    keep = keep or []
    return documents.select(*keep, F.explode(split_lines(text_col)).alias("value"))


def document_tokens(documents: DataFrame) -> DataFrame:
    return tokenize_lines(document_lines(documents, keep=["doc_id"]), "value", ["doc_id"])


def word_frequency(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """word, count: occurrences of every distinct token."""
    return tokens.groupBy(F.col(token_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def top_words(freq: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent words, ties by word in code-point order (a top-k, no full sort)."""
    return freq.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)


def distinct_count(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """One row: number of distinct tokens (0 for no tokens)."""
    words = tokens.select(F.col(token_col).alias("word")).distinct()
    return words.agg(F.count(F.lit(1)).alias("distinct_count"))


def approx_distinct_count(tokens: DataFrame, token_col: str = "token", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct tokens (relative standard deviation `rsd`)."""
    return tokens.agg(
        F.coalesce(F.approx_count_distinct(token_col, rsd), F.lit(0)).cast("bigint").alias("distinct_count_approx")
    )


def top_words_bounded(tokens: DataFrame, n: int = 10, token_col: str = "token", tracked: int = 10_000) -> DataFrame:
    """word, approx_count of the n most frequent tokens, for texts with too many words to count each.

    Every task keeps a frequent-items sketch of at most `tracked` words, and only sketches are
    shuffled and merged. A count is off by at most 3.5 / (`tracked` / 0.75) of all tokens, and exact
    while there are fewer words than that. Ten times as many words as asked for leave the
    sketch, so that ties are broken by word.
    """
    top = tokens.agg(F.expr(f"approx_top_k(`{token_col}`, {10 * n}, {tracked})").alias("top"))
    found = top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count"))
    return top_words(found, n).select("word", F.col("count").alias("approx_count"))


def hapax_words(freq: DataFrame) -> DataFrame:
    """Words that occur exactly once."""
    return freq.where(F.col("count") == 1)


def hapax_sample(freq: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """A reproducible sample of n once-only words: the n with the smallest seeded hash."""
    once = hapax_words(freq)
    return (
        once.withColumn("_h", F.xxhash64(F.lit(seed), F.col("word")))
        .orderBy("_h", "word")
        .limit(n)
        .select("word", "count")
    )


def first_letter_histogram(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """first_letter, count over token occurrences."""
    return tokens.groupBy(first_char(token_col).alias("first_letter")).agg(F.count(F.lit(1)).alias("count"))


def top_first_letters(hist: DataFrame, n: int = 5) -> DataFrame:
    return hist.orderBy(F.col("count").desc(), F.col("first_letter").asc()).limit(n)


def vowel_consonant_totals(hist: DataFrame) -> DataFrame:
    """type ('vowel' for a e i o u, else 'consonant', apostrophe included), total_count, type_count."""
    kind = F.when(F.col("first_letter").isin(VOWELS), F.lit("vowel")).otherwise(F.lit("consonant"))
    return hist.groupBy(kind.alias("type")).agg(
        F.sum("count").cast("bigint").alias("total_count"),
        F.count("first_letter").alias("type_count"),
    )


def word_totals(freq: DataFrame) -> DataFrame:
    """One row: tokens, distinct_words, once_words, from a word frequency table."""
    return freq.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.count(F.when(F.col("count") == 1, True)).alias("once_words"),
    )


def book_word_stats(book_lines: DataFrame) -> DataFrame:
    """Per book: lines, tokens, distinct_words, once_words (zeros for a book without tokens)."""
    lines = book_lines.groupBy("book").agg(F.count(F.lit(1)).alias("lines"))
    tokens = tokenize_lines(book_lines, "value", ["book"])
    per_word = tokens.groupBy("book", "token").agg(F.count(F.lit(1)).alias("n"))
    per_book = per_word.groupBy("book").agg(
        F.sum("n").cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.count(F.when(F.col("n") == 1, True)).alias("once_words"),
    )
    out = lines.join(per_book, "book", "left")
    return out.select(
        "book",
        "lines",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tokens", "distinct_words", "once_words")],
    )


def top_words_per_group(tokens: DataFrame, group_col: str, n: int = 3) -> DataFrame:
    """Per group: the n most frequent words with rank 1..n, ties by word.

    Counting is aggregated per (group, word) first, so the window ranks one
    row per distinct word of a group rather than every occurrence, and
    Spark's rank-limit pushdown keeps only n candidates per group before the
    exchange.
    """
    counts = tokens.groupBy(group_col, F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(group_col).orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(group_col, "rank", "word", "count")


def term_weights(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Per file and distinct word: count, books (files with the word), and weight, its TF-IDF.

    `lines` has source_file and value, `names` the source_file of all files, which count in the
    IDF even without a word. The weight is the word's share of the file's tokens times
    ln(files / files with the word).
    """
    counts = tokenize_lines(lines, "value", ["source_file"]).groupBy("source_file", F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("count")
    )
    counts = materialised(counts)
    totals = materialised(counts.groupBy("source_file").agg(F.sum("count").alias("tokens")))
    spread = materialised(counts.groupBy("word").agg(F.count(F.lit(1)).alias("books")))
    files = names.agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("count") / F.col("tokens") * F.log(F.col("files") / F.col("books"))
    joined = counts.join(totals, "source_file").join(spread, "word").crossJoin(F.broadcast(files))
    return joined.select(F.col("source_file").alias("book"), "word", "count", "books", weight.alias("weight"))


def word_pairs(book_lines: DataFrame) -> DataFrame:
    """first_word, next_word, count and lift of every pair of tokens that follow each other in a book.

    Lines are read in order of line_no, then line_id; line ends and dropped pieces do not part a pair.
    The lift says how many times more often the pair occurs than if words followed each other by chance.
    Each line gets the first token of its book's next line with tokens, so a long book is spread over tasks.
    """
    words = F.filter(F.transform(line_pieces("value"), piece_token), lambda token: token != "")
    lines = book_lines.select("book", "line_no", "line_id", words.alias("tokens")).where(F.size("tokens") > 0)
    following = {"after": F.struct("book", F.col("tokens")[0].alias("token"))}
    lines = with_neighbours(lines, [F.col("book"), F.col("line_no"), F.col("line_id")], following)
    same_book = F.col("after.book") == F.col("book")
    nexts = F.concat(F.slice("tokens", 2, F.size("tokens")), F.when(same_book, F.array("after.token")).otherwise(F.array().cast("array<string>")))
    pairs = lines.select(F.inline(F.arrays_zip(F.col("tokens").alias("first_word"), nexts.alias("next_word")))).where("next_word IS NOT NULL")
    counts = materialised(pairs.groupBy("first_word", "next_word").agg(F.count(F.lit(1)).alias("count")))
    firsts = materialised(counts.groupBy("first_word").agg(F.sum("count").alias("as_first")))
    seconds = materialised(counts.groupBy("next_word").agg(F.sum("count").alias("as_next")))
    total = firsts.agg(F.sum("as_first").alias("pairs"))
    joined = counts.join(firsts, "first_word").join(seconds, "next_word").crossJoin(F.broadcast(total))
    lift = F.col("count").cast("double") * F.col("pairs") / (F.col("as_first").cast("double") * F.col("as_next"))
    return joined.select("first_word", "next_word", "count", lift.alias("lift"))
