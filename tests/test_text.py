"""Tokeniser and word statistics on small invented lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import text_stats as ts


def lines(spark, values, book="b"):
    rows = [(i + 1, book, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, book string, line_no int, value string")


def tokens_of(spark, values):
    return [r.token for r in ts.text_tokens(lines(spark, values)).orderBy("line_id", "piece_no").collect()]


def test_token_rules(spark):
    # Each piece is cut at single spaces; only a leading run of a-z and ' is kept.
    got = tokens_of(
        spark,
        ["hello, “word _emph_ well-known don't don’t 'tis 1abc été naïve"],
    )
    assert got == ["hello", "well", "don't", "don", "'tis", "na"]


def test_spaces_tabs_and_empty_lines(spark):
    got = ts.text_tokens(lines(spark, ["a  b", "c\td e", "", "   "])).orderBy("line_id", "piece_no").collect()
    assert [(r.line_id, r.piece_no, r.token) for r in got] == [(1, 1, "a"), (1, 3, "b"), (2, 1, "c"), (2, 2, "e")]


def test_case_does_not_matter(spark):
    assert tokens_of(spark, ["The THE the"]) == ["the", "the", "the"]


def test_frequency_laws(spark):
    df = lines(spark, ["the cat the", "the dog", "the cat"])
    freq = ts.word_frequency(ts.text_tokens(df))
    got = {r.word: r["count"] for r in freq.collect()}
    assert got == {"the": 4, "cat": 2, "dog": 1}
    assert {r.word for r in ts.hapax_words(freq).collect()} == {"dog"}
    assert ts.distinct_count(ts.text_tokens(df)).first().distinct_count == 3
    top = [(r.word, r["count"]) for r in ts.top_words(freq, 2).collect()]
    assert top == [("the", 4), ("cat", 2)]


def test_distinct_of_empty_text_is_zero(spark):
    df = lines(spark, ["", " ", "123"])
    assert ts.distinct_count(ts.text_tokens(df)).first().distinct_count == 0
    assert ts.approx_distinct_count(ts.text_tokens(df)).first().distinct_count_approx == 0


def test_first_letters_and_vowels(spark):
    df = lines(spark, ["apple 'tis banana egg cat"])
    hist = ts.first_letter_histogram(ts.text_tokens(df))
    got = {r.type: (r.total_count, r.type_count) for r in ts.vowel_consonant_totals(hist).collect()}
    assert got == {"vowel": (2, 2), "consonant": (3, 3)}


def test_book_stats_with_a_book_without_tokens(spark):
    df = lines(spark, ["a b a", "c"], "one").unionByName(lines(spark, ["", "42"], "two"))
    got = {r.book: tuple(r)[1:] for r in ts.book_word_stats(df).collect()}
    assert got == {"one": (2, 4, 3, 2), "two": (2, 0, 0, 0)}


def test_top_words_per_group_ties_by_word(spark):
    df = lines(spark, ["b a c b a d"], "x")
    toks = ts.tokenize_lines(df, "value", ["book"])
    got = [(r["rank"], r.word, r["count"]) for r in ts.top_words_per_group(toks, "book", 3).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_document_lines_split_on_every_break(spark):
    docs = spark.createDataFrame([(1, "one two\r\nthree\rfour\nfive"), (2, None)], "doc_id long, text string")
    got = [r.token for r in ts.document_tokens(docs).collect()]
    assert sorted(got) == ["five", "four", "one", "three", "two"]


def test_hapax_sample_is_five_words_seen_once(spark):
    words = " ".join(f"w{'x' * i}" for i in range(1, 30)) + " the the"
    freq = ts.word_frequency(ts.text_tokens(lines(spark, [words])))
    sample = ts.hapax_sample(freq, 5).collect()
    assert len({r.word for r in sample}) == 5
    assert all(r["count"] == 1 and r.word != "the" for r in sample)


@pytest.mark.parametrize("parts", [1, 4])
def test_approx_top_words_bounds(spark, parts):
    # Skewed invented vocabulary: word k appears about 3000/k times.
    words = []
    for k in range(1, 400):
        words += [f"w{k}"] * max(1, 3000 // k)
    df = spark.createDataFrame([(w,) for w in words], "token string").repartition(parts)
    eps = 0.0005
    n = len(words)
    exact = ts.word_frequency(df).collect()
    kth = sorted((r["count"] for r in exact), reverse=True)[9]
    true = {r.word: r["count"] for r in exact}
    got = ts.top_words_bounded(df, 10).collect()
    assert len(got) == 10 and len({r.word for r in got}) == 10
    for r in got:
        assert abs(r.approx_count - true[r.word]) <= eps * n
        assert true[r.word] >= kth - 2 * eps * n
    listed = {r.word for r in got}
    for w, c in true.items():
        if c > kth + 2 * eps * n:
            assert w in listed


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(20000).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("token"))
    est = ts.approx_distinct_count(df).first().distinct_count_approx
    assert abs(est - 20000) <= 0.05 * 20000


def test_pairs_cross_lines_but_not_books(spark):
    rows = [(1, "a", 2, "the end"), (2, "a", 1, "of the 123 cat"), (3, "a", 3, "77 --"), (4, "a", 4, "end"), (5, "b", 1, "the"), (6, "c", 1, "the The")]
    df = spark.createDataFrame(rows, "line_id long, book string, line_no int, value string")
    got = {(r.first_word, r.next_word): (r["count"], round(r.lift, 6)) for r in ts.word_pairs(df).collect()}
    assert got == {
        ("of", "the"): (1, 2.0),
        ("the", "cat"): (1, 2.0),
        ("cat", "the"): (1, 2.0),
        ("the", "end"): (1, 1.0),
        ("end", "end"): (1, 3.0),
        ("the", "the"): (1, round(6 / 9, 6)),
    }
    assert ts.word_pairs(df.where("false")).count() == 0


def test_sketched_top_words_stay_within_their_error(spark):
    """60,000 different words, far more than the sketch keeps, in several partitions."""
    rare = spark.range(0, 60_000, 1, 8).select(F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij").alias("token"))
    often = spark.range(0, 90_000, 1, 8).select(F.concat(F.lit("w"), F.char(97 + F.floor(F.sqrt(F.col("id") % 400)))).alias("token"))
    tokens = rare.union(often)
    exact = {r.word: r["count"] for r in ts.word_frequency(tokens).collect()}
    got = {r.word: r.approx_count for r in ts.top_words_bounded(tokens, 10).collect()}
    allowed = 0.0005 * 150_000
    tenth = sorted(exact.values())[-10]
    assert len(got) == 10 and all(abs(n - exact[word]) <= allowed and exact[word] >= tenth - 2 * allowed for word, n in got.items())
    assert {word for word, n in exact.items() if n > tenth + 2 * allowed} <= set(got)
    assert ts.top_words_bounded(tokens.where("false")).count() == 0
