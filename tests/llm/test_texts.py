"""Operators on texts against brute force, on small tables with odd rows made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import language, line_quality, mixing, packing, quality_rules, similar_texts, training_order
from quarry.llm.encoding import WordEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, run string, rank int, key string, share long"


def words(n, seed):
    rnd = np.random.default_rng(seed)
    return [f"w{k}" for k in rnd.integers(0, 5000, n)]


def texts():
    base = words(80, 1)
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 80, 8)]
    odd = [None, "", " \n\t ", "one", "one", "a b c", "a b c", "a b c d e f g h i j", "x\n" * 12, "Ünï ß 東京 \x0b z"]
    junk = ["spam spam spam " * 30, "### $$$ " * 20, " ".join(words(4000, 3))]
    return [" ".join(base)] * 3 + near + odd + junk + [" ".join(words(60, seed)) for seed in range(10, 40)]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns with names that the operators use themselves, repeated rows, and rows without an id or a source."""
    rows = [(i, t, ["en", "de", None][i % 3], ["big", "big", "small", None][i % 4], None, "r", 1, "k", 2) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[0], rows[20], (None, "no id at all here", None, None, None, None, None, None, None)], SCHEMA).repartition(3)


def empty(docs):
    return docs.where("false")


def test_similar_texts_equal_brute_force(docs):
    rows = [r for r in docs.select("doc_id", "text").collect()]
    sets = []
    for row in rows:
        found = WORD.findall(row.text or "")
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    alike = [[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    got = similar_texts.similar_texts(docs).collect()
    assert sorted((r.doc_id or -1, r.n_links) for r in got) == sorted((r.doc_id or -1, sum(a)) for r, a in zip(rows, alike))
    groups = list(range(len(rows)))
    for _ in rows:
        groups = [min([groups[i], *(groups[j] for j, hit in enumerate(a) if hit)]) for i, a in enumerate(alike)]
    by_group = {}
    for row, group in zip(rows, groups):
        by_group.setdefault(group, set()).add(row.doc_id)
    smallest = {i: min(ids) for ids in by_group.values() if None not in ids for i in ids}
    assert {r.doc_id: r.class_id for r in got if r.doc_id is not None} == smallest
    kept = similar_texts.one_of_each(docs)
    worded = {group for group, found in zip(groups, sets) if found}
    assert kept.columns == docs.columns and kept.count() == len(worded) + sum(not found for found in sets)
    assert similar_texts.similar_texts(empty(docs)).count() == 0


def test_rules_measure_whole_texts(spark, docs):
    for row in quality_rules.measured(docs).collect():
        found, lines = WORD.findall(row.text or ""), [x for x in (row.text or "").split("\n") if WORD.search(x)]
        grams = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        again = {i + k for i in range(len(found) - 4) if grams[tuple(found[i : i + 5])] > 1 for k in range(5)}
        symbols = len(re.findall(r"[#*$%&|<>]", row.text or ""))
        want = (len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(again))
        assert want == (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert row.base_failed == (len(found) < 10 or 100 * len(again) > 20 * len(found))
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    assert quality_rules.quality_verdicts(docs, labels).count() == docs.count()
    assert quality_rules.passing(docs, labels).columns == docs.columns
    assert quality_rules.quality_verdicts(empty(docs), labels).count() == 0


def test_cutoffs_keep_false_rejection_limited(spark):
    """Half the bad texts have many symbols; a few good ones in "de" do too, more than the limit allows."""
    rows = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 'en', 'de') AS lang", "if(id % 4 < 2, 1, 0) AS quality", "100L AS n_words", "500L AS word_chars",
        "if(id % 4 >= 2 AND id % 8 >= 4 OR id % 2 = 1 AND id % 20 = 1, 120L, 0L) AS n_symbols", "0L AS n_dup_lines",
        "0L AS n_repeat_words", "1L AS n_lines", "0L AS n_marks", "false AS base_failed",
    )
    assert [(r.lang, set(r.cutoffs)) for r in quality_rules.cutoffs(rows).collect()] == [("en", {"symbols"})]
    tail = spark.range(1).select(*[quality_rules.binomial_tail(quality_rules.F.lit(x), quality_rules.F.lit(n), 0.1) for x, n in [(0, 30), (2, 40), (9, 200)]])
    from math import comb

    want = [sum(comb(n, k) * 0.1**k * 0.9 ** (n - k) for k in range(x + 1)) for x, n in [(0, 30), (2, 40), (9, 200)]]
    assert list(tail.first()) == pytest.approx(want, rel=1e-9)


def test_a_hundred_good_labels_allow_cutoffs(spark):
    """100 good texts in each of four languages; bad ones have symbols, repeated lines, or long words."""
    rows = spark.range(800).selectExpr(
        "concat('l', id % 4) AS lang", "if(id < 400, 1, 0) AS quality", "100L AS n_words", "if(id >= 400 AND id % 3 = 0, 1500L, 500L) AS word_chars",
        "if(id >= 400 AND id % 3 = 1, 60L, 0L) AS n_symbols", "if(id >= 400 AND id % 3 = 2, 5L, 0L) AS n_dup_lines",
        "0L AS n_repeat_words", "10L AS n_lines", "0L AS n_marks", "false AS base_failed",
    )
    chosen = quality_rules.cutoffs(rows)
    assert {r.lang: set(r.cutoffs) for r in chosen.collect()} == {f"l{i}": {"symbols", "dup_lines", "word_length"} for i in range(4)}
    kept = quality_rules.judged(rows, chosen).where("kept")
    assert kept.count() == kept.where("quality = 1").count() == 400
    assert quality_rules.cutoffs(rows.where("quality = 0")).count() == 0


def earned_blocks(weights, blocks):
    """Blocks that each source has earned after every slot: the others share what a used-up source leaves."""
    left, now, rows = [Fraction(n) for n in blocks], [Fraction(0)] * len(blocks), []
    for _ in range(sum(blocks)):
        time = Fraction(1)
        while time:
            active = sum(w for w, n in zip(weights, left) if n)
            step = min([time, *(n * active / w for w, n in zip(weights, left) if n)])
            for i, w in enumerate(weights):
                part = step * w / active if left[i] else 0
                left[i], now[i] = left[i] - part, now[i] + part
            time -= step
        rows.append(list(now))
    return np.array(rows)


@pytest.mark.parametrize("seed", range(30))
def test_schedule_stays_within_one_block_however_it_is_cut(seed):
    rnd = np.random.default_rng(seed)
    n = int(rnd.integers(1, 9))
    weights = [int(w) for w in rnd.choice([1, 2, 3, 7, 50, 400], n)]
    blocks = [int(b) for b in rnd.integers(1, 60, n)]
    plan = mixing.Schedule(weights, blocks)
    whole = list(plan.stretch(0, sum(blocks)))
    assert sorted(row[:2] for row in whole) == [(i, k) for i, b in enumerate(blocks) for k in range(b)]
    placed = np.cumsum([[row[0] == i for i in range(n)] for row in whole], axis=0)
    assert abs(placed - earned_blocks(weights, blocks)).max() < 1
    for size in (1, 7, 64):
        assert [row for start in range(0, len(whole), size) for row in plan.stretch(start, start + size)] == whole


def test_schedule_does_not_drift():
    thirds = mixing.Schedule(mixing.whole_weights([1 / 3] * 3), [50_000] * 3)
    source = np.array([row[0] for row in thirds.stretch(0, 150_000)])
    for i in range(3):
        assert abs(np.cumsum(source == i) - np.arange(1, 150_001) / 3).max() < 1
    weights = np.random.default_rng(1).pareto(1, 1000) + 0.01
    many = mixing.Schedule(mixing.whole_weights(weights), [10**7] * 1000)
    for start in (0, 5 * 10**6):
        source = np.array([row[0] for row in many.stretch(start, start + 20_000)])
        before = many.placed(start)
        for i, share in enumerate(weights / weights.sum()):
            assert abs(before[i] + np.cumsum(source == i) - np.arange(start + 1, start + 20_001) * share).max() < 1.01


def test_mixture_follows_its_weights(spark, docs):
    many = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source")
    mixed = mixing.mixed_sources(many, {"a": 1, "b": 1}, block_rows=1).orderBy("mix_position").collect()
    assert [r.mix_position for r in mixed] == list(range(3000))
    share = np.cumsum([r.source == "a" for r in mixed])[:1990]
    assert np.abs(share - np.arange(1, 1991) / 2).max() < 1
    sources = spark.range(3000).selectExpr("id AS doc_id", "cast(id % 500 AS string) AS source", "id AS mix_ratio", "id AS mix_slot", "id AS `a.b`")
    mixed = mixing.mixed_sources(sources, block_rows=4)
    assert mixed.select("mix_queue").distinct().count() == 500 and mixed.select("mix_position").distinct().count() == 3000
    for rows in (docs, sources):
        ordered = mixing.in_mixed_order(rows)
        assert ordered.columns == rows.columns and sorted(map(str, ordered.collect())) == sorted(map(str, rows.collect()))
    assert mixing.mixed_sources(empty(docs)).count() == 0


def test_stored_mixture_is_packed_in_its_order(spark, tmp_path):
    """The last files are the largest, which Spark reads first."""
    rows = spark.range(400).selectExpr("id AS doc_id", "array_join(transform(sequence(0, id * 5), x -> hash(id, x)), ' ') AS text")
    rows.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/mixture")
    read = spark.read.parquet(f"{tmp_path}/mixture")
    assert [r.doc_id for r in mixing.in_written_order(read).collect()] == list(range(400))
    pieces = corpus_pipeline.pack(spark, read, "").select("doc_id", "sequence_id").collect()
    parts = [part for _, part in sorted({(r.doc_id, r.sequence_id >> 33) for r in pieces})]
    assert len(parts) == 400 and parts == sorted(parts) and len(set(parts)) > 1


def test_encoder_equals_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    odd = ["It's ΑΣ İx x\x85y <|endoftext|> a<|startoftext|>b, <|ENDOFTEXT|>", "don't. Don'T! é, é. 12a3: ½ ǅ", None, "", *texts()]
    ids, counts = WordEncoder(path)(pa.array(odd))
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in odd], add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_packing_loses_no_token(docs):
    pieces = packing.packed_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), length=256).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    for i, text in enumerate(texts()):
        own = pieces[pieces.doc_id == i].sort_values("start")
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for ids in own.ids for x in ids] == want and (own.doc_tokens == len(want)).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in own.ids]
    ordered = pieces.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id").length
    assert (ordered.offset == filled.cumsum() - ordered.length).all() and filled.sum().max() <= 256
    assert (filled.sum() < 256).sum() <= docs.rdd.getNumPartitions() * 4
    assert packing.packed_documents(empty(docs)).count() == 0


def test_shards_hold_all_tokens_in_keyed_order(docs, spark, tmp_path):
    for count in (1, 2, 7, 1000, 3 << 32):
        numbers = np.arange(min(count, 1000), dtype=np.uint64)
        slots = training_order.permuted(numbers, count, 5)
        assert len(set(slots.tolist())) == len(numbers) and slots.max() < count
    rows = training_order.training_order(docs, length=128).orderBy("position").collect()
    ids, counts = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))(pa.array([r.text for r in docs.collect()]))
    kept = Counter(x for r in rows for x in r.ids[: r.n_tokens])
    assert kept == Counter(ids.tolist()) + Counter({1: len(counts)})
    assert [r.position for r in rows] == list(range(len(rows))) and [r.slot for r in rows] == sorted(r.slot for r in rows)
    assert training_order.training_order(empty(docs)).count() == 0


def test_language_and_quality_on_held_out_texts(spark, docs):
    """Made-up languages of different syllables; bad texts repeat words."""
    rnd = np.random.default_rng(2)
    kinds = {"aa": ["ta", "lo", "mi", "ren"], "bb": ["üsch", "zor", "eck", "ta"]}
    rows = []
    for i in range(600):
        lang, good = ("aa", "bb")[i % 2], int(i % 3 > 0)
        made = ["".join(rnd.choice(kinds[lang], 3)) for _ in range(40)]
        lines = [" ".join(made[k : k + 8] if good else [made[k]] * 8) for k in range(0, 40, 8)]
        rows.append((i, "\n".join(lines), lang, good))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    profiles = language.fit_profiles(table.where(~line_quality.third()))
    held = table.where(line_quality.third())
    assert language.languages(held, profiles).where("lang != lang_pred").count() <= 2
    field = line_quality.fit_line_field(table.where(~line_quality.third()).select("text", "label"))
    scored = line_quality.line_quality(held, field).join(held, "doc_id")
    assert scored.where("(score >= 0.5) != (label = 1)").count() <= 2
    odd = {r.text: (r.lang_pred, r.score) for r in language.languages(docs, profiles).collect()}
    assert odd[None] == odd[""] == odd["### $$$ " * 20] == ("und", 0.0)
    scores = {r.doc_id: r.score for r in line_quality.line_quality(docs, field).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[13] == scores[14] == 0
    assert language.languages(empty(docs), language.fit_profiles(empty(docs))).count() == 0
