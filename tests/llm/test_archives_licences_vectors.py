"""Archives, licences and vectors against brute force, on small tables made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np

from quarry.llm import licenses, near_vectors, warc


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>one</p>", None, "", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "<p>one</p>", "Grüße 東京\n", "<p>one</p>", ""]
    urls = ["http://www.b.org/x?q=1", None, "https://a.org", "http://b.org/", "http://a.org/z\r\nWARC-Type: y", "", "http://a.org/a", "http://a.org"]
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string, digest string")
    name = warc.write_archive(pages.repartition(3), f"{tmp_path}/archive")
    read = {r.page_id: r for r in warc.read_archive(spark, f"{tmp_path}/archive", name).collect()}
    first = {}
    for i, text in enumerate(html):
        body = (text or "").encode()
        own = first.setdefault(body, i)
        assert read[i].payload_bytes == len(body)
        assert read[i].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (read[i].record_type, read[i].refers_to) == (("response", None) if own == i else ("revisit", own))
        assert read[i].payload == (body if own == i else None)
    rows = warc.archived(pages, least=5).collect()
    assert [(r.url_key, r.page_id) for r in rows] == sorted((r.url_key, r.page_id) for r in rows)
    assert {r.page_id for r in rows if r.record_type == "revisit"} == {4, 6}
    assert warc.archived(pages.where("false")).count() == 0


def test_loser_tree_merges_runs():
    rnd = np.random.default_rng(4)
    for count in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted(rnd.integers(0, 50, rnd.integers(0, 20)).tolist()) for _ in range(count)]
        assert list(warc.LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_licences_from_lines_and_directories(spark):
    files = [
        ("lib/LICENSE", "Some words first.\nReleased under the MIT License."),
        ("lib/a.txt", "nothing"), ("lib/deep/er/b.txt", None), ("lib/deep/LICENSE", "no licence here"),
        ("lib/c.txt", "text\nLicensed under the Apache License, Version 2.0."),
        ("other/d.txt", "A driving license is needed for this trip and that is all"), ("top.txt", ""), (None, "x"),
        ("lib/gpl/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("lib/gpl/e.txt", "e"),
    ]
    table = spark.createDataFrame([(p, t, "x") for p, t in [*files, files[1]]], "path string, text string, folder string")
    got = {r.path: (r.licence, r.licence_from) for r in licenses.file_licences(table).collect()}
    assert got == {
        "lib/LICENSE": ("MIT", "lib/LICENSE"), "lib/a.txt": ("MIT", "lib"), "lib/deep/er/b.txt": (None, None),
        "lib/deep/LICENSE": (None, None), "lib/c.txt": ("Apache-2.0", "lib/c.txt"), "other/d.txt": (None, None),
        "top.txt": (None, None), None: (None, None), "lib/gpl/COPYING": ("GPL-3.0", "lib/gpl/COPYING"),
        "lib/gpl/e.txt": ("GPL-3.0", "lib/gpl"),
    }
    assert licenses.file_licences(table.where("false")).count() == 0


def test_licences_are_named_and_unknown_terms_end_inheritance(spark):
    """Short files made up for the test."""
    files = [
        ("LICENSE", "Released under the MIT License."), ("a.c", "Licensed under the GPLv3 license"),
        ("b.txt", "A license is required to drive this version of the car under the law"),
        ("vendor/LICENSE", "All rights reserved. This software is confidential."), ("vendor/a.c", "int a;"),
        ("two/LICENSE-MIT", "Released under the MIT License."), ("two/NOTICE", "Thanks to all."), ("two/x.c", "int x;"),
        ("blank/LICENSE", " "), ("blank/y.c", "int y;"),
    ]
    got = licenses.file_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.licence, r.licence_from) for r in got} == {
        "LICENSE": ("MIT", "LICENSE"), "a.c": ("GPL-3.0", "a.c"), "b.txt": ("MIT", ""), "vendor/LICENSE": (None, None),
        "vendor/a.c": (None, None), "two/LICENSE-MIT": ("MIT", "two/LICENSE-MIT"), "two/NOTICE": ("MIT", "two"),
        "two/x.c": ("MIT", "two"), "blank/LICENSE": ("MIT", ""), "blank/y.c": ("MIT", ""),
    }


def test_licence_at_the_top_reaches_all_folders(spark):
    files = [("LICENSE", "Released under the MIT License."), ("a.txt", "a"), ("src/b.txt", "b"), ("src/deep/c.txt", "c")]
    got = licenses.file_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.licence, r.licence_from) for r in got} == {
        "LICENSE": ("MIT", "LICENSE"), "a.txt": ("MIT", ""), "src/b.txt": ("MIT", ""), "src/deep/c.txt": ("MIT", ""),
    }


def test_licence_texts_headers_and_identifiers(spark):
    known = dict(licenses.templates()[-10:])
    untitled = known["MIT"][known["MIT"].index("Permission is") :]
    header = """# A tool.
#
# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU General Public License
# as published by the Free Software Foundation; either version 2
# of the License, or (at your option) any later version.

print("hello")"""
    files = [(f"{name}/COPYING", name, text) for name, text in known.items()] + [
        ("mit/LICENSE", "MIT", untitled), ("a.py", "GPL-2.0", header), ("b.py", "GPL-3.0", header.replace("version 2", "version 3")),
        ("c.c", "BSD-2-Clause", "/*\n * " + known["BSD-2-Clause"].replace("\n", "\n * ") + "\n */\nint main() {}"),
        ("d.c", "GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only\nint x;"), ("e.c", "EPL-2.0", "/* SPDX-License-Identifier: EPL-2.0 */"),
        ("f.rs", "MIT OR Apache-2.0", "// SPDX-License-Identifier: MIT OR Apache-2.0"),
    ]
    table = spark.createDataFrame([(path, text) for path, _, text in files], "path string, text string")
    assert {r.path: r.licence for r in licenses.own_licences(table).collect()} == {path: name for path, name, _ in files}


def test_near_vectors_equal_brute_force(spark):
    rnd = np.random.default_rng(9)
    rows = [rnd.standard_normal(16) for _ in range(300)]
    centre = rnd.standard_normal(16)
    rows += [centre + 0.15 * rnd.standard_normal(16) for _ in range(120)] + [rows[0] * 3, rows[1]]
    table = [(i, v.tolist(), i % 2) for i, v in enumerate(rows)]
    odd = [[0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, None, [], [1.0, 2.0]]
    table += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0].tolist(), None), (5, rows[5].tolist(), 1)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    got = near_vectors.near_vectors(frame).collect()
    good = [(i, np.array(v), label) for i, v, label in table if i < 1000]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in good])
    label = np.array([x for _, _, x in good])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :]) & ~np.eye(len(good), dtype=bool)
    want = sorted([(i, int(n)) for (i, _, _), n in zip(good, linked.sum(axis=1))] + [(i, 0) for i, _, _ in table if i >= 1000])
    assert sorted((r.vec_id, r.n_links) for r in got) == want
    root = np.array([i for i, _, _ in good])
    for _ in range(20):
        root = np.minimum(root, np.where(linked, root[None, :], 10**6).min(axis=1))
    assert {(r.vec_id, r.component_id) for r in got if r.vec_id < 1000} == set(zip([i for i, _, _ in good], root.tolist()))
    assert near_vectors.near_vectors(frame.where("false")).count() == 0


def test_near_vectors_link_tight_groups_with_one_another(spark):
    """Two groups of 20, each nearer to its own members than to the other group, which is above the threshold too."""
    rnd = np.random.default_rng(3)
    centres = np.eye(32)[0] + np.outer([0.16, -0.16], np.eye(32)[1])
    vectors = np.repeat(centres, 20, axis=0) + 0.005 * rnd.standard_normal((40, 32))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    across = unit[:20] @ unit[20:].T
    assert 0.93 < across.min() and across.max() < (unit[:20] @ unit[:20].T).min()
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = near_vectors.near_vectors(frame).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(39, 0)}


def test_recall_of_small_groups_is_not_hidden_by_a_large_one(spark):
    """One vector of a large group with all its links, and ten of pairs, half of which were missed."""
    sample = spark.createDataFrame([(0, 100_000, 100_000), *[(i, 1, 1) for i in range(1, 11)]], "key long, others long, true long")
    exact = spark.createDataFrame([(0, 100_000, 0), *[(i, 1, i) for i in range(1, 6)]], "key long, links long, root long")
    assert near_vectors.recall_of(exact, sample, 8) == 0.5
    for planes in (0, 4, 11, 14, 18):
        together = (1 - np.arccos(0.93) / np.pi) ** planes
        assert 1 - (1 - together) ** near_vectors.cuts_needed(planes, 0.93, 0.999) >= 0.999
