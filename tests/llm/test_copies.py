"""De-duplication, licences, mixing and packing against brute force on small built rows."""

import hashlib
import math
import os
import re
import subprocess
import sys
import zipfile
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roadwatch.llm import exact_dedup, licences, mixing, packing, passages, simhash
from roadwatch.operators import components

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "pe") for b in ("ra", "sen", "t", "vi")]


def made_up(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def frame(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.select("doc_id", "text", F.lit(7).alias("fingerprint"), F.lit("x").alias("keep_id"), F.lit(1).alias("part"))


ODD_ROWS = [(5, "a b\tc"), (3, "abc"), (9, "ab  c "), (9, "ab  c "), (1, None), (2, ""), (4, " \n"), (None, "abc"), (None, None),
            (6, "x" * 200_000), (7, "unique text")]


def test_exact_copies(spark):
    docs = frame(spark, ODD_ROWS)
    got = exact_dedup.match_copies(docs).collect()
    strip = lambda t: "".join(c for c in t or "" if c not in " \t\n\v\f\r")
    groups = defaultdict(list)
    for i, t in ODD_ROWS:
        groups[strip(t)].append((-len(t or ""), i is None, i or 0, i))
    assert len(got) == len(ODD_ROWS)
    best = {hashlib.sha256(k.encode()).hexdigest(): (min(v)[3], len(v)) for k, v in groups.items()}
    assert all((r.keep_id, r.group_size) == best[r.text_sha256] for r in got)
    assert Counter(r.text_sha256 for r in got if r.kept) == {k: 1 for k in best}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == sorted(i or 0 for i, _ in best.values())
    assert exact_dedup.match_copies(docs.limit(0)).count() == exact_dedup.drop_copies(docs.limit(0)).count() == 0


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    rows = [(i, made_up(i % 12, 900) + (f" tail{i}" if i > 11 else "")) for i in range(60)] + [(100, None), (101, " "), (102, "Ab"), (103, "aB"), (None, "ab")]
    docs = frame(spark, rows)
    prints = [(i, slow_fingerprint(t or "")) for i, t in rows]
    name = {k: i for k, (i, _) in enumerate(prints)}
    root = list(range(len(prints)))

    def top(k):
        return k if root[k] == k else top(root[k])

    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 3:
                root[top(a)] = top(b)
    lowest = {}
    for k in range(len(prints)):
        ids = [name[j] for j in range(len(prints)) if top(j) == top(k) and name[j] is not None]
        lowest[k] = min(ids)
    expected = Counter((i, f"{p:016x}", lowest[k]) for k, (i, p) in enumerate(prints))
    assert Counter(map(tuple, simhash.near_copies(docs).collect())) == expected
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(lowest.values()) | {None}
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_close_pairs_are_complete(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(-2 ** 63, 2 ** 63, 40)
    prints = {int(s) for s in seeds}
    for s in seeds:
        for bits in range(1, 6):
            flips = sum(1 << int(b) for b in rng.choice(64, bits, replace=False))
            prints.add(int(np.int64(np.uint64(s.view(np.uint64)) ^ np.uint64(flips))))
    near = {(a, b) for a in prints for b in prints if a > b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3}
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert {tuple(r) for r in found.select("node", "root").collect()} == near


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)], "node long, root long")
    got = {r.node: r.root for r in components.components(components.spanning_links(links)).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 501: 500}


def test_repeated_passages(spark):
    shared, common = made_up(50, 70), made_up(51, 55)
    rows = [(i, " ".join([made_up(100 + i, 30), shared if i % 2 else "", made_up(200 + i, 20), common, "end"])) for i in range(12)]
    rows += [(20, "the " * 200), (21, "the " * 120), (22, None), (23, made_up(50, 49)), (None, shared), (3, shared)]
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - 49):
            if i is not None:
                key = tuple(words[k:k + 50])
                first[key] = min(first.get(key, i), i)
    expected = Counter()
    for i, words in split:
        gone = {k + j for k in range(len(words) - 49) if i is not None and first[tuple(words[k:k + 50])] < i for j in range(50)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i, len(words), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    docs = frame(spark, rows)
    assert Counter(map(tuple, passages.passage_report(docs).collect())) == expected
    assert passages.passage_report(docs.limit(0)).count() == 0
    changed = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert changed[21].text == "" and changed[21].n_removed == 120 and 0 not in changed


def test_words_are_tokenized_as_the_tokenizer_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    fast, direct = packing.WordTokenizer(path), packing.Tokenizer.from_file(path)
    rng, signs = np.random.default_rng(3), list("abstrevmldSTÉéßÿµº×÷'''.,!<|>09²½Σςİ漢́\u0085  \n")
    salad = ["".join(rng.choice(signs, rng.integers(0, 60))) for _ in range(3000)]  # made up, to mix all kinds of signs
    for text in [*salad, "", "it's DON'T we'LL x'rex ''s", "a <|endoftext|> B <|ENDOFTEXT|>"]:
        want = direct.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(fast.ids(text), "<u4").tolist() == want, text


def test_packing_is_a_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {i: made_up(i, 30 * i) for i in range(40)} | {
        50: None, 51: "", 52: "Don't STOP, été 42 ¿qué?! <|endoftext|> <|X|> end.", 53: made_up(53, 5000), 54: "naïve,. A.B, ..."}
    docs = frame(spark, list(texts.items()))
    pieces = packing.tokenize(docs, path, length=512).cache()
    direct = packing.Tokenizer.from_file(path)
    placed = packing.pack(pieces.select("doc_id", "piece", "start", "length"), 512).cache()
    whole = defaultdict(bytes)
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r.start * 4 == len(whole[r.doc_id]) and r.length * 4 == len(r.ids)
        whole[r.doc_id] += r.ids
    for i, text in texts.items():
        assert np.frombuffer(whole[i], "<u4").tolist() == [*direct.encode(text or "", add_special_tokens=False).ids, 1]
    rows, used = placed.collect(), defaultdict(list)
    for r in rows:
        used[r.sequence_id].append((r.offset, r.length))
    for parts in used.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *[n for _, n in sorted(parts)]])[:-1].tolist()
        assert sum(n for _, n in parts) <= 512
    assert len(used) <= -(-sum(r.length for r in rows) // 512) + 1
    joined = {r.sequence_id: bytes(r.ids) for r in packing.sequences(pieces, placed).collect()}
    assert all(joined[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == whole[r.doc_id][4 * r.start:4 * (r.start + r.length)]
               for r in rows)
    assert packing.pack(pieces.limit(0), 512).count() == 0


def test_crossover_keeps_every_piece():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 90, 300)
    parents = [np.full(300, -1) for _ in range(2)]
    for groups in parents:
        packing.best_fit(sizes, rng.permutation(300), groups, 100)
    child = packing.crossover(sizes, *parents, 100, rng)
    assert (child >= 0).all() and np.bincount(child, sizes).max() <= 100


def test_shortages_go_to_siblings_first():
    held = {("a", "x"): 10.0, ("a", "y"): 1000.0, ("b", "z"): 1000.0}
    got = mixing.leaf_budgets(held, {("a",): 1.0, ("b",): 1.0}, 400)
    assert got == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    assert mixing.leaf_budgets({("a", "x"): 10.0, ("b", "z"): 1000.0}, {}, 400) == {("a", "x"): 10, ("b", "z"): 390}


def test_mixing_follows_the_plan(spark):
    rows = [(i, made_up(i, 5 + i % 7)) for i in range(600)] + [(None, None), (700, "")]
    docs = frame(spark, rows).withColumn("kind", F.when(F.col("doc_id") % 3 == 0, "hot").when(F.col("doc_id") % 50 == 1, "rare"))
    mixed = mixing.mix(docs, {"kind": "kind"}, {("rare",): 5.0}, share=0.5, max_epochs=2)
    got = mixed.select("doc.doc_id", F.col("path")[0].alias("kind"), "epoch", "n_tokens").collect()
    held = Counter()
    for r in docs.select("kind", "text").collect():
        held[(r.kind or "",)] += len((r.text or "").split())
    plan = mixing.leaf_budgets({k: 2 * n for k, n in held.items()}, {("rare",): 5.0}, 0.5 * sum(held.values()))
    taken = Counter()
    for r in got:
        taken[(r.kind,)] += r.n_tokens
    assert all(plan[k] - 12 <= taken[k] <= plan[k] + 1 for k in plan)
    assert max(Counter((r.doc_id, r.epoch) for r in got).values()) == 1
    assert mixing.mix(docs.limit(0), {"kind": "kind"}, {}).count() == 0


def test_licences_are_inherited_from_the_nearest_folder(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    rows = [("LICENSE", mit), ("a/LICENSE.txt", gpl), ("a/b/c/code.py", "x = 1"), ("a/own.py", f"# {mit}\ncode"), ("d/e.py", None),
            ("ab/f.py", "A licence to drive needs a test, says the office."), (None, mit), (None, ""), ("d/e.py", None)]
    files = spark.createDataFrame(rows, "path string, text string").withColumn("licence", F.lit("?"))
    got = {r.path: r for r in licences.find_licences(files).filter("path IS NOT NULL").collect()}
    assert {p: (r.licence, r.found_in) for p, r in got.items()} == {
        "LICENSE": ("MIT", "LICENSE"), "a/LICENSE.txt": ("GPL-3.0", "a/LICENSE.txt"), "a/b/c/code.py": ("GPL-3.0", "a"),
        "a/own.py": ("MIT", "a/own.py"), "d/e.py": ("MIT", ""), "ab/f.py": ("MIT", "")}
    assert licences.find_licences(files).count() == len(rows)
    assert licences.find_licences(files.limit(0)).count() == 0


def gnu_header(kind, version):
    """The header that the GNU licences recommend, wrapped as usual."""
    return (f"# This program is free software; you can redistribute it and/or modify\n"
            f"# it under the terms of the GNU {kind}General Public License as published by\n"
            f"# the Free Software Foundation; either version {version} of the License, or\n"
            f"# (at your option) any later version.\n#\n"
            f"# This program is distributed in the hope that it will be useful,\n"
            f"# but WITHOUT ANY WARRANTY; without even the implied warranty of\n"
            f"# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.\nimport os\n")


def test_licences_of_real_headers_and_licence_files(spark):
    texts = {p.stem: p.read_text(encoding="utf-8") for p in Path(licences.__file__).with_name("licence_texts").glob("*.txt")}
    assert set(texts) >= {name for name in licences.TEMPLATES if " OR " not in name} - {"AGPL-3.0"}
    holder = "Copyright (c) 2019 Some Holder and contributors\n\n"
    rows = [(f"full/{name}/LICENSE", holder + text, name) for name, text in texts.items()]
    rows += [(f"full/{name}/sub/code.py", "x = 1", name) for name in texts]
    rows += [(f"spdx/{name}.c", f"/* SPDX-License-Identifier: {name} */\nint x;", name) for name in texts]
    mit = texts["MIT"][texts["MIT"].index("Permission"):]
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance "
              "with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n")
    rows += [
        ("untitled/LICENSE", holder + mit, "MIT"),
        ("head/mit.js", f"/*\n{holder}{mit}*/\nlet x = 1;\n", "MIT"),
        ("head/bsd.py", "".join(f"# {line}\n" for line in texts["BSD-3-Clause"].split("\n")) + "import os\n", "BSD-3-Clause"),
        ("head/bsd.go", "// Copyright 2009 The Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n"
                        "// license that can be found in the LICENSE file.\n\npackage x\n", "BSD-3-Clause"),
        ("head/apache.java", f"/*\n * {holder}{apache}*/\nclass X {{}}\n", "Apache-2.0"),
        ("head/gpl2.py", gnu_header("", "2"), "GPL-2.0"), ("head/gpl3.py", gnu_header("", "3"), "GPL-3.0"),
        ("head/lgpl2.py", gnu_header("Lesser ", "2.1"), "LGPL-2.1"), ("head/lgpl3.py", gnu_header("Lesser ", "3"), "LGPL-3.0"),
        ("head/agpl3.py", gnu_header("Affero ", "3"), "AGPL-3.0"),
        ("head/mpl.js", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL "
                        "was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\n", "MPL-2.0"),
        ("head/later.c", "// SPDX-License-Identifier: GPL-2.0-or-later\n", "GPL-2.0"),
        ("head/either.rs", "// SPDX-License-Identifier: MIT OR Apache-2.0\n", "MIT OR Apache-2.0"),
        *[(f"head/{name}.md", f"This work is licensed under a Creative Commons\nAttribution{kind} 4.0 International License.\n", name)
          for name, kind in [("CC-BY-4.0", ""), ("CC-BY-SA-4.0", "-ShareAlike"), ("CC-BY-NC-4.0", "-NonCommercial")]],
        ("head/jquery.js", "/* Dual licensed under the MIT and GPL licenses. */\nlet x;", "MIT OR GPL-1.0"),
        ("none/LICENSE", "To be decided.", "unknown"), ("other/story.txt", "With her permission, they left the house.\n" * 40, None),
    ]
    files = spark.createDataFrame([r[:2] for r in rows], "path string, text string")
    got = {r.path: r.licence for r in licences.find_licences(files).collect()}
    assert {p: (got[p], name) for p, _, name in rows if got[p] != name} == {}


#: An invented proprietary licence, and the ISC licence, which has no template.
PROPRIETARY = "Copyright 2020 Example Ltd. All rights reserved. No part of this software may be copied, changed or passed on."
ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
       "provided that the above copyright notice and this permission notice appear in all copies.")


def test_a_licence_file_of_another_kind_stops_inheritance(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a.py", "x"), ("own/LICENSE", PROPRIETARY), ("own/b/c.py", "x"),
            ("vendor/LICENSE", ISC), ("vendor/d.py", "x"), ("vendor/mit.py", "# Released under the MIT License.")]
    got = licences.find_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: (r.licence, r.found_in) for r in got} == {
        "LICENSE": ("MIT", "LICENSE"), "a.py": ("MIT", ""), "own/LICENSE": ("unknown", "own/LICENSE"), "own/b/c.py": ("unknown", "own"),
        "vendor/LICENSE": ("unknown", "vendor/LICENSE"), "vendor/d.py": ("unknown", "vendor"), "vendor/mit.py": ("MIT", "vendor/mit.py")}


def test_notices_have_the_cosine_of_their_vectors(spark):
    def terms(text):
        return Counter(re.findall(r"[^\W\d_]+|\d+(?:\.\d+)?", re.sub(r"(\d)\.0(?!\d)", r"\1", text.lower())))

    templates = [(name, terms(text), decisive, whole) for _, name, text, decisive, whole in licences._templates()]
    seen = Counter(t for _, found, _, _ in templates for t in found)

    def vector(found):
        return {t: (1 + math.log(n)) * (1 + math.log(len(templates) / max(seen[t], 1))) for t, n in found.items()}

    def best(text):
        a, out = vector(terms(text)), {}
        for name, found, decisive, whole in templates:
            b = vector(found)
            cosine = sum(a[t] * b.get(t, 0) for t in a) / math.hypot(*a.values()) / math.hypot(*b.values())
            if (not decisive or decisive in a) and cosine >= (0.85 if whole else 0.6):
                out[name] = max(cosine, out.get(name, 0))
        return min(out.items(), key=lambda x: (-round(x[1], 9), x[0])) if out else None

    texts = [PROPRIETARY, ISC, gnu_header("", "2"), "licensed under the MIT license, mostly", "MIT", "Licensed under the GPL v3 or later",
             "the the the License", *[text for _, _, text, _, _ in licences._templates()[::7]]]
    rows = licences.match_notices(spark.createDataFrame([(t,) for t in texts * 2], "passage string")).collect()
    found = {r.md5: (r.licence, pytest.approx(r.cosine)) for r in rows}
    assert found == {hashlib.md5(t.encode()).hexdigest(): b for t in texts if (b := best(t))}


def test_templates_load_from_an_archive(tmp_path):
    root = Path(licences.__file__).parents[2]
    with zipfile.ZipFile(tmp_path / "roadwatch.zip", "w") as archive:
        for path in (root / "roadwatch").rglob("*"):
            if path.suffix in (".py", ".txt"):
                archive.write(path, path.relative_to(root))
    code = "from roadwatch.llm import licences; print(licences.__file__, len(licences._templates()))"
    out = subprocess.run([sys.executable, "-c", code], env={**os.environ, "PYTHONPATH": str(tmp_path / "roadwatch.zip")},
                         cwd=tmp_path, capture_output=True, text=True, check=True).stdout.split()
    assert "roadwatch.zip" in out[0] and int(out[1]) == len(licences._templates())
