"""Quality, decontamination, mixing, packing, licences and pseudonyms on small made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolens.llm import (decontamination, licences, mixing, packing, pseudonyms, quality)
from promolens.llm.text import plain_words

ODD = [(900, None), (901, ""), (902, "   "), (903, "word " * 20_000)]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_quality_separates_held_out_rows(spark):
    chance = random.Random(3)
    words = ["river", "stone", "Light", "under", "a", "the", "quiet", "morning"]

    def text(good):
        said = [chance.choice(words) for _ in range(chance.randint(5, 80))]
        return " ".join(said) + ". Then it ended." if good else " ".join(w + "$%#" for w in said)
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    docs = frame(spark, rows, "doc_id long, text string, label int").withColumn("stats", quality.with_statistics(F.col("text")))
    model = quality.fit(docs.where("doc_id < 200"))
    scored = docs.where("doc_id >= 200").withColumn("score", model.score_statistics(F.col("stats"))).collect()
    assert sum((r.score >= 0.7) == bool(r.label) for r in scored) >= 0.97 * len(scored)
    odd = frame(spark, ODD).withColumn("score", model.score(F.col("text"))).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert quality.fit(docs.where("label = 1")).value == 1.0
    assert quality.fit(docs.limit(0)).value == 1.0


def test_contained_items_equal_a_plain_count(spark):
    chance = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(chance.choice(words) for _ in range(chance.randint(5, 60)))) for i in range(40)]
    docs = []
    for i in range(80):
        said = [chance.choice(words) for _ in range(400)]
        item = items[i % 40][1].split()
        if i % 4:
            item[chance.randrange(len(item))] = "CHANGED"  # some stay above the share, some fall below
        docs.append((i, " ".join(said[:200] + [w.upper() + "," for w in item] + said[200:])))
    items += [(50, "never there"), (51, None), (52, " "), (53, "Short, but found"), (54, docs[7][1][:12]), (None, items[0][1])]
    docs += [(90, "it is short but found here"), (91, "short"), (92, "short but found"), (93, "short but not found")]

    def cut(text, n):
        w = plain_words(text)
        return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}
    want = set()
    for i, item in items:
        n = min(5, len(plain_words(item)))
        if i is not None and n:
            want |= {(d, i) for d, text in docs if len(cut(item, n) & cut(text, n)) >= 0.8 * len(cut(item, n))}
    assert {(90, 53), (92, 53)} == {pair for pair in want if pair[1] == 53}
    none = frame(spark, [], "item_id long, text string")
    assert decontamination.contained_items(frame(spark, docs), none).count() == 0
    got = decontamination.contained_items(frame(spark, docs + ODD), frame(spark, items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want
    assert 20 < len(want) < 100


def test_mix_meets_its_targets(spark):
    chance = random.Random(5)
    rows = [(i, "w " * chance.randint(1, 40), source) for source, n in
            [("a", 400), ("b", 300), (None, 300), ("c", 20), ("é", 5)] for i in range(n)]
    rows += [(1, None, "a"), (2, "", "empty"), (3, "x", "a"), (3, "x", "a")]
    docs = frame(spark, rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    assert sorted((r.source or "~", r.taken) for r in got) == sorted((r.source or "~", r.taken) for r in mixing.mix(docs.repartition(7)).collect())
    size, taken, target = {}, {}, {}
    for r in got:
        size[r.source] = size.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size and all(0 <= m <= 1 for m in r.moments)
    # Targets by sharing the excess again and again.
    weight = dict(zip(["a", "b", "c", "empty", "é", None], [5, 2, 1, 5, 2, 1]))
    want, full = {}, set()
    while True:
        rest = sum(size.values()) - sum(3 * size[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        want = {s: 3 * size[s] if s in full else rest * w / open_weight for s, w in weight.items()}
        over = {s for s in want if want[s] > 3 * size[s]}
        if not over:
            break
        full |= over
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 40 for s in size)


def test_training_order_follows_the_ramps(spark):
    rows = [(i, "w w", s) for s in ("fades", "steady", "x-grows") for i in range(500)]
    mixed = mixing.mix(frame(spark, rows, "doc_id long, text string, source string"))
    order = [r.source for r in mixing.in_training_order(mixed).collect()]
    half = len(order) // 2
    assert order[:half].count("fades") > order[half:].count("fades")
    assert order[:half].count("x-grows") < order[half:].count("x-grows")


def test_places_follow_the_training_order(spark):
    rows = [(i % 90, "w " * (i % 7), s) for s in ("common", "rare") for i in range(100 if s == "common" else 10)]
    mixed = mixing.mix(frame(spark, rows, "doc_id long, text string, source string"))
    got = mixing.with_places(mixed.drop("text")).collect()
    assert len(got) == len(rows) and all(len(r.places) == len(r.moments) for r in got)
    takings = sorted((place, moment) for r in got for place, moment in zip(r.places, sorted(r.moments)))
    assert [place for place, _ in takings] == list(range(len(takings)))
    assert [moment for _, moment in takings] == sorted(moment for _, moment in takings)


def test_packing_loses_no_token(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = {i: "Ein wörtlicher Text, nummer %d. " % i * (1 + i * i % 37) for i in range(60)}
    docs = frame(spark, list(texts.items()) + ODD[:3])
    rows = packing.pack_documents(docs, ranks, length=64, block=3000).collect()
    parts = {}
    for r in rows:
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 64 and r.n_tokens == r.cu_seqlens[-1] <= 64
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            parts[doc, start] = ids[a:b].tolist()
    coder = packing.tokenizer(ranks)
    for doc, text in texts.items():
        tokens = [t for key in sorted(k for k in parts if k[0] == doc) for t in parts[key]]
        assert tokens[-1] == 50_256 and coder.decode(tokens[:-1]) == text
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert sum(r.n_tokens for r in rows) > 0.9 * 64 * len(rows)


def test_best_fit_takes_the_tightest_sequence():
    chance = random.Random(6)
    sizes = [chance.randint(1, 50) for _ in range(400)]
    room = []
    for size in sorted(sizes, reverse=True):
        able = [r for r in room if r >= size]
        if able:
            room.remove(min(able))
        room.append((min(able) if able else 50) - size)
    packed = packing.best_fit(sizes, 50)
    assert sorted(50 - sum(sizes[i] for i in s) for s in packed) == sorted(room)
    assert sorted(i for s in packed for i in s) == list(range(400))


def test_licences(spark):
    rows = [(1, "Some text.\nLicensed under the Apache License, Version 2.0."), (2, "Released under the MIT License."),
            (3, "This work is licensed under the GNU General Public License, version 3."), (4, "x\nLicensed under CC BY-NC 4.0."),
            (5, "SPDX-License-Identifier: MPL-2.0"), (6, "A driving licence is needed."),
            (7, "Redistribution and use in source and binary forms, with or without changes, are permitted.\n"
                "Redistributions of source code must retain the notice.\nRedistributions in binary form must reproduce it."),
            (8, "LICENSED!! UNDER!! THE!! APACHE!! LICENSE,!! VERSION!! 2.0.!!")]
    got = {r.doc_id: r.licences for r in licences.licences(frame(spark, rows + ODD)).collect()}
    assert got == {1: ["Apache-2.0"], 2: ["MIT"], 3: ["GPL-3.0"], 4: ["CC-BY-NC"], 5: ["MPL-2.0"],
                   7: ["BSD-2-Clause"], 8: ["Apache-2.0"]}


def test_every_licence_of_a_sentence_is_named(spark):
    gpl = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General "
           "Public License as published by\nthe Free Software Foundation; either version 2 of the License, or\n"
           "(at your option) any later version.\n\nSee the\nGNU General Public License for more details.")
    cases = [("Licensed under the Apache License, Version 2.0 or the MIT License", ["Apache-2.0", "MIT"]),
             ("Licensed under the MIT License or the Apache License, Version 2.0", ["Apache-2.0", "MIT"]),
             ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
             ("// SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) AND (CC-BY-4.0 OR MIT).\nand more",
              ["GPL-2.0-only WITH Classpath-exception-2.0", "CC-BY-4.0", "MIT"]),
             (gpl, ["GPL-2.0"]), ("under the GNU General\nPublic License version 3", ["GPL-3.0"]),
             ("the GNU General Public License or the Apache License, Version 2.0", ["Apache-2.0", "GPL"]),
             ("the GNU Lesser General Public License 2.1 or GNU General Public License v3", ["LGPL-2.1", "GPL-3.0"]),
             ("the GNU General Public License, version 2 or 3", ["GPL-3.0", "GPL-2.0"]),
             ("This licence is CC BY or CC BY-NC-SA", ["CC-BY-NC-SA", "CC-BY"]),
             ("GNU General Public License " + "word " * 100_000, ["GPL"])]
    rows = [(i, text) for i, (text, _) in enumerate(cases)]
    got = {r.doc_id: r.licences for r in licences.licences(frame(spark, rows)).collect()}
    assert got == {i: names for i, (_, names) in enumerate(cases)}


def test_no_known_sentence_is_passed_over(spark):
    examples = {
        "spdx": "SPDX-License-Identifier: MIT", "apache2": "Apache\nLicence 2.0", "apache2-limits": "limitations under the License",
        "agpl3": "GNU Affero General Public License 3", "lgpl3": "GNU Lesser General Public License 3",
        "lgpl21": "GNU Lesser General Public License 2.1", "lgpl20": "GNU Library General Public License 2", "gpl3": "GNU General Public License 3",
        "gpl2": "GNU General Public License 2", "gpl-any": "GNU General Public License", "mit-name": "MIT License",
        "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "mit-notice": "this permission notice shall be included in all copies",
        "isc-grant": "Permission to use, copy, modify, and/or distribute this software",
        "bsd-name3": "Distributed under the BSD 3-Clause terms", "bsd-name2": "the 2-clause\nBSD terms",
        "bsd-grant": "Redistribution and use in source and binary forms", "bsd-source": "Redistributions of source code must retain",
        "bsd-binary": "Redistributions in binary form must reproduce", "bsd-endorse": "endorse or promote products derived from",
        "mpl2": "Mozilla Public License 2.0", "mpl1": "Mozilla Public License 1.1", "epl2": "Eclipse Public License v2",
        "epl1": "Eclipse Public License 1.0", "cddl1": "Common Development and Distribution License", "eupl": "European Union Public Licence",
        "artistic2": "Artistic License 2.0", "boost": "Boost Software License", "zlib": "zlib License", "ofl": "SIL Open Font License",
        "zlib-terms": "This notice may not be removed or altered from any source distribution", "odbl": "Open Database License",
        "unlicense": "released into the public\ndomain", "cc0": "_CC0_",
        "cc-by-nc-nd": "CC\nBY-NC-ND", "cc-by-nc-sa": "CC_BY_NC_SA", "cc-by-nc": "CC  BY-NC", "cc-by-nd": "CC-BY-ND",
        "cc-by-sa": "CC BY-SA", "cc-by": "(CC) BY", "no-warranty": "provided \"as\nis\"", "reserved": "All rights\n * reserved"}
    assert set(examples) == {name for name, _, _ in licences.SENTENCES}
    rows = [(i, text) for i, text in enumerate(examples.values())] + [(99, "Creative\nCommons Zero")]
    got = {r.doc_id: r.sentences for r in licences.licences(frame(spark, rows)).collect()}
    assert got == {i: [name] for i, name in enumerate(examples)} | {99: ["cc0"]}


def test_long_blanks_are_tokenized():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coder = packing.tokenizer(ranks)
    for text in (" " * 2_000_000 + "a", "b" + "\n \t" * 50_000 + "c", "plain  text"):
        assert coder.decode(packing.encoded(coder.encode_ordinary, text)) == text
    assert packing.encoded(coder.encode_ordinary, "plain  text") == coder.encode_ordinary("plain  text")


def test_standard_headers_are_named(spark):
    head = "Copyright (c) 2020 Example. All rights reserved.\n\n"
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted.\n"
           "Redistributions of source code must retain the notice.\nRedistributions in binary form must reproduce it.\n")
    cases = [
        (head + bsd, ["BSD-2-Clause"]), (head + bsd + "You may not endorse or promote products derived from it.", ["BSD-3-Clause"]),
        (head + "MIT License", ["MIT"]), (head, ["proprietary"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy was not given", ["MPL-2.0"]),
        ("Licensed under the Apache License, Ver. 2.0", ["Apache-2.0"]), ("GNU Library General Public License, version 2", ["LGPL-2.0"]),
        ("GNU Lesser General Public License, vers. 2.1", ["LGPL-2.1"]), ("available under the Eclipse Public License 2.0", ["EPL-2.0"]),
        ("Creative Commons Attribution 4.0 International License", ["CC-BY"]),
        ("Creative Commons Attribution-ShareAlike 4.0 International", ["CC-BY-SA"]),
        ("Creative Commons Attribution-NonCommercial 4.0", ["CC-BY-NC"]), ("Creative Commons Attribution-NoDerivatives 4.0", ["CC-BY-ND"]),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported", ["CC-BY-NC-SA"]),
        ("Creative Commons Attribution-NonCommercial-NoDerivs 3.0", ["CC-BY-NC-ND"]),
        ("Boost Software License - Version 1.0 - August 17th, 2003", ["BSL-1.0"]), ("under the SIL Open Font License, Version 1.1", ["OFL-1.1"]),
        ("GNU Affero General Public License, version 3", ["AGPL-3.0"]), ("Mozilla Public License Version 1.1", ["MPL-1.1"]),
        ("This file is released into the public domain.", ["Unlicense"]), ("Open Database License (ODbL) v1.0", ["ODbL-1.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose", ["ISC"])]
    got = {r.doc_id: r.licences for r in licences.licences(frame(spark, [(i, t) for i, (t, _) in enumerate(cases)])).collect()}
    assert got == {i: names for i, (_, names) in enumerate(cases)}


def test_long_addresses_are_replaced(spark):
    text = "x@a" + ".a" * 20_000
    out = pseudonyms.pseudonymise(frame(spark, [(1, text)]), "key").first().text
    assert out != text and out[1:] == text[1:]


def test_the_key_stands_in_no_plan(spark, capsys):
    docs = frame(spark, [(1, "on 2024-02-29", "x")], "doc_id long, text string, _key string")
    out = pseudonyms.pseudonymise(docs, "very-secret")
    assert out.columns == docs.columns and out.first()._key == "x" and "2024-02-29" not in out.first().text
    out.explain("extended")
    plan = capsys.readouterr().out + out._jdf.queryExecution().toString()
    assert "_key" in plan and "very-secret" not in plan


def test_pseudonyms_keep_formats_and_links(spark):
    # Invented personal values.
    rows = [(1, "call +1 (706) 555-3138 or a.b7@mail9.example.com, card 4111 1111 1111 1111."),
            (2, "4111111111111111, 4111111111111112, 10.0.0.1 on 2024-02-29, not 2024-02-30; 29/02/2024!"),
            (3, "nothing here 12 é"), (4, "+1 (706) 555-3138")]
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymise(frame(spark, rows + ODD), "key").collect()}
    for left in ("555-3138", "a.b7@", "4111 1111", "4111111111111111,", "10.0.0.1", "2024-02-29", "29/02/2024"):
        assert not any(left in (t or "") for t in out.values())
    assert "4111111111111112" in out[2] and "2024-02-30" in out[2]
    assert out[4] in out[1] and out[1].split("card ")[1].replace(" ", "").rstrip(".") == out[2].split(",")[0]
    assert out[3] == rows[2][1] and {i: out[i] for i, _ in ODD} == dict(ODD)


def test_cards_next_to_other_numbers(spark):
    # Invented numbers; the cards are the usual examples.
    card, other = "4111 1111 1111 1111", "5500 0000 0000 0004"
    forms = ["{a}", "{a} 123", "12 {a}", "12 34 {a}", "123 {a} 12/26", "{a} {b}", "{a} 2024-02-30", "{a} 999.10.0.1", "{b} 77 {a}", "4111 1111 1111 1112 12",
             "18 2024-02-30 12345"]
    rows = [(i, form.format(a=card, b=other)) for i, form in enumerate(forms)] + [(50, other), (51, "1 2 3 " * 5_000), (52, card + " 2024-02-29 10.0.0.1")]
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymise(frame(spark, rows), "key").collect()}
    assert out[0] != card and out[50] != other
    assert {i: out[i] for i in range(len(forms))} == {i: form.format(a=out[0], b=out[50]) for i, form in enumerate(forms)}
    assert out[51] == rows[-2][1]
    assert out[52].startswith(out[0] + " ") and "2024-02-29" not in out[52] and "10.0.0.1" not in out[52]


def test_phones_end_by_their_own_length(spark):
    # Invented numbers.
    same = [["+33 1 23 45 67 89", "+33123456789", "+33 (0)1 23 45 67 89", "+33 1 23 45 67 89 2024"],
            ["+44 (0)20 7946 0958", "+44 20 7946 0958", "+442079460958", "+44 20 7946 0958 12"],
            ["+1 (706) 555-3138", "+1 (706) 555-3138 2024", "+1 706.555.3138 4111", "+17065553138"],
            ["+55 11 9 8765 4321", "+5511987654321"], ["+49 30 12345678", "+49 30 12345678 2024"]]
    rows = [(10 * i + j, text) for i, texts in enumerate(same) for j, text in enumerate(texts)]
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymise(frame(spark, rows), "key").collect()}
    for i, texts in enumerate(same):
        alone = "".join(c for c in out[10 * i].replace("(0)", "") if c.isdigit())
        assert alone not in "".join(c for c in texts[0].replace("(0)", "") if c.isdigit())
        for j, text in enumerate(texts):
            new = "".join(c for c in out[10 * i + j].replace("(0)", "") if c.isdigit())
            assert new[:len(alone)] == alone and text.endswith(new[len(alone):]), text


def test_pairs_are_permuted_one_to_one(spark):
    pairs = spark.range(17 * 23).select(pseudonyms.permuted_pair(
        F.expr("id div 23"), F.expr("id % 23"), (17, 23), F.lit("key")).alias("p"))
    found = {(r.p.a, r.p.b) for r in pairs.collect()}
    assert found == {(a, b) for a in range(17) for b in range(23)}
