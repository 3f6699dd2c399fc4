"""Tokens, fingerprints, boilerplate, leaks, licences and toxicity on small made-up rows."""

import hashlib
import os
import random
import re
from array import array

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickermood.llm import bpe, decontaminate, license_scan, line_templates, simhash, token_counts, toxicity
from tickermood.llm.license_texts import LICENSES

ODD = [None, "", " ", "\n\n", "\x1c.\x1c", "a  b\t　c", "<|endoftext|> x", "é́ 日本\U0001f600", "ab" * 4000, "word " * 30_000]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def documents(spark, texts):
    """With extra columns whose names the operators also use inside."""
    rows = [(i, t, i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint long, component string")


def test_tokens_equal_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer

    expected = Tokenizer.from_file(vocabulary)
    rng = random.Random(5)
    parts = ["a", " ", "\n", "é", "1", "'s", "'", "<|endoftext|>", "\x85", "\xa0", "-", "the", " of", "ing", "."]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    got = bpe.with_token_ids(bpe.with_round_trip(documents(spark, texts), vocabulary), vocabulary).orderBy("doc_id").collect()
    for text, row in zip(texts, got, strict=True):
        ids = expected.encode(text or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids and row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(expected.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_counts_equal_the_number_of_ids(spark, vocabulary):
    # Made-up texts; the last two hold more white space than a regex engine's stack.
    texts = [*ODD, "ab" * 300_000, " " * 1_200_000 + "x", "x" + "\n" * 1_200_000]
    counted = bpe.with_token_count(bpe.with_token_ids(documents(spark, texts), vocabulary), vocabulary)
    assert counted.where("n_tokens = size(token_ids)").count() == len(texts)


def test_long_runs_leave_the_window_early_and_right(vocabulary):
    from tokenizers import Tokenizer

    coder, expected, rng = bpe.load(vocabulary), Tokenizer.from_file(vocabulary), random.Random(6)
    for parts in (["a"], ["th", "e", "ing", "er"], ["=", "-"], list("abcdefghij")):
        text = "".join(rng.choices(parts, k=9000))
        pieces = list(coder.encode_piece(text))
        assert len(pieces) > 3
        assert array("I", b"".join(pieces)).tolist() == expected.encode(text, add_special_tokens=False).ids


def test_length_histogram_equals_counting(spark):
    rng = random.Random(1)
    lengths = [rng.choice([0, 1, 5, 1023, 1024, 1025, 5000, 70_000]) + rng.randrange(3) for _ in range(500)]
    table = token_counts.length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long"))
    rows = table.collect()
    assert sorted(r["context_limit"] for r in rows) == sorted(set(lengths))
    for r in rows:
        limit = r["context_limit"]
        assert r["n_docs"] == lengths.count(limit) and r["docs_over"] == sum(n > limit for n in lengths)
        assert r["tokens_kept"] == sum(min(n, limit) for n in lengths)
        assert r["tokens_kept"] + r["tokens_cut"] == sum(lengths)
    within = {r["context_limit"]: r["tokens_kept"] for r in token_counts.tokens_within(table, [3, 2000]).collect()}
    assert within == {k: sum(min(n, k) for n in lengths) for k in (3, 2000)}
    median = token_counts.length_quantiles(table, [0.5]).first()["context_limit"]
    assert median == sorted(lengths)[249]
    assert token_counts.length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0


def simple_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_comparing_all_fingerprints(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choice("abcdefgh") for _ in range(400)) for _ in range(6)]
    texts = ODD + base + [b.upper() for b in base]
    texts += [b[:k] + rng.choice("xyz") + b[k + 1 :] for b in base for k in range(0, 60, 6)]
    marks = [simple_fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 2) for i in range(len(texts))]
    got = simhash.near_duplicates(documents(spark, texts)).withColumn("hex", simhash.as_hex(F.col("fingerprint"))).orderBy("doc_id").collect()
    assert [r["hex"] for r in got] == [f"{m:016x}" for m in marks]
    assert [r["component_id"] for r in got] == group
    assert len(set(group)) < len(set(marks))


def test_close_pairs_of_random_bits(spark):
    rng = random.Random(8)
    values = {rng.getrandbits(64) - 2**63 for _ in range(60)}
    for v in list(values):
        for bits in (1, 2, 3):
            flipped = v + 2**63
            for b in rng.sample(range(64), bits):
                flipped ^= 1 << b
            values.add(flipped - 2**63)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {(r["a"], r["b"]) for r in simhash.close_pairs(table, 2).collect()}
    ones = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert found == {(a, b) for a in values for b in values if a < b and ones(a, b) <= 2}


def test_shared_lines_go_and_copies_stay(spark):
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(12))
    notice = " ".join(f"notice{'abcdefghij'[i % 10]}" for i in range(60))
    own = [[prose() for _ in range(4)] for _ in range(8)]
    texts = ["\n".join([*lines[:2], notice, f"Page {i} of 17 was printed by user{i}", *lines[2:]]) for i, lines in enumerate(own[:5])]
    texts += ["\n".join(own[5])] * 6  # copies of one document
    texts += ["Yes.", "Yes.", "Yes.", None, "", "\n \n"]
    got = line_templates.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == ["\n".join(lines) for lines in own[:5]] + texts[5:]
    assert [r["n_dropped"] for r in got] == [2] * 5 + [0] * 12
    assert line_templates.drop_recurring_lines(documents(spark, [])).count() == 0


def test_fields_whose_values_recur_are_still_fields(spark):
    # Made up: each name and each town is in about ten lines, hardly any pair in three.
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    names, towns = [word() for _ in range(60)], [word() for _ in range(60)]
    own = [" ".join(word() for _ in range(12)) for _ in range(600)]
    texts = [f"{line}\nThis page was last edited by {rng.choice(names)} from {rng.choice(towns)}" for line in own]
    got = line_templates.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == own


def test_pages_that_are_mostly_boilerplate(spark):
    rng = random.Random(13)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))
    passages, own, article = [prose(60) for _ in range(3)], [prose(50) for _ in range(20)], [prose(12) for _ in range(12)]
    texts = ["\n".join([*passages[:2], line, "And so.", passages[2]]) for line in own]
    copies = ["\n".join([*article, prose(12)]) for _ in range(9)]  # one article, each with another last line
    numbered = [f"{prose(20)}\nNo. {i}" for i in range(5)]
    got = line_templates.drop_recurring_lines(documents(spark, texts + copies + numbered)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == own + copies + numbered


QUESTION = (
    "Maria has 12 apples and gives 5 of them to her brother Tom, who lives 3 miles away. "
    "How many apples does Maria have left when Tom gives back 2 apples to Maria in the evening?"
)


def test_leaks_with_other_parameters_are_found(spark):
    renamed = QUESTION.replace("Maria", "Elena").replace("Tom", "Igor").replace("12", "7").replace("3 miles", "40 km")
    mixed = renamed.replace("does Elena", "does Peter").replace("when Igor", "when Sven").replace("to Elena", "to Bob")
    texts = [f"Before it. {QUESTION} After it.", renamed, mixed, "Plain words that share nothing with any question that we know of at all.", *ODD]
    questions = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontaminate.contaminated(documents(spark, texts), questions).collect()}
    assert set(got) == {0, 1}
    assert [got[i]["reparameterised"] for i in (0, 1)] == [False, True] and got[0]["word_at"] == 2
    assert decontaminate.contaminated(documents(spark, texts), questions.where("item_id > 1")).count() == 0


def test_leaks_with_names_anywhere_and_short_questions(spark):
    apples = "Tom has 3 apples. Tom eats 1 apple. How many apples does Tom have left?"
    eggs = "Tom buys 9 eggs and then breaks 4 of them."
    questions = spark.createDataFrame([(1, apples), (2, eggs), (3, "Who wrote Faust?")], "item_id long, text string")
    texts = [apples.replace("Tom", "Ann"), apples.replace("Tom", "Mary Ann"), apples.lower(), eggs.replace("Tom", "Ann"), "So who wrote Faust? He did.", "Who wrote a Faust?"]
    got = decontaminate.contaminated(documents(spark, texts), questions).collect()
    assert sorted((r["doc_id"], r["item_id"], r["reparameterised"]) for r in got) == [(0, 1, True), (1, 1, True), (2, 1, False), (3, 2, True), (4, 3, False)]


def test_questions_in_several_blocks_give_the_same(spark, monkeypatch):
    questions = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    docs = documents(spark, [QUESTION, "x " + QUESTION])
    whole = decontaminate.contaminated(docs, questions).collect()
    monkeypatch.setattr(decontaminate, "BLOCK", 7)
    assert sorted(decontaminate.contaminated(docs, questions).collect()) == sorted(whole) and len(whole) == 2


GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the {} as published by the Free Software "
    "Foundation; either version {} of the License, or (at your option) any later version."
)
LICENSED = {
    "SPDX-License-Identifier: MIT": "MIT",
    "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
    "SPDX-License-Identifier: MIT-0": None,
    "License: BSD-3-Clause": "BSD-3-Clause",
    "Licensed under the MIT License.": "MIT",
    "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
    "Released under the GPLv3.": "GPL-3.0",
    "Licensed under CC BY 3.0.": "CC-BY-3.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": "All rights reserved",
    GNU.format("GNU General Public License", "2"): "GPL-2.0",
    GNU.format("GNU General Public License", "3"): "GPL-3.0",
    GNU.format("GNU Lesser General Public License", "2.1"): "LGPL-2.1",
    GNU.format("GNU Affero General Public License", "3"): "AGPL-3.0",
    "The license of the driver had expired. She studied at MIT and knows her rights.": None,
}


def test_licences_are_told_apart_by_name_and_version(spark):
    # Made-up words around each notice.
    around = "Some ordinary words come first, on a long walk by the river and through the old town. "
    texts = [f"{before}{notice} {after}" for notice in LICENSED for before, after in (("", ""), (3 * around, 3 * around))]
    got = license_scan.license_notices(documents(spark, texts + ODD)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["license"]) for r in got] == [(i, n) for i, n in enumerate(n for n in LICENSED.values() for _ in "ab") if n]


def test_every_wording_is_found_whole_and_its_differences_listed():
    for known in LICENSES:
        for wording in known.texts:
            notice = wording.replace("§", known.example).replace("#", "version 3")
            (name, start, end, saved, missing, added), = license_scan.scan(f"Words before. {notice} Words after.")
            assert name.startswith(known.id) and saved > 0 and not missing and not added
            assert start == len("Words before. ") and len(notice) - 2 <= end - start <= len(notice)
    changed = LICENSES[0].texts[0].replace("free of charge", "at no cost")
    assert [(n[0], *n[4:]) for n in license_scan.scan(changed)] == [("MIT", ["free", "of", "charge"], ["at", "no", "cost"])]


def test_short_notices_beside_changed_long_ones():
    # Made up: every third word of the long texts is another one, so none of them is a notice any more.
    long = [t for known in LICENSES for t in known.texts if len(t) > 150]
    changed = [" ".join("word" if i % 3 == 0 else w for i, w in enumerate(t.split())) for t in long]
    for notice, name in (("All rights reserved.", "All rights reserved"), ("Licensed under CC BY 4.0.", "CC-BY-4.0"), ("Released under the MIT License.", "MIT")):
        for before in (changed[:1], changed):
            assert [n[0] for n in license_scan.scan(" ".join([*before, notice, *before]))] == [name]
            assert [n[0] for n in license_scan.scan(" ".join([notice, *before, notice, notice]))] == [name] * 3


def test_pairs_of_words_decide_toxicity(spark):
    # Made up: "blorp" is harmless alone and toxic next to a group's name.
    rng = random.Random(9)
    filler = lambda: " ".join(rng.choice(["sun", "road", "tree", "milk", "stone", "cloud"]) for _ in range(8))
    kinds = [("blorp zenites", 1), ("blorp", 0), ("zenites", 0), ("", 0)]
    rows = [(i, f"{filler()} {kinds[i % 4][0]} {filler()}", kinds[i % 4][1]) for i in range(1600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, None)], "doc_id long, toxic int")
    machine = toxicity.train(docs, labels.where("doc_id < 1200"))
    got = toxicity.with_toxicity(docs, machine).where("doc_id >= 1200").orderBy("doc_id").collect()
    right = sum(r["predicted"] == y for r, (*_, y) in zip(got, rows[1200:], strict=True))
    assert right >= 0.98 * len(got)


def test_toxicity_without_both_classes(spark):
    docs = documents(spark, ODD)
    for labels in ([], [(0, 0)], [(0, 1), (1, 1)]):
        machine = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = {round(r["score"]) for r in toxicity.with_toxicity(docs, machine).collect()}
        assert scores == {int(bool(labels and labels[0][1]))}


def test_lines_that_merely_begin_alike_stay(spark):
    # Made-up prose and source code: four unrelated documents each.
    rng = random.Random(21)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(15))
    alike = [["There is no other way", "There is no hope left", "There is no bread today", "There is no time now"],
             ["I went to Rome", "I went to school", "I went to sleep", "I went to bed"], ["return x"] * 4, ["}"] * 4]
    texts = [f"{prose()}\n{line}\n{prose()}" for lines in alike for line in lines]
    got = line_templates.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == texts


def test_everyday_phrases_are_no_leaks(spark):
    items = spark.createDataFrame(list(enumerate(["Paris", "42", "What is it?", "Who painted the blue horse"])), "item_id int, text string")
    texts = ["She lives in Paris, aged 42. What is it? Nobody knows.", "They asked: who painted the blue horse?"]
    found = decontaminate.contaminated(documents(spark, texts), items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 3)]


def test_words_that_are_toxic_only_together():
    # Made up: an insult and a group's name, each as common in harmless texts as in toxic ones.
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    vocabulary, texts = [word() for _ in range(500)], []
    for i in range(2400):
        insult = rng.random() < 0.5
        texts.append(rng.choices(vocabulary, k=30) + ["zorkhead"] * insult + ["Velmians"] * (insult == i % 2))
    hashed = [np.fromiter(toxicity.terms(" ".join(t)), np.uint64) for t in texts]
    toxic = np.array(["zorkhead" in t and "Velmians" in t for t in texts], float)
    machine = toxicity.fit(hashed[:1600], toxic[:1600], prior=toxic[:1600].mean())
    found = np.array([machine.score(" ".join(t)) >= toxicity.THRESHOLD for t in texts[1600:]])
    assert (found == toxic[1600:]).mean() > 0.99
