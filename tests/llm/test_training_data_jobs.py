"""Jobs for training data on small tables, against plain versions of the same results.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tickfold.llm import chats, exact_dedup, golay, id_coder, licences, license_scan, packing, piece_bpe, quality_model, quality_rules, simhash, token_files, tool_calls, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = [None, "", "   ", "\n\t", "a", "é中🙂 \x00x", "word " * 30, "Same  text", "Same text", "same text", "x" * 50_000, "tail  \n", " ▁ b"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def words(folder):
    return open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8").read()


def _docs(spark, texts, first=0):
    rows = [(first + i, text, None, "s", None) for i, text in enumerate(texts)]
    # Extra columns named like those of the results.
    return spark.createDataFrame(rows, SCHEMA).withColumn("kept", F.lit("mine")).withColumn("h", F.lit(1)).withColumn("id", F.lit(2))


def test_exact_duplicates_equal_plain_grouping(spark):
    texts = [*ODD, *ODD, *["hot copy"] * 300, "hotcopy "]
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(_docs(spark, texts)).collect()}
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault((text or "").translate(str.maketrans("", "", " \t\n\x0b\x0c\r")), []).append(i)
    assert len(got) == len(texts)
    for plain, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            row = got[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(ids), i == keep)
            assert row["text_sha256"] == hashlib.sha256(plain.encode()).hexdigest()
    left = exact_dedup.drop_exact_duplicates(_docs(spark, texts))
    assert left.count() == len(groups) and "kept" in left.columns


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(3)
    base = [draw.choice("abcdefghij") * draw.randint(1, 4) for _ in range(400)]
    texts = list(ODD)
    for _ in range(120):
        copy = list(base)
        copy[draw.randrange(400)] = "new"
        texts.append(" ".join(copy))
    got = {r["doc_id"]: r for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    prints = [_plain_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert len(set(component[len(ODD) :])) < 120
    for i, value in enumerate(prints):
        assert got[i]["fingerprint"] % 2**64 == value
        assert got[i]["component_id"] == component[i]


def test_golay_keys_meet_within_one_bit():
    nearest, keys, count = golay.segment_keys()
    some = np.random.default_rng(1).integers(0, 1 << 16, 500)
    for bit in range(16):
        assert all(nearest[a] in keys[a ^ 1 << bit] for a in some)
    assert (count >= 1).all()


def test_fingerprints_at_any_three_bits_are_linked(spark):
    draw = random.Random(9)
    pairs = []
    for _ in range(300):
        a = draw.getrandbits(64)
        pairs.append((a, a ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 3)))))
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    table = spark.createDataFrame([(signed(x),) for pair in pairs for x in pair], "fingerprint bigint")
    got = {(r["a"], r["b"]) for r in simhash.linked_fingerprints(table).collect()}
    assert {tuple(sorted(map(signed, pair))) for pair in pairs} <= got


def test_packing_covers_every_id_once(spark, words):
    texts = [*ODD, *["some words to pack " * n for n in range(1, 60)]]
    library = tokenizers.Tokenizer.from_str(words)
    rows = packing.pack_documents(_docs(spark, texts), words, capacity=64, group_tokens=1000).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    total = 0
    sequences = {}
    for row in rows:
        part = ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert row["start"] == 64 * row["piece"] and len(part) == row["length"] <= 64
        assert row["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        total += len(part)
    assert total == sum(map(len, ids.values()))
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= -(-total // 64) + 3


def test_pieces_equal_the_library(spark, folder):
    model = open(os.path.join(folder, "piece_bpe_32k.model"), "rb").read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(2)
    signs = ["a", "É", "ing", "tion", " ", "  ", "\n", "<s>", "<0x0A>", "中", "▁", "\x00", ".", "1", " " * 20]
    texts = [*ODD, *["".join(draw.choices(signs, k=draw.randint(0, 15))) for _ in range(500)]]
    got = {r["doc_id"]: r for r in piece_bpe.encoded_pieces(_docs(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        ids = [1, *library.encode(text or ""), 2]
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        assert got[i]["decoded"] == library.decode(ids)


def test_id_blocks_round_trip_and_notice_damage():
    draw = np.random.default_rng(4)
    blocks = [draw.integers(0, 65536, n) for n in (1, 2, 4096)] + [np.zeros(4096, int), np.arange(3000) % 5]
    codes = id_coder.encode_blocks(blocks)
    assert all((a == b).all() for a, b in zip(blocks, id_coder.decode_blocks(codes), strict=True))
    assert len(codes[3]) < 400
    damaged = codes[2][:100] + bytes([codes[2][100] ^ 1]) + codes[2][101:]
    with pytest.raises(ValueError):
        id_coder.decode_blocks([damaged])


def test_token_files_give_back_every_document(spark, words, scratch):
    texts = [*ODD, *["more words here " * n for n in range(40)]]
    library = tokenizers.Tokenizer.from_str(words)
    token_files.write_token_files(_docs(spark, texts).repartition(5), words, f"{scratch}/ids")
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_licences_are_found_whole_and_slightly_edited(spark):
    permission = licences.TEXTS["MIT (permission notice)"]
    texts = [*ODD, "Text before. Released under the MIT License. And after.", "x y " * 50 + permission + " z" * 90,
             permission.replace("merge, publish", "publish"), "Released under no License at all."]
    got = {(r["doc_id"], r["license"]) for r in license_scan.scan_licenses(_docs(spark, texts)).collect()}
    n = len(ODD)
    assert got == {(n, "MIT"), (n + 1, "MIT (permission notice)"), (n + 2, "MIT (permission notice)")}


def test_licences_are_told_apart_in_their_usual_wordings(spark):
    notices = {
        "Distributed under the MIT license": "MIT", "licensed under GPL-3.0": "GPL-3.0", "Text. Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "(c) A. All rights reserved.": "All rights reserved", "under the Apache License, Version 2.0.": "Apache-2.0",
        "This is licensed under the GNU General Public License, version 2.": "GPL-2.0", "under the Apache License, Version 2.1": None, "Released under BSD": "BSD",
    }
    cases = [*notices.items(), *((f"before {text} after", name) for name, text in licences.TEXTS.items())]
    got = {}
    for row in license_scan.scan_licenses(_docs(spark, [text for text, _ in cases])).collect():
        got.setdefault(row["doc_id"], set()).add(row["license"])
    assert {cases[i][0]: got.get(i, set()) for i in range(len(cases))} == {text: {name} - {None} for text, name in cases}


def test_only_licences_that_are_there_are_reported(spark):
    cases = {
        "Under the terms of the GNU General Public License v3. For the GNU Lesser General Public License v2.1 see elsewhere": {"GPL-3.0", "LGPL-2.1"},
        "Under the GNU General Public License version 3. It replaces GNU license version 2 and others": {"GPL-3.0"},
        "under the Apache License, Version 2.0 or the MIT license": {"Apache-2.0", "MIT"},
        "SPDX-License-Identifier: MIT": {"MIT"},
    }
    got = {}
    for row in license_scan.scan_licenses(_docs(spark, list(cases))).collect():
        got.setdefault(row["doc_id"], set()).add(row["license"])
    assert got == dict(enumerate(cases.values()))


def test_notices_and_edited_texts_equal_plain_search(spark):
    """Texts of few different words, so that phrases of notices turn up in the wrong order too."""
    pick = random.Random(5)
    notices = {f"n{i}": " ".join(pick.choices("abc", k=3 + i % 4)) for i in range(12)}
    long = " ".join(f"w{i}" for i in range(60))
    texts = [" ".join(pick.choices("abc", k=pick.choice([2, 9, 40]))) for _ in range(60)]
    edited = []
    for _ in range(40):
        some = long.split()
        some[pick.randrange(60)] = "other"
        edited.append("a " * pick.randrange(30) + " ".join(some) + " b" * pick.randrange(30))
    want = {(i, name) for i, text in enumerate(texts) for name, notice in notices.items() if f" {notice} " in f" {text} "}
    want |= {(len(texts) + i, "long") for i in range(len(edited))}
    want |= {(len(texts) + i, n) for i, text in enumerate(edited) for n, notice in notices.items() if f" {notice} " in f" {text} "}
    found = license_scan.scan_licenses(_docs(spark, texts + edited), notices | {"long": long}).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == want
    for r in found:
        if r["license"] != "long":
            words = (texts + edited)[r["doc_id"]].split()
            notice = notices[r["license"]].split()
            assert words[r["first_word"] : r["first_word"] + len(notice)] == notice


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame([
        (1, "a", "find", '{ "n": 1, "q": "x" }'), (1, "b", "find", '{"q":"$result:a"}'), (1, "c", "find", '{"q":5,"z":1}'),
        (1, "d", "find", '{"q":"$result:e"}'), (1, "e", "find", '{"q":"$result:d"}'), (2, "a", "fly", "{}"), (2, "b", "find", "oops"), (None, "x", "find", "{}"),
    ], "conv_id bigint, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, "a", "one"), (1, "c", "two"), (3, "a", "lost")], "conv_id bigint, call_id string, content string")
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)], "name string, parameter string, type string, required boolean")
    got = {(r["conv_id"], r["call_id"]): r for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert {k: (r["wave"], r["status"]) for k, r in got.items()} == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "no result"), (1, "c"): (0, "invalid"), (1, "d"): (None, "unresolved"),
        (1, "e"): (None, "unresolved"), (2, "a"): (0, "unknown tool"), (2, "b"): (0, "invalid"),
        (3, "a"): (None, "no call"), (None, "x"): (None, "no identifier"),
    }
    assert got[1, "c"]["problems"] == ["unknown z", "wrong type q"]
    assert got[1, "a"]["record"] == '{"arguments":{"n":1,"q":"x"},"id":"a","name":"find","result":"one"}'


def test_tool_calls_that_share_an_identifier_all_stay(spark):
    calls = spark.createDataFrame([
        (1, 1, "a", "find", '{"q":"x"}'), (1, 1, "a", "find", '{"q":"x"}'), (1, 3, "a", "find", '{"q":"$result:a"}'), (1, 5, "a", "find", '{"q":"z"}'),
        (2, 1, "a", "find", '{"q":"x"}'), (2, 1, "a", "find", '{"q":"y"}'), (2, None, None, "find", '{"q":"x"}'),
    ], "conv_id bigint, turn bigint, call_id string, name string, arguments string")
    results = spark.createDataFrame([
        (1, 0, "a", "early"), (1, 2, "a", "one"), (1, 6, "a", "three"), (1, 6, "a", "more"), (2, 2, "a", "whose"), (2, 2, None, "lost"),
    ], "conv_id bigint, turn bigint, call_id string, content string")
    tools = spark.createDataFrame([("find", "q", "string", True)], "name string, parameter string, type string, required boolean")
    rows = [(r["conv_id"], r["turn"], r["wave"], r["status"], r["record"]) for r in tool_calls.link_tool_calls(calls, results, tools).collect()]
    call = lambda q, result="", key='"id":"a",': f'{{"arguments":{{"q":"{q}"}},{key}"name":"find"{result}}}'
    assert sorted(rows, key=repr) == sorted([
        (1, 0, None, "no call", '{"id":"a","result":"early"}'), (1, 1, 0, "ok", call("x", ',"result":"one"')), (1, 3, 1, "no result", call("$result:a")),
        (1, 5, 0, "ok", call("z", ',"result":"three"')), (1, 5, 0, "ok", call("z", ',"result":"more"')),
        (2, 1, 0, "ambiguous", call("x")), (2, 1, 0, "ambiguous", call("y")), (2, 2, None, "ambiguous", '{"id":"a","result":"whose"}'),
        (2, None, None, "no identifier", call("x", key="")), (2, 2, None, "no identifier", '{"result":"lost"}'),
    ], key=repr)


def test_chat_lines_hold_every_message_in_turn_order(spark):
    messages = spark.createDataFrame([
        (1, 2, "user", "thanks"), (1, 0, "system", "be brief"), (1, 1, "assistant", 'a "b"'), (1, None, None, "when?"), (2, 0, "user", None), (2, 0, "user", None),
    ], "conv_id bigint, turn bigint, role string, text string")
    calls = spark.createDataFrame([(1, 1, "a", "find", "{}")], "conv_id bigint, turn bigint, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 2, "a", "one")], "conv_id bigint, turn bigint, call_id string, content string")
    tools = spark.createDataFrame([("find", "q", "string", False)], "name string, parameter string, type string, required boolean")
    rows = chats.chat_lines(messages, tool_calls.link_tool_calls(calls, results, tools)).orderBy("conv_id", "line").collect()
    assert [(r["conv_id"], r["line"], r["status"], r["record"]) for r in rows] == [
        (1, 0, None, '{"role":"system","text":"be brief"}'), (1, 1, None, '{"role":"assistant","text":"a \\"b\\""}'),
        (1, 2, "ok", '{"arguments":{},"id":"a","name":"find","result":"one"}'), (1, 3, None, '{"role":"user","text":"thanks"}'),
        (1, 4, None, '{"text":"when?"}'), (2, 0, None, '{"role":"user"}'), (2, 1, None, '{"role":"user"}'),
    ]


def _labelled(spark, n=240):
    """Prose with an insult in every third text, and symbol junk in every fourth."""
    draw = random.Random(6)
    stock = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8))) for _ in range(300)]
    texts, toxic, good = [], [], []
    for i in range(n):
        words = draw.choices(stock, k=60)
        toxic.append(int(i % 3 == 0))
        good.append(int(i % 4 != 0))
        if toxic[-1]:
            words[10] = words[30] = draw.choice(["dumbhead", "dumbheads", "dumbheadz"])
        texts.append(" ".join(w if good[-1] else w + "%%%" for w in words))
    labels = spark.createDataFrame([(i, good[i], toxic[i]) for i in range(n)], "doc_id bigint, quality int, toxic int")
    return _docs(spark, [*texts, *ODD]), labels, toxic, good


def test_classifiers_are_right_on_held_out_texts(spark):
    docs, labels, toxic, good = _labelled(spark)
    for score, truth in ((toxicity.score_toxicity, toxic), (quality_model.score_quality, good)):
        rows = score(docs, labels).collect()
        assert len(rows) == len(truth) + len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
        held = [r for r in rows if r["held_out"] and r["doc_id"] < len(truth)]
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
        assert sum(r["predicted"] == truth[r["doc_id"]] for r in held) >= 0.9 * len(held)


def test_rules_count_like_a_plain_version(spark):
    docs, labels, _, good = _labelled(spark)
    run = "one two three four five six seven eight nine"
    extra = _docs(spark, [f"{run}\n{run}\n \n{run} ten", "a b " * 20, "x"], first=1000)
    rows = {r["doc_id"]: r for r in quality_rules.apply_rules(docs.unionByName(extra), labels).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.unionByName(extra).collect()}
    for i, text in texts.items():
        words = text.encode().split()
        runs = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
        repeated = {j + k for j, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        row = rows[i]
        assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"]) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        assert row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    held = [i for i in range(len(good)) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum(rows[i]["kept"] == good[i] for i in held) >= 0.9 * len(held)


def test_rules_stage_judges_alike_after_all_bad_examples_are_gone(spark, scratch):
    docs, labels, _, good = _labelled(spark)
    junk = _docs(spark, [" ".join(f"{a}{b}%%%" for b in "aeiou" for a in "lmnrst") for _ in range(3)], first=1000)
    docs = docs.unionByName(junk)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    left = docs.join(labels.filter("quality = 0"), "doc_id", "left_anti")
    want = {r["doc_id"] for r in quality_rules.apply_rules(docs, labels).filter("kept").collect()}
    got = {r["doc_id"] for r in corpus_pipeline.check_rules(spark, left, scratch).collect()}
    assert got == {i for i in want if i >= len(good) or good[i]}
    assert got and not got & {1000, 1001, 1002}


def test_empty_tables_give_empty_results(spark, words):
    docs = _docs(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for frame in (
        exact_dedup.exact_duplicates(docs), simhash.near_duplicates(docs), packing.pack_documents(docs, words),
        toxicity.score_toxicity(docs, labels), quality_model.keep_good_quality(docs, labels),
        quality_rules.keep_by_rules(docs, labels), license_scan.scan_licenses(docs),
    ):
        assert frame.count() == 0
