"""Each operator against a plain calculation, over rows that include nulls, blanks, repeats,
ties, one long text and extra columns with clashing names.  All texts are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from paymart.llm import hmm, licences, minhash, packing, pieces, quality, repeats, urls, vectors, winnowing
from paymart.llm.scratch import Scratch

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def texts():
    source = random.Random(3)
    words = ["".join(source.choices("abcdeé", k=source.randint(2, 7))) for _ in range(400)]
    made = [" ".join(source.choices(words, k=source.randint(20, 120))) for _ in range(40)]
    passage = " ".join(source.choices(words, k=60))
    made += [made[0], made[0], made[1] + " End.", made[2].upper(), f"{made[3]}\n{passage}\n{made[4]}", f"{passage} tail", "ab" * 300,
             " ".join(source.choices(words, k=6000)), None, "", " \n ", "one", "one two", "x  y   z ", "<|endoftext|>"]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "id", 5, "bin") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, length int, bin string")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def components(ids, links):
    smallest = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_packing_places_every_token_once(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = packing.token_pieces(docs, path, 512)
    packed = packing.pack(found, Scratch(spark, "test"), 512).toPandas()
    library = Tokenizer.from_file(path)
    for doc, own in packed.sort_values("piece").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*library.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        assert (own.length.iloc[1:] == 512).all()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 512
    assert packed.groupby("sequence_id").length.sum().nsmallest(2).sum() > 512  # no two sequences fit in one
    assert packing.pack(found.limit(0), Scratch(spark, "test"), 512).count() == 0


def test_vectors_match_all_pairs(spark):
    source = np.random.default_rng(1)
    base = source.normal(size=(900, 16))
    base[300:700] = base[0] + source.normal(size=(400, 16)) * 0.12
    rows = [(i, v.tolist(), int(i % 3 == 0)) for i, v in enumerate(base)]
    rows += [(900, rows[5][1], rows[5][2]), (901, None, 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, rows[0][1], None), (905, [], 1)]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), Scratch(spark, "test"))
    found = found.toPandas().set_index("vec_id")
    unit = np.stack([r[1] for r in rows[:901]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([r[2] for r in rows[:901]])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(901, dtype=bool)
    assert found.n_links.sort_index().tolist() == [*linked.sum(axis=1), 0, 0, 0, 0, 0]
    assert found.component_id.to_dict() == components(range(906), np.argwhere(linked).tolist())


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    found = minhash.near_duplicates(docs, Scratch(spark, "test")).toPandas().set_index("doc_id")
    split = {d: words_of(t) for d, t in texts.items()}
    sets = {d: {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for d, w in split.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert found.n_shingles.to_dict() == {d: len(s) for d, s in sets.items()}
    assert found.component_id.to_dict() == components(sets, links) and len(links) >= 4


def test_pipeline_keeps_one_of_each_group_of_copies(spark):
    words = [f"w{i}" for i in range(400)]
    longer = words + [f"more{i}" for i in range(80)]
    scattered = [f"new{i}" if i % 40 == 20 else w for i, w in enumerate(words)]  # 78 % of the runs of five words, 86 % of those of three
    rows = [(i, " ".join(text)) for i, text in enumerate([words, longer, scattered])]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_quality_separates_unseen_documents(spark):
    source = random.Random(5)
    good = lambda: " ".join("".join(source.choices("abcde", k=5)) for _ in range(40)) + "."
    rows = [(i, good() if i % 3 else good().replace(" ", " | ").upper()) for i in range(600)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(300, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score(docs, labels, Scratch(spark, "test")).collect()}
    assert len(scores) == 602 and all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(300, 600))
    assert {r.score for r in quality.score(docs, labels.limit(0), Scratch(spark, "test")).collect()} == {0.5}


def test_fingerprints_share_long_runs(spark, docs, texts):
    found = winnowing.fingerprints(docs).withColumn("hashes", winnowing.hashes(winnowing.F.col("fingerprint")))
    found = winnowing.with_next(found, ["text"]).collect()
    own = {r.doc_id: r for r in found}
    assert own[0].fingerprint == own[40].fingerprint and own[48].fingerprint == []
    assert set(own[44].hashes) & set(own[45].hashes)  # both hold the passage
    assert all(own[i].next_text == (texts[i - 1 if i else len(texts) - 1] or "") for i in texts)


def test_fingerprints_of_texts_without_spaces(spark):
    source = random.Random(5)  # made-up letters, not sentences
    run = lambda letters, n: "".join(source.choices(letters, k=n))
    chinese, encoded = [chr(c) for c in range(0x4E00, 0x5200)], "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    rows = []
    for letters in (chinese, encoded):
        whole = run(letters, 3000)
        rows += [whole, whole[:1500] + run(letters, 1500), whole[:700] + "x" + whole[700:], run(letters, 3000)]
    rows += ["ab" * 3000, "ab" * 2000, "short  words stay\twhole"]
    found = winnowing.fingerprints(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    sets = {r.doc_id: set(r.hashes) for r in found.select("doc_id", winnowing.hashes(winnowing.F.col("fingerprint")).alias("hashes")).collect()}
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    for first in (0, 4):
        assert 0.2 < alike(first, first + 1) < 0.5 and alike(first, first + 2) > 0.9 and alike(first, first + 3) < 0.05
    assert sets[8] & sets[9]
    texts = [r[0] for r in found.select(winnowing.cut_long_words(winnowing.F.col("text"))).collect()]
    assert texts[-1] == rows[-1] and [t.replace(" ", "") for t in texts[:-1]] == rows[:-1]


def test_repeats_match_a_scan_of_all_strings(spark, docs, texts):
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, Scratch(spark, "test")).collect()}
    seen = set()
    for doc, text in texts.items():
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            covered[i:i + 100] |= data[i:i + 100] in seen
            seen.add(data[i:i + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~covered])
        assert hashlib.sha256(found[doc].kept).digest() == hashlib.sha256(kept).digest()
        assert sum(r.length for r in found[doc].removed) == covered.sum()


def test_forward_recursion_is_exact(spark, docs, texts):
    model, source = hmm.States.random(3), np.random.default_rng(1)
    offsets = np.cumsum([0, 1, 96, 97, 400])
    classes = source.integers(0, hmm.CLASSES, offsets[-1])
    for text, found in enumerate(model.likelihood(classes, offsets)):
        ahead, total = model.start, 0.0
        for i, c in enumerate(classes[offsets[text]:offsets[text + 1]]):
            ahead = (ahead @ model.move if i else ahead) * model.emit[c]
            total, ahead = total + np.log10(ahead.sum()), ahead / ahead.sum()
        assert abs(found - total) < 1e-9
    scored = hmm.score(docs, docs.where("doc_id < 30"), Scratch(spark, "test")).toPandas().set_index("doc_id")
    assert scored.n_tokens.to_dict() == {d: len(words_of(t)) + 1 for d, t in texts.items()} and np.isfinite(scored.score).all()


def test_pieces_equal_the_library_and_decode_back(spark, docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(docs, path)
    library = SentencePieceProcessor(model_file=path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {d: library.encode(t or "") for d, t in texts.items()}
    assert {r.doc_id: r.text for r in pieces.decode(encoded, path).collect()} == {d: t or "" for d, t in texts.items()}


def test_words_in_steady_use_are_encoded_once(monkeypatch):
    """Also when other words have filled the worker's memory many times over."""
    model = pieces._Model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    monkeypatch.setattr(pieces, "KEPT_BYTES", 20_000)
    learnt, learn = [], model.learn
    monkeypatch.setattr(model, "learn", lambda words: learnt.extend(words) or learn(words))
    for n in range(100):
        model.encode(["steady " + " ".join(f"w{n}x{i}" for i in range(20))])
    assert learnt.count(pieces.MARK + "steady") == 1 and len(model.words) + len(model.older) < 200


def test_licences(spark):
    lines = ["x\nReleased under the MIT License.", "licensed under the Apache License, Version 2.0", "My driving licence expired", None, "", "plain"]
    found = licences.scan(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r.doc_id: r.families for r in found.collect()} == {0: ["MIT"], 1: ["Apache"], 2: [], 3: [], 4: [], 5: []}


def test_licences_named_without_the_word(spark):
    lines = {"Released under GPLv3.": ["GPL"], "Distributed under the terms of Apache 2.0": ["Apache"], "Available under CC BY 4.0": ["CC BY"],
             "Available under the EUPL": [], "This code is released under MIT.": ["MIT"], "She teaches at MIT": []}
    found = {r.doc_id: r for r in licences.scan(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()}
    assert [found[i].families for i in range(len(lines))] == list(lines.values())
    assert all(len(r.notices) == 1 for r in found.values())


def test_licences_with_similar_names(spark):
    lines = {"Licensed under the GNU Lesser General Public License, version 3": "LGPL", "licensed under CC BY-SA 4.0": "CC BY-SA",
             "Licensed under the GNU Affero General Public License, version 3": "AGPL", "Licensed under CC BY-NC-SA 4.0": "CC BY-NC-SA",
             "licensed under the GNU General Public License, version 3": "GPL", "licensed under CC BY 4.0": "CC BY"}
    found = licences.scan(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r.doc_id: r.families for r in found.collect()} == {i: [f] for i, f in enumerate(lines.values())}


def test_licences_in_short_forms(spark):
    lines = {"License: MIT": ["MIT"], "MIT OR Apache-2.0": ["Apache", "MIT"], "SPDX-License-Identifier: MPL-2.0 OR EPL-2.0": ["EPL", "MPL"],
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": ["ISC"],
             "Licensed under either of Apache License, Version 2.0 or MIT license at your option": ["Apache", "MIT"],
             "Released under CC0 1.0": ["CC0"], "Licensed under the Eclipse Public License 2.0": ["EPL"], "BSD-3-Clause license": ["BSD"],
             "An essay on the GPL and MIT communities": []}
    found = {r.doc_id: r.families for r in licences.scan(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(lines))] == list(lines.values())


def test_url_rules_and_models(spark):
    rules = {"net/": "block", "good.net/en/": "allow"}
    rows = [(i, f"http://{'shop' if i % 2 else 'A.good'}.net/{'buy' if i % 2 else 'en'}/{i}") for i in range(200)]
    rows += [(200, "http://good.org/en/7"), (201, "http://shop.org/buy/7"), (202, None), (203, "no scheme"), (204, "x://planet?q")]
    found = {r.page_id: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string"), Scratch(spark, "test"), rules).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.good.net", "/en/0", "good.net/en/", "allow")
    assert (found[1].rule, found[1].verdict) == ("net/", "block")
    assert (found[200].verdict, found[201].verdict) == ("allow", "block")
    assert [(found[i].host, found[i].path, found[i].rule) for i in (202, 203, 204)] == [("", "", None), ("", "", None), ("planet", "", None)]
