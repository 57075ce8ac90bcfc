"""The dataset manifest, whitening and language operators against plain calculations.  All rows are made up."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from paymart.llm import languages, manifest, whitening
from paymart.llm.scratch import Scratch


def hashed(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over some digests, and for each of them its siblings from the bottom up."""
    ways, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            ways[i] += "".join(nodes[j] for j in (place // 2 * 2, place // 2 * 2 + 1) if j != place and j < len(nodes))
            places[i] = place // 2
        nodes = [hashed(nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def plain_manifest(rows):
    """{id: (leaf, subroot, root, siblings)} of (id, lang, text) rows."""
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, lang, text in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), r[0])):
        groups.setdefault(lang, []).append((i, hashed([value(i), value(lang), value(text)])))
    trees = {lang: plain_tree([h for _, h in own]) for lang, own in groups.items()}
    root, tops = plain_tree([subroot for subroot, _ in trees.values()])
    return {i: (leaf, trees[lang][0], root, way + top) for (lang, own), top in zip(groups.items(), tops)
            for (i, leaf), way in zip(own, trees[lang][1])}


def proved(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, root string")
    leaves = df.withColumn("leaf", manifest.leaf(["doc_id", "lang", "text"]))
    found = manifest.prove(leaves, Scratch(spark, "test"))
    return found.withColumns({"siblings": manifest.siblings(F.col("way")), "folded": manifest.fold("leaf", "way")}).collect()


@pytest.mark.parametrize("spread", [1, 3, 10 ** 13])
def test_manifest_equals_a_plain_tree(spark, spread):
    source = random.Random(spread)
    ids = [(i - 50) * spread for i in range(3300)]
    rows = [(i, source.choice(["en"] * 20 + ["é", "z", "", None]), source.choice([None, "", "a", "bö", "-"])) for i in ids]
    rows.append((10 ** 18, "alone", "x" * 10 ** 5))
    expected = plain_manifest(rows)
    found = proved(spark, rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.siblings) for r in found} == expected and len(found) == len(rows)
    assert all(r.folded == r.root for r in found)


def test_manifest_of_small_and_odd_datasets(spark):
    assert proved(spark, []) == []
    (one,) = proved(spark, [(1, None, "a")])
    assert one.leaf == one.subroot == one.root == one.folded and one.way == ""
    # Repeated and missing ids have leaves of their own, behind the others.
    rows = [(3, "a", "x"), (1, "a", "y"), (1, "a", "y"), (1, "a", "z"), (None, "a", "n"), (2, "a", "w"), (7, "b", None), (7, "b", "")]
    found = proved(spark, rows)
    assert len(found) == 8 and len({r.root for r in found}) == 1 and all(r.folded == r.root for r in found)
    leaf = lambda i, *v: hashed(["-" if i is None else f"1:{i}", *[f"1:{c}" for c in v]])
    order = [leaf(2, "a", "w"), leaf(3, "a", "x"), leaf(None, "a", "n"), *sorted([leaf(1, "a", "y"), leaf(1, "a", "y"), leaf(1, "a", "z")])]
    assert {r.subroot for r in found if r.doc_id in (None, 1, 2, 3)} == {plain_tree(order)[0]}


def test_manifest_detects_changes(spark):
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    other = F.sha2(F.lit("other"), 256)
    found = manifest.prove(rows, Scratch(spark, "test")).withColumn("folded", manifest.fold(other, F.col("way")))
    assert found.where("folded = root").count() == 0


def test_leading_components_match_a_full_decomposition():
    source = np.random.default_rng(2)
    for spectrum in (source.random(20), np.repeat([5.0, 2.0, 1.0], 5), [1e6, 1.0, 1 - 1e-9, 1e-3, 0, 0], [3.0], [0.0, 0.0], np.ones(12), np.geomspace(1, 1e-8, 40)):
        basis = np.linalg.qr(source.normal(size=(len(spectrum),) * 2))[0]
        matrix = basis * spectrum @ basis.T
        values, vectors = whitening.leading_components((matrix + matrix.T) / 2, 16)
        expected = np.sort(spectrum)[::-1][:16]
        expected = expected[expected > np.max(spectrum) * len(spectrum) * 1e-14]
        assert np.allclose(values, expected, rtol=1e-6, atol=np.max(spectrum) * 1e-13), spectrum
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.abs(matrix @ vectors - vectors * values).max(initial=0) < 1e-13 * max(1, np.max(spectrum)) * len(spectrum)


def test_whitening_matches_plain_numpy(spark):
    source = np.random.default_rng(4)
    vectors = (source.normal(size=(400, 20)) @ source.normal(size=(20, 20))).tolist()
    vectors += [vectors[0]] * 50
    rows = [(i, v, 1.0) for i, v in enumerate(vectors)]
    rows += [(900, None, 1.0), (901, [], 1.0), (902, [float("nan")] * 20, 1.0), (903, [None] * 20, 1.0), (904, [float("inf")] * 20, 1.0), (905, [1.0] * 19, 1.0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n double")
    found = whitening.whiten(df, Scratch(spark, "test")).toPandas().sort_values("vec_id")
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - sums / n) @ basis[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    whitened = np.stack(found.whitened)
    assert found.vec_id.tolist() == list(range(450)) and (found.n == n).all()
    assert found.deviation.astype(int).tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-8)
    assert np.allclose(found.explained.iloc[0], values[::-1][:16] / values.sum()) and found.identity_error.iloc[0] < 1e-9


def test_whitening_without_spread_has_no_components(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.n, int(r.deviation), r.whitened) for r in whitening.whiten(df, Scratch(spark, "test")).collect()] == [(1, 0, [])] * 2
    assert whitening.whiten(df.limit(0), Scratch(spark, "test")).count() == 0


def test_deviations_stay_exact_beyond_64_bits():
    x = np.array([[10 ** 13, -5], [3, 4]])
    assert whitening._deviations(x, 10 ** 9, np.array([7, 8])) == [
        (10 ** 22 - 7) ** 2 + (5 * 10 ** 9 + 8) ** 2, (3 * 10 ** 9 - 7) ** 2 + (4 * 10 ** 9 - 8) ** 2]


def test_gradients_match_differences():
    source = np.random.default_rng(0)
    model = languages.LanguageModel(["a", "b"], languages.Reader(3, source), languages.Reader(3, source), source.normal(size=(7, 2)))
    for reader in (model.forward, model.backward):
        reader.weights = {k: w.astype("f8") for k, w in reader.weights.items()}
    data, kinds = source.integers(97, 101, (5, 4)), np.array([0, 1, 1, 0, 1])
    loss = lambda: -np.log(model.label(data)[:, np.arange(5), kinds]).mean()
    for weights, slope in model.gradients(data, kinds):
        for place in [np.unravel_index(np.abs(slope).argmax(), slope.shape), (weights.shape[0] // 2, 1)]:
            before = weights[place]
            weights[place] = before + 1e-2
            up = loss()
            weights[place] = before - 1e-2
            assert (up - loss()) / 2e-2 == pytest.approx(slope[place], abs=2e-4)
            weights[place] = before


def test_languages_of_held_out_texts(spark):
    source = random.Random(6)
    syllables = {"aa": ["ka", "to", "ri", "mo"], "bb": ["ße", "lü", "strä", "ont"], "cc": ["語言", "文字", "漢字"]}
    made = [(name, ("" if name == "cc" else " ").join("".join(source.choices(s, k=3)) for _ in range(12))) for name, s in syllables.items() for _ in range(60)]
    rows = [(i, text, name, "x") for i, (name, text) in enumerate(made)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    odd = [(900, None), (901, ""), (902, "12 34 — €"), (903, "KATORI " * 50_000), (904, made[0][1]), (905, made[0][1])]
    odd = spark.createDataFrame([(i, t, None, "x") for i, t in odd], docs.schema)
    found = languages.predict(docs.unionByName(odd), docs.where("doc_id % 3 > 0").unionByName(odd), Scratch(spark, "test"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    assert len(found) == 186
    assert sum(found[i][0] == name for i, (name, _) in enumerate(made) if i % 3 == 0) >= 59
    assert found[900] == found[901] == found[902] == ("und", 0.0)
    assert found[903][0] == "aa" and found[904] == found[905] and 0.5 < found[904][1] <= 1
    nothing = languages.predict(docs, docs.limit(0), Scratch(spark, "test")).select("lang_pred", "score").distinct().collect()
    assert [tuple(r) for r in nothing] == [("und", 0.0)]
    assert languages.predict(docs.limit(0), docs, Scratch(spark, "test")).count() == 0
