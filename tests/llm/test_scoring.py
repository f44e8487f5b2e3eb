"""Classifiers: held-out accuracy on the given tables, and defined results for odd rows."""

import numpy as np
import pytest

from flightledger.llm import language_id, mixing, quality, toxicity

ODD = [(1, None), (2, ""), (3, "12 34 !?"), (4, "the and of " * 50_000), (5, "the and of"), (5, "the and of")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(d, t, "x", 0.5) for d, t in ODD], "doc_id long, text string, lang_pred string, score double")


def held_out_rows(found, spark, sf_dir, table, column):
    truth = spark.read.parquet(f"{sf_dir}/{table}.parquet").select("doc_id", column)
    return found.where("held_out").join(truth, "doc_id").toPandas()


def test_languages_of_held_out_documents(spark, sf_dir):
    found = language_id.document_languages(spark, sf_dir)
    assert found.count() == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    rows = held_out_rows(found, spark, sf_dir, "documents", "lang")
    assert len(rows) > 100 and (rows.lang_pred == rows.lang).mean() > 0.95


def test_language_of_odd_rows(spark, odd_docs):
    labelled = spark.createDataFrame([("the and of with", "en"), ("der die und mit", "de"), (None, "de"), ("x", None)], "text string, lang string")
    found = language_id.identify(odd_docs, language_id.train(labelled)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en", "en", "en"]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language_id.identify(odd_docs, language_id.train(labelled.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}


def test_language_of_a_short_text_beside_any_neighbour(spark):
    labelled = spark.createDataFrame([("the and of with", "en"), ("der die und mit", "de")], "text string, lang string")
    texts = ["of", "the", "of", "und", "of", "", "of", "zzz", "of"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = language_id.identify(docs, language_id.train(labelled)).collect()
    assert len({(r.lang_pred, r.score) for r in found if texts[r.doc_id] == "of"}) == 1


@pytest.mark.parametrize("languages", [1, 2, 4, 6, 7, 40])
def test_codewords_are_far_apart(languages):
    code = language_id.codewords(languages)
    apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert min(apart, default=1) >= (1 if languages < 4 else code.shape[1] / 4)


def test_quality_of_held_out_documents(spark, sf_dir):
    rows = held_out_rows(quality.document_quality(spark, sf_dir), spark, sf_dir, "labels", "quality")
    assert len(rows) > 50 and (rows.predicted == rows.quality).mean() > 0.95


def test_quality_tells_texts_of_one_layout_by_their_words(spark):
    # Made-up texts: plain lower-case sentences, half of them advertising.
    rng = np.random.default_rng(11)
    good = "river stone winter garden letter morning teacher window history village".split()
    spam = "cheap casino bonus pills winner credit discount lottery viagra jackpot".split()
    rows = [(i, " ".join(rng.choice(spam if i % 2 else good, 30)), 1 - i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    voters = quality.train(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "label"))
    found = quality.score(docs.where("doc_id >= 200"), voters).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in found]) > 0.95


def test_toxicity_of_held_out_documents(spark, sf_dir):
    rows = held_out_rows(toxicity.toxic_documents(spark, sf_dir), spark, sf_dir, "labels", "toxic")
    toxic = rows.score[rows.toxic == 1].to_numpy()
    clean = rows.score[rows.toxic == 0].to_numpy()
    # A few dozen toxic examples teach only the commonest words; they must still rank toxic texts first.
    assert (toxic[:, None] > clean).mean() + (toxic[:, None] == clean).mean() / 2 > 0.85
    assert (clean >= 0.5).mean() < 0.05


def test_skip_pairs_are_features():
    data, bounds = np.frombuffer(b"you utter fool", np.uint8), np.array([0, 14])
    shorter, ends = np.frombuffer(b"you big fool", np.uint8), np.array([0, 12])
    common = set(toxicity.word_features(data, bounds)[0]) & set(toxicity.word_features(shorter, ends)[0])
    assert len(common) == 5  # you and fool, each with its stem, and the pair that skips a word


def test_scores_of_odd_rows(spark, odd_docs):
    labelled = spark.createDataFrame([(i, "bad words" if i % 2 else "good words", i % 2) for i in range(20)] + [(99, None, None)], "doc_id long, text string, label int")
    for labels in (labelled, labelled.limit(0)):
        model = toxicity.train(labels, labels.select("doc_id", "label"), "label")
        voters = quality.train(labels, labels.select("doc_id", "label"))
        for found in (toxicity.score(odd_docs, model), quality.score(odd_docs, voters)):
            rows = found.collect()
            assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
            assert len({r.score for r in rows if r.doc_id == 5}) == 1
        assert toxicity.score(odd_docs.limit(0), model).count() == quality.score(odd_docs.limit(0), voters).count() == 0


def posteriors(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, n_words long, posterior array<double>")


def test_rates_meet_targets_with_soft_membership(spark):
    rng = np.random.default_rng(3)
    chances = rng.dirichlet([0.3, 0.2, 0.1], 3000)
    words = rng.integers(1, 2000, 3000)
    rows = [(i, int(w), p.tolist()) for i, (w, p) in enumerate(zip(words, chances))]
    found = mixing.fit_rates(posteriors(spark, rows), {"a": 0.6, "b": 0.3, "c": 0.1}, steps=200).toPandas()
    totals = (found.n_words * found.rate).to_numpy() @ np.stack(found.posterior)
    assert np.allclose(totals / totals.sum(), [0.6, 0.3, 0.1], atol=0.01)
    assert found.rate.between(0, 1).all()


def test_rates_of_documents_that_belong_to_two_domains(spark):
    halves = posteriors(spark, [(1, 100, [0.6, 0.4]), (2, 100, [0.4, 0.6])])
    rates = [r.rate for r in mixing.fit_rates(halves, {"a": 0.55, "b": 0.45}).orderBy("doc_id").collect()]
    assert np.allclose(rates, [1, 1 / 3], atol=0.01)
    # No mixture of these has nine tenths of a: the nearest that are tried still lean that way.
    beyond = [r.rate for r in mixing.fit_rates(halves, {"a": 0.9, "b": 0.1}).orderBy("doc_id").collect()]
    assert beyond[0] > 0.9 and beyond[1] < beyond[0]


def test_rates_with_missing_domains_and_no_rows(spark):
    only_a = posteriors(spark, [(1, 10, [1.0, 0.0]), (2, 0, [0.5, 0.5])])
    assert [r.rate for r in mixing.fit_rates(only_a, {"a": 0.5, "b": 0.5}).orderBy("doc_id").collect()] == [1.0, 1.0]
    assert mixing.fit_rates(only_a.limit(0), {"a": 0.5, "b": 0.5}).count() == 0


@pytest.mark.parametrize("toxic", [0, 1, 60])
def test_clean_text_stays_however_scarce_the_rest_is(spark, toxic):
    sure = {d: [1 - 2e-6 if d == e else 1e-6 for e in mixing.TARGETS] for d in mixing.TARGETS}
    kinds = ["toxic"] * toxic + ["junk"] * 100 + ["clean"] * 900
    rows = posteriors(spark, [(i, 100, sure[k]) for i, k in enumerate(kinds)])
    found = mixing.fit_rates(rows, mixing.TARGETS, keep=mixing.KEPT).toPandas().sort_values("doc_id")
    rates = found.rate.groupby(np.array(kinds)).mean()
    assert rates["clean"] > 0.999
    kept = rates * [kinds.count(k) for k in rates.index]
    assert kept["junk"] / kept.sum() == pytest.approx(0.02, abs=0.001)
    assert toxic == 0 or kept["toxic"] / kept.sum() == pytest.approx(min(0.01, toxic / kept.sum()), abs=0.001)


def test_mixture_of_documents(spark, sf_dir):
    found = mixing.mixing_rates(spark, sf_dir).toPandas()
    assert found.doc_id.is_unique and set(found.copies) <= {0, 1}
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").toPandas().merge(found, on="doc_id")
    assert labels[(labels.quality == 1) & (labels.toxic == 0)].copies.mean() > 0.95
    assert labels[labels.quality == 0].copies.mean() < 0.4
