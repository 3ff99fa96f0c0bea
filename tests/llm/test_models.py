"""Language and quality models: gradients, held-out accuracy and odd rows."""

import re

import numpy as np
import oracle
from parley.llm import language_id, quality, queries

ODD = [(1, None, None, 7.0), (2, "", "en", 7.0), (3, "12 + 34 = !!", "en", 7.0), (None, "word", None, 7.0), (5, "x" * 300_000, "en", 7.0)]
SCHEMA = "doc_id long, text string, lang string, score double"


def test_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(0)
    net = language_id.ByteNetwork.random(["a", "b", "c"], 3, 1)
    for name in ("tables", "recurrent"):
        setattr(net, name, [x.astype(float) for x in getattr(net, name)])
    net.output, net.bias = net.output.astype(float), net.bias.astype(float)
    windows, target = rng.integers(60, 70, (9, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    real = np.ones((9, 5), np.float32)
    real[6:, 2] = 0
    _, gradients = net.gradients(windows, real, target)
    for weight, gradient in zip(net.parameters(), gradients):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for step in (0.01, -0.02):
            weight[at] += step
            losses.append(net.gradients(windows, real, target)[0])
        weight[at] += 0.01
        assert abs((losses[0] - losses[1]) / 0.02 - gradient[at]) < 1e-3


def test_languages_of_held_out_documents(spark):
    root = oracle.data_dir("sf0.01")
    truth = queries.table(spark, root, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, root).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_get_a_language_or_und(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    learned = language_id.train(["the cat sat on it", "der hund und die katze"] * 8, ["en", "de"] * 8, steps=5)
    got = language_id.with_language(docs, learned).collect()
    assert [r.lang_pred == "und" for r in got] == [True, True, True, False, False] and got[0].score == 0
    nothing = language_id.fit(docs.where("lang is null"))
    assert {(r.lang_pred, r.score) for r in language_id.with_language(docs, nothing).collect()} == {("und", 0.0)}


def test_quality_of_held_out_documents(spark):
    root = oracle.data_dir("sf0.1")
    grade = quality.grade(*(queries.F.col(c) for c in ("quality", "toxic")))
    labels = queries.table(spark, root, "labels").where(queries.held_out()).select("doc_id", grade.alias("grade"))
    rows = queries.document_quality(spark, root).join(labels, "doc_id").collect()
    kept = lambda g: np.mean([r.kept for r in rows if r.grade == g])
    assert kept(2) > 0.97 and kept(1) < 0.25 and kept(0) < 0.15
    expected = lambda g: np.mean([r.expected_grade for r in rows if r.grade == g])
    assert expected(0) < expected(1) < expected(2)


def test_quality_of_odd_texts_and_without_ratings(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    model = quality.fit(docs.selectExpr("text", "cast(null as int) as grade"))
    assert all(r.selected for r in quality.with_quality(docs, model).collect())
    model = quality.train([np.array([1, 2]), np.array([2, 3]), np.array([4])] * 5, np.array([0, 1, 2] * 5))
    got = quality.with_quality(docs, model).collect()
    assert len(got) == len(ODD) and all(0 <= r.expected_grade <= 2 for r in got)
    assert list(model.thresholds) == sorted(model.thresholds)


def test_copies_of_a_text_do_not_change_the_models(spark):
    texts = ["good plain words here", "bad bad bad words", "gute klare Worte hier", "schlechte Worte"]
    once = spark.createDataFrame([(t, lang, g) for t, lang, g in zip(texts, ["en", "en", "de", "de"], [1, 0, 1, 0])], "text string, lang string, grade int")
    often = once.union(once.where("text like 'bad%'").crossJoin(spark.range(500)).drop("id"))
    a, b = quality.fit(once), quality.fit(often)
    assert a.weights == b.weights and (a.thresholds == b.thresholds).all()
    for x, y in zip(language_id.fit(once).parameters(), language_id.fit(often).parameters()):
        assert (x == y).all()


def test_copies_do_not_shrink_the_sample_of_their_language(spark):
    once = spark.range(400).selectExpr("concat('text number ', id) as text", "if(id % 2 = 0, 'en', 'de') as lang")
    often = once.union(once.where("text = 'text number 0'").crossJoin(spark.range(20_000)).drop("id"))
    a, b = (language_id.fit(rows, per_language=50) for rows in (once, often))
    assert a.languages == b.languages == ["de", "en"]
    for x, y in zip(a.parameters(), b.parameters()):
        assert (x == y).all()


def test_signs_that_are_no_letters_have_no_language(spark):
    learned = language_id.train(["the cat sat on it", "der hund und die katze"] * 8, ["en", "de"] * 8, steps=5)
    docs = spark.createDataFrame([(1, "12 ½"), (2, "x²"), (3, "② Ⅷ _"), (4, "ǅ"), (5, "中")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language_id.with_language(docs, learned).orderBy("doc_id").collect()] == [True, False, True, False, False]


def test_copies_do_not_change_the_quality_model(spark):
    rated = [(f"{'good clear' if i % 2 else 'bad muddled'} words number{i}", 1 + i % 2) for i in range(60)]
    plain = quality.fit(spark.createDataFrame(rated, "text string, grade int"), limit=60)
    crowded = quality.fit(spark.createDataFrame(rated + [rated[0]] * 500, "text string, grade int"), limit=60)
    assert plain.weights == crowded.weights and plain.weights and (plain.thresholds == crowded.thresholds).all()


def test_rated_texts_are_counted_without_moving_them(spark, capsys):
    docs = spark.range(50).selectExpr("id as doc_id", "concat('text ', id % 40) as text")
    labels = spark.range(50).selectExpr("id as doc_id", "cast(id % 2 as int) as quality", "0 as toxic")
    rated = queries.rated_texts(docs, labels.hint("merge"))
    counted = quality.different_texts(rated)
    counted.explain("formatted")
    moved = re.findall(r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert len(moved) == 3 and not any("text#" in columns for columns in moved)
    assert counted.count() == rated.select("text", "grade").distinct().count() > 0


def test_grade_weights_lie_where_the_loss_is_least():
    """Without the push to zero, no small step in a weight or threshold lowers the plain loss much."""
    rng = np.random.default_rng(1)
    features = [np.flatnonzero(rng.random(4) < 0.5) for _ in range(300)]
    features = [f if len(f) else np.array([0]) for f in features]
    grades = np.array([int(np.clip(round((2 in f) + (3 in f) + rng.normal(0, 0.7)), 0, 2)) for f in features])
    model = quality.train(features, grades, steps=4000, rate=0.1, sparsity=0)

    def loss(weights, thresholds):
        value = np.array([sum(weights[i] for i in f) for f in features])
        reach = 1 / (1 + np.exp(thresholds - value[:, None]))
        edge = np.hstack([np.ones((len(value), 1)), reach, np.zeros((len(value), 1))])
        return -np.log(edge[np.arange(len(value)), grades] - edge[np.arange(len(value)), grades + 1]).mean()

    weights = np.array([model.weights.get(i, 0.0) for i in range(4)])
    best = loss(weights, model.thresholds)
    for i in range(6):
        for step in (-0.05, 0.05):
            w, t = weights.copy(), model.thresholds.copy()
            (w if i < 4 else t)[i % 4] += step
            assert loss(w, t) > best - 1e-4


def test_empty_tables_and_clashing_names(spark):
    docs = spark.createDataFrame(ODD, SCHEMA).selectExpr("*", "'x' as expected_grade", "'y' as selected", "'z' as lang_pred")
    learned, model = language_id.train(["the cat", "der hund"] * 8, ["en", "de"] * 8, steps=2), quality.GradeModel({}, np.zeros(2))
    for frame in (docs, docs.limit(0)):
        scored = quality.with_quality(language_id.with_language(frame, learned), model)
        assert scored.count() == frame.count() and set(scored.columns) == set(docs.columns) | {"top_probability"}
        assert dict(scored.dtypes)["selected"] == "boolean" and dict(scored.dtypes)["expected_grade"] == "double"
