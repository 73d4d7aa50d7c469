import math
import random

from txlab.llm.toxicity import SentenceModel, document_toxicity, features, fit_sentences, labelled_bags, score_toxicity
from tests.llm.conftest import prose


def corpus(spark):
    """Made-up prose of twelve sentences; bad documents hide an insult in one of them."""
    pick, docs, labels = random.Random(3), [], []
    for i in range(600):
        sentences = [prose(1000 * i + k, 8) for k in range(12)]
        if bad := i % 4 == 0:
            sentences[pick.randrange(12)] += " you " + pick.choice(["Moron", "scum", "idiots"])
        docs.append((i, ". ".join(sentences)))
        labels.append((i, int(bad)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, label int")


def test_document_labels_teach_which_sentence_offends(spark, odd_docs, no_docs):
    docs, labels = corpus(spark)
    model = fit_sentences(labelled_bags(docs, labels.where("doc_id < 400"), 400))
    texts = {d.doc_id: d.text for d in docs.collect()}
    for r in score_toxicity(docs.where("doc_id >= 400"), model).collect():
        assert (r.score >= 0.5) == (r.doc_id % 4 == 0)
        for span in r.offending:
            assert any(w in texts[r.doc_id][span.start : span.end] for w in ("Moron", "scum", "idiots"))
        assert len(r.offending) == (r.doc_id % 4 == 0)
    odd = score_toxicity(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert [r.score for r in odd if r.doc_id in (1, 2)] == [0.0, 0.0]
    assert score_toxicity(no_docs, model).count() == 0


def test_no_labels_and_one_kind_of_label(spark, no_docs):
    docs, labels = corpus(spark)
    none = fit_sentences(labelled_bags(docs, labels.where("false"), 100))
    assert score_toxicity(docs, none).where("score >= 0.5").count() == 0
    only = fit_sentences(labelled_bags(docs, labels.where("label = 1"), 100))
    assert score_toxicity(docs, only).where("score < 0.5").count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in labels]
    flagged = [labels[r.doc_id] for r in held if r.predicted]
    assert sum(flagged) >= 0.9 * len(flagged) and sum(flagged) >= 0.7 * sum(labels[r.doc_id] for r in held)


def test_partitions_do_not_change_the_model(spark):
    """Near copies with different labels too: each label's own copy counts."""
    docs, labels = corpus(spark)
    docs = docs.union(docs.selectExpr("doc_id + 1000", "text")).persist()
    labels = labels.union(labels.selectExpr("doc_id + 1000", "if(doc_id % 7 = 0, 1 - label, label)"))
    models = [fit_sentences(labelled_bags(docs.repartition(n), labels.repartition(n), 1000)) for n in (1, 7)]
    assert models[0] == models[1] and models[0].weights


def test_sentence_scores_combine_by_noisy_or(spark):
    weights = {features(word)[0]: weight for word, weight in ((b"rude", 3.0), (b"vile", 1.0))}
    text = "A calm start. A rude word! A rude and vile one"
    row = score_toxicity(spark.createDataFrame([(1, text)], "doc_id long, text string"), SentenceModel(-2.0, weights)).first()
    sentences = [1 / (1 + math.exp(-z)) for z in (-2.0, 1.0, 2.0)]
    assert math.isclose(row.score, 1 - math.prod(1 - p for p in sentences))
    assert [round(s.score, 9) for s in row.offending] == [round(p, 9) for p in sentences[1:]]
