import numpy as np

from txlab.llm.language_id import Grams, LanguageFilter, document_languages, identify_languages, learn_languages


def test_held_out_accuracy(spark, tables):
    langs = {d.doc_id: (d.lang, d.text) for d in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held = [r for r in document_languages(spark, tables).collect() if r.held_out and langs[r.doc_id][0] and langs[r.doc_id][1]]
    assert sum(r.lang_pred == langs[r.doc_id][0] for r in held) >= 0.98 * len(held)


def test_odd_rows(spark, odd_docs, no_docs):
    known = learn_languages(odd_docs.unionByName(odd_docs.selectExpr("* except (lang, text)", "'xx' lang", "'zzz qqq' text")))
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(odd_docs, known).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4][0] == "en"
    assert identify_languages(no_docs, known).count() == 0
    untaught = learn_languages(no_docs)
    assert {r.lang_pred for r in identify_languages(odd_docs, untaught).collect()} == {"und"}


def test_the_filter_forgets_no_gram_and_knows_its_false_positives():
    random = np.random.default_rng(5)
    grams, masks = random.integers(0, 2**62, 3000, dtype=np.uint64), random.integers(1, 16, (3000, 1), dtype=np.uint64)
    known = LanguageFilter.build(["a", "b", "c", "d"], grams, masks)
    assert ((known.languages_of(grams) & masks) == masks).all()
    strangers = random.integers(0, 2**62, 200_000, dtype=np.uint64)
    assert np.allclose(known.bits(known.languages_of(strangers)) / len(strangers), known.false_positives(), atol=1e-3)


def test_long_texts_are_read_in_parts_without_loss(monkeypatch):
    text = "Überall, ein 1 Wort; noch eines " * 50
    whole = np.concatenate(list(Grams()(text)))
    monkeypatch.setattr("txlab.llm.language_id.PART", 7)
    assert (np.concatenate(list(Grams()(text))) == whole).all()


def test_filter_answers_as_plain_sets_do_for_a_hundred_languages(spark):
    """Made-up languages of a few words each, some of which several share."""
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    word = lambda i: alphabet[i % 26] + alphabet[i // 26 % 26] + alphabet[(7 * i + 3) % 26] * 2
    texts = {f"l{i:03d}": f"{word(i)} {word(i + 1)} {word(3 * i + 50)}" for i in range(100)}
    known = learn_languages(spark.createDataFrame([(t, lang) for lang, t in texts.items()], "text string, lang string"))
    sets = {lang: set(np.concatenate(list(Grams()(text))).tolist()) for lang, text in texts.items()}
    grams = np.array(sorted(set.union(*sets.values())), np.uint64)
    masks = known.languages_of(grams)
    for i, lang in enumerate(known.languages):
        found = {int(g) for g, m in zip(grams, masks) if int(m[i // 64]) >> i % 64 & 1}
        assert sets[lang] <= found and len(found - sets[lang]) <= 3
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(docs, known).orderBy("doc_id").collect()] == list(texts)
