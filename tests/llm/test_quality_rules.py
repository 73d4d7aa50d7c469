import re
from collections import Counter

from txlab.llm.quality_rules import document_quality, drop_low_quality, host_verdicts, quality_verdicts
from tests.llm.conftest import SCHEMA, prose


def measures(text):
    """Word measures counted one by one."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_of_all_documents(spark, tables):
    texts = {d.doc_id: d.text for d in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for r in document_quality(spark, tables).collect():
        expected = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)


def test_hosts_that_often_fail_are_strict(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    marked = clean + " ###" * 10
    rows = [(i, marked, None, "bad", 0, 0, "", 0, 0, 0) for i in range(40)]
    rows += [(100, clean, None, "bad", 0, 0, "", 0, 0, 0)]
    rows += [(200 + i, clean, None, "good", 0, 0, "", 0, 0, 0) for i in range(40)]
    rows += [(300, marked, None, "good", 0, 0, "", 0, 0, 0), (301, clean, None, None, 0, 0, "", 0, 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.host: r.strict for r in host_verdicts(docs).collect()} == {"bad": True, "good": False, "": False}
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {100, *range(200, 240), 301}


def test_symbols_reject_except_where_they_are_usual(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    marked, repeated = clean + " ###" * 10, "\n".join([clean, *["again and again"] * 3])
    texts = {"even": [marked] * 3 + [repeated] + [clean] * 36, "code": [marked] * 16 + [clean] * 24}
    hosts = [*["even"] * 5, "code"]
    docs = [(100 * h + i, t, f"{host}{h}") for h, host in enumerate(hosts) for i, t in enumerate(texts[host])]
    rows = [(i, t, None, host, 0, 0, "", 0, 0, 0) for i, t, host in docs]
    kept = {r.doc_id for r in drop_low_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {i for i, t, host in docs if t != marked or host == "code5"}


def test_small_hosts_lean_on_all_hosts(spark):
    good, short = prose(5, 4) + " " + " ".join(f"w{i}xx" for i in range(60)), "too short"
    rows = [(h * 100 + i, short if i < h % 3 else good, None, f"h{h}", 0, 0, "", 0, 0, 0) for h in range(12) for i in range(20)]
    rows += [(9999, short, None, "tiny", 0, 0, "", 0, 0, 0)]
    rates = {r.host: r.rate for r in host_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert rates["tiny"] < 0.5 and rates["h2"] > rates["h0"]


def test_odd_rows(odd_docs, no_docs):
    found = {r.row.doc_id: r for r in quality_verdicts(odd_docs).collect()}
    assert len(found) == 11 and found[1].m.n_words == 0 and not found[1].kept
    assert found[9].m.word_chars == 50_000
    assert quality_verdicts(no_docs).count() == 0
