import hashlib
from collections import defaultdict

from txlab.llm.line_dedup import document_lines, drop_shared_lines

BLANKS = " \t\n\v\f\r"


def expected(docs, documents=3, least=20):
    """(doc_id, lines, dropped lines, text left) by plain sets."""
    key = lambda line: line.strip(BLANKS).encode().lower().decode()
    held = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            held[key(line)] |= {i} - {None}
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        shared = lambda k: len(k) >= least and len(held[k]) >= documents
        kept = [line for line in lines if not shared(key(line)) or i == max(held[key(line)])]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_all_documents_match_plain_sets(spark, tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found(document_lines(spark, tables)) == sorted([(*r[:3], digest(r[3])) for r in expected(docs)], key=str)


def test_odd_rows(odd_docs, odd_texts, no_docs):
    assert found(drop_shared_lines(odd_docs, 2)) == expected(odd_texts, 2)
    assert drop_shared_lines(no_docs).count() == 0


def test_which_lines_go(spark):
    menu, once = "Home  About  Contact us", "a line of its own that nobody else has"
    docs = [
        (1, f"{menu}\n{once}\n\n  {menu.upper()}\t\r\nshort"),
        (2, menu),
        (3, f"\n{menu}\nshort\n{menu}"),
        (None, f"{menu}\n"),
        (4, "HÖME  about  contact us\nshort"),
        (4, "another text under the same id\nshort"),
    ]
    result = found(drop_shared_lines(spark.createDataFrame(docs, "doc_id long, text string")))
    assert result == expected(docs)
    assert (1, 5, 2, f"{once}\n\nshort") in result  # whatever its case and the space around it
    assert (2, 1, 1, "") in result  # nothing is left
    assert (3, 4, 0, f"\n{menu}\nshort\n{menu}") in result  # the largest id keeps all its copies
    assert (None, 2, 1, "") in result


def test_a_line_in_every_document(spark):
    docs = [(i, f"a line that every document has\nline number {i} of a kind") for i in range(3000)]
    result = drop_shared_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(20))
    assert found(result) == expected(docs)
