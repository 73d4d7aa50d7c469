import os

import pytest

from txlab.llm.pieces import DoubleArray, UnitIds, decode_pieces, document_piece_ids, encode_pieces, load_coder


@pytest.fixture(scope="module")
def coder(tokenizer_dir):
    return load_coder(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))


def test_the_trie_finds_exactly_its_keys():
    keys = {w.encode(): i for i, w in enumerate(["a", "ab", "abc", "b", "été", "éta", "zz"])}
    trie = DoubleArray(keys)

    def find(word):
        node = 0
        for byte in word:
            child = trie.base[node] + byte
            if trie.check[child] != node:
                return -1
            node = child
        return trie.value[node]

    assert all(find(k) == i for k, i in keys.items())
    assert find(b"abcd") == find(b"z") == find("ét".encode()) == find(b"c") == -1


def test_the_path_found_has_the_best_score(coder):
    """Against trying every split of short texts."""
    ids = {bytes(coder.spelled[i]).replace(b" ", "▁".encode()): i for i in range(259, len(coder.spelled))}

    def best(text):
        if not text:
            return 0.0
        options = [coder.score[ids[text[:k]]] + best(text[k:]) for k in range(1, len(text) + 1) if text[:k] in ids]
        return max(options, default=float("-inf"))

    for text in (b"internation", b"thhewhst", b"$$$$", b"xqzjk"):
        assert sum(coder.score[i] for i in coder.best_pieces(text)) == pytest.approx(best(text))


def test_texts_come_back_whole(spark, coder, tables, odd_docs, no_docs):
    assert document_piece_ids(spark, tables).where("not round_trip").count() == 0
    encoded = encode_pieces(odd_docs, coder)
    texts = sorted((r.doc_id or 0, r.text) for r in decode_pieces(encoded, coder).collect())
    assert texts == sorted((r.doc_id or 0, r.text or "") for r in odd_docs.collect())
    assert encode_pieces(no_docs, coder).count() == 0


def test_bytes_stand_in_for_unknown_characters_and_units_join_up(coder):
    units = UnitIds(coder)
    for text in ("𝄞", "a  b\n\n c ", " ", "日本語 テキスト", "x" * 200):
        ids = units.of_text(text)
        assert coder.decode(ids) == text
        whole = coder.best_pieces(("▁" + text.replace(" ", "▁")).encode())
        assert sum(coder.score[i] for i in ids) == pytest.approx(sum(coder.score[i] for i in whole))
    assert len(units.of_text("𝄞")) == 5
