"""Token alignment against a plain walk over bytes, on small made-up texts."""

from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rowsmith.llm import alignment

TEXTS = ["tokenization, naïve résumé!", "tokenization", "tokenization", None, "", " ", "two  blanks\nand\ta line", "日本語の文 🙂",
         "a ▁ piece mark", "<|endoftext|> </s> <0x41>", "longer " * 300 + "!"]


@pytest.fixture(scope="module")
def files():
    return alignment.read_tokenizers()


def plain(text, files):
    """Groups as [(ids of A, ids of B)] and the overlapping pairs, by walking over the bytes."""
    a_tok, b_tok = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a_tok.encode_special_tokens = True
    symbols = alignment.byte_symbols()
    whole = b" " + (text or "").encode()
    a = a_tok.encode(" " + (text or ""), add_special_tokens=False)
    a = [(i, bytes(symbols[c] for c in token)) for i, token in zip(a.ids, a.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if b_tok.is_byte(i) else p.replace("▁", " ").encode())
         for i in b_tok.encode(text or "") for p in [b_tok.id_to_piece(i)]]
    if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return [], Counter(), 0, 0
    owner_a = [k for k, (_, x) in enumerate(a) for _ in x]
    owner_b = [k for k, (_, x) in enumerate(b) for _ in x]
    links = Counter((a[i][0], b[j][0]) for i, j in set(zip(owner_a, owner_b)))
    groups, begin = [], 0
    for k in range(1, len(whole) + 1):
        if k == len(whole) or owner_a[k] != owner_a[k - 1] and owner_b[k] != owner_b[k - 1]:
            groups.append(([a[i][0] for i in dict.fromkeys(owner_a[begin:k])], [b[j][0] for j in dict.fromkeys(owner_b[begin:k])]))
            begin = k
    return groups, links, len(a), len(b)


def test_alignment_matches_a_plain_walk(spark, files, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").selectExpr("*", "1 as pair", "2 as Links")
    found = {t: plain(t, files) for t in TEXTS}
    corpus = sum((found[t][1] for t in TEXTS), Counter())
    best = {}
    for (_, b), n in corpus.items():
        best[b] = max(best.get(b, 0), n)
    written = lambda groups: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    expected = [(i, n_a, n_b, len(groups), links.total(), written(groups),
                 sum(n for (a, b), n in links.items() if corpus[a, b] == best[b]),
                 sum(n * corpus[pair] for pair, n in links.items()))
                for i, t in enumerate(TEXTS) for groups, links, n_a, n_b in [found[t]]]
    assert len([row for row in expected if row[1]]) == 8
    for common in (alignment.COMMON, 3):  # nearly all pairs broadcast, or joined
        monkeypatch.setattr(alignment, "COMMON", common)
        got = alignment.align_tokens(docs, *files).orderBy("doc_id").collect()
        assert [tuple(r) for r in got] == expected


def test_groups_of_long_chains():
    # ends that meet only at 0 mod 6: tokens of two bytes against tokens of three
    a, b, *links = alignment.group_tokens(np.arange(2, 61, 2), np.arange(3, 61, 3))
    assert a.tolist() == [k // 3 for k in range(30)] and b.tolist() == [k // 2 for k in range(20)]
    assert len(links[0]) == len(set(zip(*map(np.ndarray.tolist, links)))) == 40


def test_empty_table(spark, files):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
