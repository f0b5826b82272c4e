"""Links between two tokenizers against plain loops over unaltered tokenizers."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm import token_alignment
from quarry.llm.sparse import Csr
from quarry.llm.token_alignment import align_documents, summarize_alignment
from quarry.llm.tokens import default_tokenizer, encoder

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "the the the  double  spaces   and\ttabs\n\nlines ",
    "Überraschung: naïve façade, 12,345.67 €; 日本語のテキスト 🙂",
    "ends with <|endoftext|> and <s> as text",
    "a▁mark that one side can't spell",
    "word" * 300, " ", "   ", "\x00\x01", "x", None, "",
]
TEXTS = TEXTS + [TEXTS[0]] * 3


def brute_force():
    """For each text: its ids, the places of tokens that end together, and the groups."""
    first = Tokenizer.from_file(default_tokenizer(FILES[0]))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=default_tokenizer(FILES[1]))
    spell = [encoder(default_tokenizer(f), plain=True).spellings.to_pylist() for f in FILES]
    for text in TEXTS:
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if any(b"".join(s[i] for i in side) != (" " + (text or "")).encode() for s, side in zip(spell, ids, strict=True)):
            yield [], [], [], ""
            continue
        ends = [dict(zip(np.cumsum([len(s[i]) for i in side]).tolist(), range(len(side)), strict=True)) for s, side in zip(spell, ids, strict=True)]
        links = [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]
        groups, x, y = [], 0, 0
        for i, j in links:
            groups.append(",".join(map(str, ids[0][x : i + 1])) + "|" + ",".join(map(str, ids[1][y : j + 1])))
            x, y = i + 1, j + 1
        yield *ids, links, ";".join(groups)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, 1, "pairs") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, block long, links string")


def test_sparse_product_equals_dense():
    rng = np.random.default_rng(1)
    dense = [(rng.random(shape) < 0.3) * rng.integers(1, 5, shape) for shape in ((7, 9), (9, 5))]
    sparse = []
    for m in dense:
        rows, columns = np.nonzero(m)
        edges = np.searchsorted(rows, np.arange(len(m) + 1))
        sparse.append(Csr(edges, columns, m[rows, columns], m.shape[1]))
    product = sparse[0] @ sparse[1]
    found = np.zeros((7, 5), np.int64)
    found[product.row_numbers(), product.columns] = product.counts
    assert (found == dense[0] @ dense[1]).all()
    assert (sparse[0].product_sizes(sparse[1]) == ((dense[0] > 0).astype(int) @ (dense[1] > 0)).sum(axis=1)).all()
    flipped = sparse[0].transpose()
    assert (flipped.columns == np.nonzero(dense[0].T)[1]).all() and len(flipped.edges) == 10


@pytest.mark.parametrize("size", [4_000_000, 20])
def test_summary_equals_plain_loops(docs, monkeypatch, size):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", size)
    plain = list(brute_force())
    counts = Counter((a[i], b[j]) for a, b, links, _ in plain for i, j in links)
    best = Counter()
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    got = {r.doc_id: r for r in summarize_alignment(docs, *map(default_tokenizer, FILES)).collect()}
    assert len(got) == len(TEXTS)
    for k, (a, b, links, groups) in enumerate(plain):
        weights = [counts[a[i], b[j]] for i, j in links]
        r = got[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(links), len(links))
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if a else "")
        assert (r.n_best, r.count_sum) == (sum(w == best[b[j]] for w, (_, j) in zip(weights, links, strict=True)), sum(weights))


def test_all_links_of_a_document(docs):
    got = {r.doc_id: r for r in align_documents(docs, *map(default_tokenizer, FILES)).collect()}
    for k, (a, b, links, _) in enumerate(brute_force()):
        r = got[k]
        assert (r.a, r.b, [(x.a, x.b) for x in r.ends]) == (a, b, links)
        edges = [np.append(0, np.array(side, int) + 1) for side in zip(*links, strict=True)] if links else [[0], [0]]
        shared = {(i, j) for p, q, s, t in zip(edges[0], edges[0][1:], edges[1], edges[1][1:]) for i in range(p, q) for j in range(s, t)}
        assert {(x.a, x.b) for x in r.groups} == shared
        assert {(x.a, x.b) for x in r.overlaps} <= shared


def test_empty_table(docs):
    assert summarize_alignment(docs.limit(0), *map(default_tokenizer, FILES)).collect() == []
