"""The corpus operators' own algorithms against plain definitions, without Spark."""

import os
import random

import numpy as np
import pytest

from quarry.llm.decontaminate import EDGES, Item, Vocabulary, segment_sums
from quarry.llm.html_text import main_text
from quarry.llm.license_scan import SuffixAutomaton
from quarry.llm.near_duplicates import dart_signature
from quarry.llm.packing import hilbert_keys
from quarry.llm.quality_classifier import ChunkNet, fit
from quarry.llm.quality_rules import repeated_words, text_counts
from quarry.llm.token_grammar import Block, compress, rule_lengths
from quarry.llm.tokens import Encoder, default_tokenizer


def test_repeated_words_match_the_definition():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice("ab") for _ in range(rng.randrange(40))]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        marked = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
        assert repeated_words(words) == len(marked)
    assert text_counts(None) == text_counts(" \n\t") == (0,) * 6


def test_encoding_equals_the_tokenizer():
    encoder = Encoder(default_tokenizer())
    texts = ["", " ", "a  b", "a \n b\n\n c ", "don't  x\n", "\t a", "été, 12 34!!  ??", "a  b", " x  y", "z" * 5000 + "  q"]
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == want
    assert encoder.encode([None])[0].tolist() == []


@pytest.mark.parametrize("remembered", [0, 5, 1000])
def test_new_words_are_encoded_together(remembered):
    # Made-up words; the last texts hold both halves of a special token, but never the token.
    encoder, calls = Encoder(default_tokenizer(), remembered=remembered), []
    single = encoder._encode_pieces
    encoder._encode_pieces = lambda pieces: calls.append(len(pieces)) or single(pieces)
    texts = [" ".join(f"q{chr(97 + k % 26)}{chr(97 + j)}é" for j in range(20)) for k in range(40)]
    for some in (texts, texts[::-1], ["x <|endoftext", "a|> b"], ["<|endoftext|> y"]):
        want = [e.ids for e in encoder.tokenizer.encode_batch(some, add_special_tokens=False)]
        assert [ids.tolist() for ids in encoder.encode(some)] == want
        assert len(encoder.known) <= remembered
    assert calls[0] < 60


@pytest.mark.parametrize("size", [1, 2, 50, 60_000])
def test_grammar_round_trip_and_random_access(size):
    rng = np.random.default_rng(size)
    ids = np.concatenate([rng.integers(0, 9, size - size // 2), np.full(size // 2, 3)]).astype(np.uint32)
    last = np.zeros(size, bool)
    last[[size // 3, size - 1]] = True
    symbols, rules, base = compress(ids, last)
    block = Block(symbols, rules, rule_lengths(rules, base), base)
    assert np.array_equal(block.expand(0, len(symbols)), ids)
    for _ in range(20):
        a, b = sorted(rng.integers(0, size + 1, 2).tolist())
        assert a == b or np.array_equal(block.read(0, len(symbols), a, b), ids[a:b])


def test_hilbert_curve_steps_to_neighbours():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = hilbert_keys(grid, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    items = rng.integers(1, 1 << 62, 200).astype(np.uint64)
    a, b = rng.uniform(0.2, 4, 200), rng.uniform(0.2, 4, 200)
    same = [(dart_signature(items + np.uint64(k), a) == dart_signature(items + np.uint64(k), b)).mean() for k in range(60)]
    assert abs(np.mean(same) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_automaton_finds_the_longest_passage_at_every_word():
    rng = random.Random(4)
    for _ in range(60):
        sequences = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 12))] for _ in range(3)]
        automaton = SuffixAutomaton()
        for s in sequences:
            automaton.add(s)
        text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(30)]
        passages = {tuple(s[i:j]) for s in sequences for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
        found = {i: length for i, _, length in automaton.matches(text)}
        for i in range(len(text)):
            assert found.get(i, 0) == max([n for n in range(i + 2) if tuple(text[i + 1 - n : i + 1]) in passages], default=0)


def test_common_subsequence_length():
    rng = random.Random(6)
    for _ in range(100):
        a, b = ([rng.randrange(1, 5) for _ in range(rng.randrange(1, 15))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert Item(1, a, []).overlap(b) == best[-1][-1] <= Item(1, a, []).most(b)
    assert Item(1, [1, 2, 3, 4], []).most([4, 9, 2] * 50) == 2


def test_words_are_numbered_without_case_and_marks():
    vocabulary = Vocabulary(["The (end), été; x_1", ""])
    assert vocabulary.words.to_pylist() == ["end", "the", "x_1", "été"]
    # Made-up text with unusual marks, spaces and letters.
    texts = ["THE «end»… — Été\u00a0x_1\u2003__the__ the-end\x1cend\U0001f600", None, " \n", "- end", "ΟΔΟΣ İ the\ue000"]
    found = vocabulary.code(texts)
    numbers = {w: k for k, w in enumerate(vocabulary.words.to_pylist(), 1)}
    for text, own in zip(texts, found, strict=True):
        assert own.tolist() == [numbers.get(w, 0) for w in (EDGES.sub("", w) for w in (text or "").lower().split()) if w]
    assert vocabulary.code([]) == []


def test_segment_sums():
    rng = np.random.default_rng(4)
    table, picks = rng.integers(0, 9, (50, 3)), rng.integers(0, 50, 3000)
    for starts in (np.array([0]), np.arange(3000), np.array([0, 1, 17, 33, 34, 600, 2999])):
        assert (segment_sums(table, picks, starts) == np.add.reduceat(table[picks], starts, axis=0)).all()
    assert segment_sums(table, picks[:0], picks[:0]).shape == (0, 3)


def test_network_gradients_and_long_texts():
    net, texts = ChunkNet.new(), [b"some words " * 60, b"", b"x"]
    logit, state = net.forward(texts)
    grads = net.gradients(state, np.ones(3, np.float32))
    for name, place in (("f", (5, 3)), ("h", (2, 4)), ("o", (1,))):
        weights = net.weights[name]
        before = weights[place]
        weights[place] = before + 1e-2
        up = net.forward(texts)[0].sum()
        weights[place] = before - 1e-2
        down = net.forward(texts)[0].sum()
        weights[place] = before
        assert abs((up - down) / 2e-2 - grads[name][place]) < 0.05 * max(1, abs(grads[name][place]))
    long = "many different words " * 8000
    whole = 1 / (1 + np.exp(-net.forward([long.encode()])[0][0]))
    assert abs(net.probability(long) - whole) < 1e-4
    assert 0 <= net.probability(None) == net.probability("") <= 1
    assert 0 <= fit([], [], []).probability("a") <= 1


# Pages made up for the test.
ARTICLE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First  <b>bold</b><br>line.<p>x<script>var a="</p>"</script>
<aside>Read also</aside><form><input><label>Mail</label></form><div class="comments"><p>Nice!</p></div><p>Last &lt;one&gt;</article>
<footer>End</footer></body></html>"""
PLAIN = """<body><div><a href=/1>One</a> <a href=/2>Two</a></div><h2>Title</h2><div>This is the story of a town that was by the sea and of
the people in it, who were not in a hurry.</div><div>Short.</div><div><a href=/3>More links here</a></div></body>"""


def test_main_text_of_pages():
    assert main_text(ARTICLE) == "A & B\nFirst bold line.\nx\nLast <one>"
    assert "who were not in a hurry.\nShort." in main_text(PLAIN) and "links" not in main_text(PLAIN)
    assert main_text(None) == main_text("") == main_text("<p> </p><!-- open") == ""
    assert os.linesep not in main_text("a < b")


def test_names_of_layouts_do_not_hide_the_text():
    text = "<article><div class='article-header'><h1>Title</h1></div><p>This is the text of the page and it is not long.</p></article>"
    want = "Title\nThis is the text of the page and it is not long."
    assert main_text(f"<html class='search'><body class='single no-sidebar header'>{text}</body></html>") == want
    assert main_text(f"<body><div class='has-sidebar'>{text}<div class='sidebar'>Other</div></div>") == want
    assert main_text(f"<body><div id='search'><p>Find</p>{text}</div>") == want
    comments = "<div class='comments'><article>I am of the same opinion as the author of this.</article></div>"
    assert main_text(f"<body>{text.replace('</article>', comments + '</article>')}") == want


def test_block_rules_decide_with_and_without_an_article_element():
    story = "This is the story of a town that was by the sea and of the people in it, who were not in a hurry."
    teaser = "<article><h3>Next</h3><a href=/n>Read the next story</a></article>"
    links = "<div><a href=/1>One of the many other pages</a> <a href=/2>and another one of them</a></div>"
    plain = f"<body><nav>Menu</nav><div>{story}</div><div>Short.</div><div>{story}</div>{links}"
    assert main_text(plain) == f"{story}\nShort.\n{story}"
    assert main_text(f"{plain}{links}{teaser}").startswith(f"{story}\nShort.\n{story}")
    assert main_text(f"<body><article><h1>Title</h1><p>{story}</p>{links}<p>{story}</p><p>End.</article><footer>F</footer>") == (
        f"Title\n{story}\n{story}\nEnd."
    )
    assert main_text("<body><nav>Menu</nav><article><h1>Title</h1><p>Few words.</article><footer>F</footer>") == "Title\nFew words."
    assert main_text("<body><nav>Menu</nav><article><h1><a href=/>Title</a></h1></article>") == "Title"
