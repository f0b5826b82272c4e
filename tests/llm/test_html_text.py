"""Main text of broken pages, and that none of them takes long."""

import time

import pytest

from quarry.llm.html_text import main_text, page_blocks

PAGE = "<article><h1>Title</h1><p>It was the best of times, it was the worst of times, and that is all that there is to it.</p></article>"


@pytest.mark.parametrize("unit", ["<a ", '<div a="', '<a x=">" ', "<div></section>", "<a ' >", "<!-- ", "<script ", "<p>x", "< "])
def test_broken_markup_takes_time_in_proportion(unit):
    page = unit * (1_000_000 // len(unit))
    start = time.perf_counter()
    main_text(page + ">")
    assert time.perf_counter() - start < 10  # the square of the length would take minutes


def test_unfinished_tags_and_quotes():
    whole = main_text(PAGE)
    assert whole.startswith("Title\nIt was the best")
    assert main_text(PAGE + '<a href="x') == main_text(PAGE + "<!-- open") == whole
    assert main_text(PAGE.replace("<p>", '<p title="5 > 4">')) == whole
    assert [b.text for b in page_blocks("<p>1 < 2")] == ["1 < 2"]
    assert [b.text for b in page_blocks("<div>a</section>b</div></div>c")] == ["a", "b", "c"]
