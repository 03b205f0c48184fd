"""Main text of ordinary but untidy pages; all pages are made up."""

import time

import pytest

from timeledger.llm.main_text import main_text

PROSE = "A first sentence, long enough to read. And a second one, too."
MORE = "Another paragraph, which also has commas. It ends here."
MENU = "<ul><li><a href=/a>Home</a></li><li><a href=/b>About us</a></li><li><a href=/c>Contact</a></li></ul>"


@pytest.mark.parametrize("article", [
    f'<article><p title="5" tall">{PROSE}</p><p title="x">{MORE}</p></article>',
    f"<article><p data-x=it's>{PROSE}</p><p>{MORE}</p></article>",
    f'<article class="post share"><p>{PROSE}</p><p>{MORE}</p></article>',
    f'<div class="search results"><article><p>{PROSE}</p><p>{MORE}</p></article></div>',
    f'<div class="promo"><p>{PROSE}</p><p>{MORE}</p></div>',
    f"<article><p>{PROSE}</p><p>{MORE}</p></article><ol class=commentlist><li>{PROSE * 9}</li></ol>",
    f'<article><p>{PROSE}</p><div class="ad-container">Buy this, now. It is cheap.</div><p>{MORE}</p></article>',
    f"<article><p>{PROSE}</p></b></i></section><p>{MORE}</article></article>",
    f"<div class=related><p>Read this, as well.</p></div><div><p>{PROSE}</p><p>{MORE}</p></div>",
])
def test_article_and_nothing_else(article):
    assert main_text(f"<html><body>{MENU}{article}</body></html>") == f"{PROSE} {MORE}"


def test_menu_goes_even_with_a_sentence_outside_the_article():
    page = f"<body>{MENU}<div><h1>Head</h1><p>{PROSE}</p><div><p>{(MORE + ' ') * 20}</p></div></div><p>All rights reserved, 2024.</p></body>"
    assert main_text(page) == f"Head {PROSE} " + " ".join([MORE] * 20)
    assert main_text(f"<body>{MENU}<p>{PROSE}</p><p>{MORE}</p></body>") == f"{PROSE} {MORE}"


def test_short_article_beside_a_longer_advert():
    assert main_text(f"<body><div class=ad>{PROSE * 9}</div><article><h1>Head</h1></article></body>") == "Head"


def test_deep_nesting_takes_time_in_proportion():
    begun = time.monotonic()
    for tag in ("font", "div"):
        assert main_text("<article>" + f"<{tag}>word </i>" * 100_000).count("word") == 100_000
    assert time.monotonic() - begun < 30
