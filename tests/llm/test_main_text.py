import time
from itertools import combinations

import numpy as np

from callscope.llm.main_text import article_blocks, best_part, extract_main_text, learn_weights, read_page

STORY = "<p>One two three four five six seven&nbsp;eight nine ten.</p>\n<p>Fish &amp; chips\n were <b>eaten</b> by all.<br>"
PLAIN = "One two three four five six seven eight nine ten.\nFish & chips were eaten by all."

# Made-up pages around the same two paragraphs.
PAGES = {
    1: f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><article>{STORY}</article>"
       "<footer>&copy; example</footer></body></html>",
    2: f"<body><header><h1>Site</h1><a>About us</a></header><div id='cookie-notice'>We use cookies</div><div class=story>"
       f"{STORY}</div><form>Name <input name=a></form><div class='comments'><p>First! I think this is very good to read</p>"
       "</div><aside><ul><li><a>more</a></ul></aside></body>",
    3: f"<script>var t = '</p><p>not text';</script><article>{STORY.replace('</p>', '</p><div class=ad>Buy now!</div>', 1)}",
    4: None, 5: "", 6: "<nav><a>only</a><a>menus</a></nav>", 7: "no markup at all",
}


def test_articles_without_what_surrounds_them(spark):
    pages = spark.createDataFrame([(i, None, h, 0) for i, h in PAGES.items()],
                                  "page_id long, url string, html string, text int")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found == {1: PLAIN, 2: PLAIN, 3: PLAIN, 4: "", 5: "", 6: "", 7: "no markup at all"}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_long_asides_part_no_article(spark):
    # A made-up advert with more words than the paragraph before it and the one after it.
    advert = f"<div class=ad>{'<p>Buy it now, while it is cheap!</p>' * 30}</div>"
    pages = {1: f"<article>{STORY}</p>{advert}{STORY}</article>", 2: f"<div class=story>{STORY}</p>{advert}{STORY}</div>"}
    rows = spark.createDataFrame([(i, None, h) for i, h in pages.items()], "page_id long, url string, html string")
    assert {r["text"] for r in extract_main_text(rows).collect()} == {f"{PLAIN}\n{PLAIN}"}


def test_weights_tell_articles_from_menus(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    weights = learn_weights(pages)
    assert weights["p"] > 0.9 > 0.2 > weights["li"]
    found = extract_main_text(pages, weights).collect()
    assert len(found) == pages.count() and all(r["n_chars"] == len(r["text"]) > 0 for r in found)


def test_best_part_equals_all_parts_compared():
    rng = np.random.default_rng(1)
    for n in (0, 1, 5, 12, 12, 12, 30, 30):
        scores = rng.integers(-5, 5, n).tolist()
        sums = {(i, j): sum(scores[i:j]) for i, j in combinations(range(n + 1), 2)}
        first, last = best_part(scores)
        assert sum(scores[first:last]) == max([0, *sums.values()])


def test_names_that_only_mention_an_aside_hide_no_article():
    for name in ("id='content-sidebar-wrap'", "class='main has-sidebar'", "class='ad-free story'", "class=widget"):
        page = f"<body><nav><a>Home</a></nav><div {name}>{STORY}</div></body>"
        assert "\n".join(article_blocks(page, dict.fromkeys(("p", "b", "br", "div"), 0.95))) == PLAIN, name


def test_time_grows_with_the_page_alone():
    """Made-up pages with stray end tags, unclosed elements and unclosed hidden elements."""
    for part in ("<b>x</i>", "<div>x</p>", "<title>x", "<svg>x</div>"):
        took = []
        for n in (10_000, 40_000):
            start = time.process_time()
            assert sum(1 for _ in read_page(part * n)) >= n
            took.append(time.process_time() - start)
        assert took[1] < 10 * took[0] + 0.1, part
