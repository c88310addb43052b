import random

import pytest

from tardy.llm import main_text
from tardy.llm.page_nodes import parse

# Made-up pages with their main text.
PAGES = [
    ('<html><head><title>T</title><script>var a="<p>x</p>";</script></head><body><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>'
     '<div class="ad">Buy now</div><article><h1>Head &amp; line</h1><p><b>First part.<br><p>Second\n  part&nbsp;with <i>in</i>line.</p></article>'
     '<footer>&copy; site</footer></body></html>', "Head & line First part. Second part with inline."),
    ('<body><div class="site-header">Site name</div><div class="content"><h2>News</h2><p>A long report of what went on in the town this week, told in full.</p>'
     '<p>It goes on with more sentences, and then it ends.</p></div><div class="sidebar"><h3>More</h3><ul><li><a href=x>Other</a></li></ul></div>'
     '<div id="comments"><div class="comment"><p>I do not agree with this at all, dear writer.</p></div></div><form class="search">Find <input></form></body>',
     "News A long report of what went on in the town this week, told in full. It goes on with more sentences, and then it ends."),
    ("", ""), (None, ""),
]
SENTENCES = [f"The {place} council met on Monday to talk about the new bridge, and it took a long time before all were heard."
             for place in ("town", "city", "county", "village", "school", "port")]
TEXT, MENU = "".join(f"<p>{s}</p>" for s in SENTENCES), '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">Sport</a></li></ul>'
#: The same article in layouts that lack a block for it or name other parts.
LAYOUTS = [
    "<body>{}</body>", '<body><nav>MENU</nav><article class="article comments-enabled">{}</article></body>',
    '<body><div class="layout-with-sidebar"><article>{}</article></div></body>',
    '<body><div class="layout-with-sidebar"><article>{}</article><div class="sidebar"><h3>More</h3>MENU</div></div><footer>2020</footer></body>',
    '<body class="has-sidebar ad-free"><nav>MENU</nav><main>{}</main></body>', '<body><form id="aspnetForm"><div class="content">{}</div></form></body>',
    '<body><main><div class="comment-guide">{}</div></main></body>', "<body><table><tr><td>MENU</td><td>{}</td></tr></table></body>",
]


def test_unclosed_blocks_end_by_rule():
    nodes, texts = parse("<ul><li>a<li>b<p>c</ul>d<table><tr><td>e<td>f</table>&lt;g")
    assert [t for t in texts if t] == ["a", "b", "c", "d", "e", "f", "<g"]
    assert [n[1] for n in nodes if n[1]] == ["html", "ul", "li", "li", "p", "table", "tr", "td", "td"]


@pytest.mark.parametrize("html, kept", [
    ("<head><title>T</title><meta name=a><body><article><p>a</p></article>", ["a"]),
    ("<head><title>T</title><style>b{}</style><div>a</div>", ["a"]),
    ("<html><head><title>T</title><script>x</script></head><p>a", ["a"]),
    ("<p>a</p><svg width='1' /><p>b</p><svg><text>x</text></svg><p>c</p>", ["a", "b", "c"]),
    ("<p>a <svg viewBox='0 0 1 1'><path d='M0'/><p>b</p>", ["a", "b"]),
    ("<svg><foreignObject><div>x</div></foreignObject><text>y</text></svg><p>a</p>", ["a"]),
    ("<svg-icon></svg-icon><select-box>a</select-box>", ["a"]),
])
def test_elements_without_end_tag_do_not_hide_the_page(html, kept):
    assert [t for t in parse(html)[1] if t] == kept


def test_choice_has_no_contradictions():
    rng = random.Random(1)
    nodes = [[-1, "html", "", "", 0]] + [[rng.randrange(i), "div", "", "", 0] for i in range(1, 12)]
    odds = [rng.uniform(-3, 3) for _ in nodes]
    kept = main_text.choose(nodes, odds)
    best = max(sum(o for i, o in enumerate(odds) if mask >> i & 1) for mask in range(1 << 12)
               if all(mask >> nodes[i][0] & 1 for i in range(1, 12) if mask >> i & 1))
    assert all(kept[nodes[i][0]] for i in range(1, 12) if kept[i])
    assert sum(o for o, k in zip(odds, kept) if k) == pytest.approx(best)


def test_main_text_of_known_and_of_new_generated_pages(spark):
    rng = random.Random(99)
    made = [main_text.generated_page(rng) for _ in range(300)]
    rows = [(i, f"u{i}", html) for i, html in enumerate([html for html, _ in PAGES] + made)]
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [found[i] for i in range(len(PAGES))] == [text for _, text in PAGES]
    exact = 0
    for i, html in enumerate(made, len(PAGES)):
        exact += found[i] == " ".join(t for t in parse(html)[1] if "m" in t)
    assert exact / len(made) > 0.9


def test_articles_without_a_block_or_below_misleading_names(spark):
    rows = [(i, None, layout.replace("MENU", MENU).format(f"<h1>Head</h1>{TEXT}"), i) for i, layout in enumerate(LAYOUTS)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    found = main_text.extract_main_text(table.union(table)).collect()
    assert [r["page_id"] for r in found if r["text"] != " ".join(["Head", *SENTENCES])] == [] and len(found) == 2 * len(LAYOUTS)
    assert main_text.extract_main_text(table.filter("page_id < 0")).count() == 0
