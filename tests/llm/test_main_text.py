from pyspark.sql import functions as F

from fleet_health.llm.main_text import main_text

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>Not text</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for all of you.</div>
<article><header><h1>A &amp; B</h1></header><p>First <b>bo</b>ld&nbsp;&eacute;
  line.<p>Short.<br>Next.</p><!-- <p>hidden</p> --><script>var t="</p>";</script>
<div class="ad">Buy this thing now.</div><section id="comments"><p>I liked it a lot, thank you for this.</p></section>
<p>Last one.</p></article><aside><p>More to read about this and other matters.</p></aside>
<form><label>Name</label><input></form><footer>&copy; example &middot; about us</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    pages = {
        1: (PAGE, "A & B\nFirst bold é line.\nShort. Next.\nLast one."),
        2: (None, ""), 3: ("", ""), 4: ("<nav><a href=x>Menu</a></nav>", ""),
        5: ("<article><p>Cut off in the midd", "Cut off in the midd"), 6: ("<article><p>Open tag <a href=\"x", "Open tag"),
        7: (f"<ul><li><a>One</a><li><a>Two</a></ul><div>{'word ' * 60}</div><div>{'more ' * 50}</div><ul><li><a>Three</a></ul>",
            f"{' '.join(['word'] * 60)}\n{' '.join(['more'] * 50)}"),
        8: ("<article>" + "<div>" * 3000 + "deep", "deep"),
    }
    rows = spark.createDataFrame([(i, html) for i, (html, _) in pages.items()], "page_id int, html string")
    found = {r.page_id: r.text for r in rows.select("page_id", main_text(F.col("html")).alias("text")).collect()}
    assert found == {i: text for i, (_, text) in pages.items()}


def test_names_and_wrappers_around_an_article(spark):
    article = "<article><h1>Title</h1><p class='social-science'>First.</p><h2 id=related-work>Related work</h2><p>Second.</p></article>"
    text = "Title\nFirst.\nRelated work\nSecond."
    pages = [
        f"<div class='layout has-sidebar'>{article}</div>", f"<form id='page'>{article}</form>", f"<div class='modal'>{article}</div>",
        f"{article}<div id='comments'><article><p>I liked this one a lot, thank you.</p></article></div>",
        f"<aside><article><p>Read this other story next.</p></article></aside><main>{article}</main>",
        f"{article}<div class='site-footer'><p>All about the people behind these pages.</p></div>",
    ]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    found = {r.page_id: r.text for r in rows.select("page_id", main_text(F.col("html")).alias("text")).collect()}
    assert found == dict.fromkeys(range(len(pages)), text)
