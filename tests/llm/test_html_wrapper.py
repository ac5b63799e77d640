from backbeat.llm import html_wrapper as h


def text(source):
    return [block for _, block in h.content(h.parse(source))]


def test_blocks_of_an_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
    <body><header>Top</header><nav><ul><li>Menu</li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
    <article><header><h1>Head &amp; line</h1></header><p><b>One\n two<br>three<p>Fo<i>ur</i>&nbsp;5 &lt; 6 <a href="x>y">link</a></p>
    <aside>Side</aside><div id="reader-comments"><p>Me too</p></div><ul><li>a<li>b</ul>tail</article>
    <footer>&copy; 2</footer></body></html>"""
    assert text(page) == ["Head & line", "One two three", "Four 5 < 6 link", "a", "b", "tail"]


def test_pages_without_an_article_and_broken_ones():
    assert text("<body><nav>x</nav><div>a</div><form>f</form>b") == ["a", "b"]
    assert text("<p>open <b>bold <p>next</div></p> a<b ") == ["open bold", "next", "a<b"]
    assert text("") == [] and text("<script>x") == [] and text("plain") == ["plain"]
    assert text("<article>" + "<p>w" * 3000) == ["w"] * 3000


def test_any_nesting_is_read(spark, tmp_path):
    deep = "<article>" + "<div>a" * 20_000 + "</div>" * 20_000 + "<p>end</article><footer>no</footer>"
    pages = [(n, f"http://x.org/{n}", deep.replace("end", f"end {n}")) for n in range(12)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages")
    found = {r.page_id: r.text.split("\n\n") for r in h.run_html_extraction(spark, str(tmp_path)).collect()}
    assert len(found) == 12 and all(own[-1] == f"end {n}" for n, own in found.items())


def test_match_is_the_largest_ordered_one():
    leaf = lambda tag, text: (tag, 0, [("#", text, [])])
    one = ("", 0, [leaf("h1", 1), leaf("p", 2), leaf("ul", 3), leaf("p", 9)])
    other = ("", 0, [leaf("h1", 7), leaf("ul", 3), leaf("p", 5), leaf("p", 9)])
    assert h.match(one, other) == (7, [9, 3])


def test_template_text_goes_and_copies_stay(spark):
    notice = "Read our terms before use"
    page = lambda i, body: f"<article><p>{notice}</p>" + "".join(f"<p>{w}</p>" for w in body) + f"</article><nav>{i}</nav>"
    rows = [(i, f"http://a.org/{i}", page(i, [f"story {i}", f"more {i * 7}"]), "x") for i in range(30)]
    rows += [(100 + i, f"http://b.org/{i}", page(i, ["one story in all copies"]), "x") for i in range(30)]
    rows += [(200, None, None, None), (201, "http://a.org/", "", ""), (0, "http://a.org/0", rows[0][2], "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: (r.text, r.n_chars) for r in h.extract_text(table).collect()}
    assert got[3] == ("story 3\n\nmore 21", 16)
    assert got[105][0] == f"{notice}\n\none story in all copies"
    assert got[200] == got[201] == ("", 0)
    assert h.extract_text(table).count() == len(rows)
    assert h.extract_text(table.limit(0)).collect() == []
