from backbeat.llm import url_reputation as u


def verdicts(spark, urls, outcomes=()):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame(list(outcomes), "host string, good int")
    return [tuple(r) for r in u.filter_urls(pages, labelled).orderBy("page_id").collect()]


def test_host_path_and_longest_rule(spark):
    urls = [
        "https://www.Example.com/en/1?x=/es/",
        "http://blog.example.com/en/2#top",
        "http://notexample.com/en/",
        "http://a.net/es/x",
        "http://a.net/ES/x",
        "http://a.com",
        "nothing",
        None,
        "http://a.org/?u=http://b.net/es/",
        "x://É.NET/fr/\n?q",
    ]
    assert [r[1:5] for r in verdicts(spark, urls)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("blog.example.com", "/en/2", "example.com/en/", "block"),
        ("notexample.com", "/en/", "com/", "allow"),
        ("a.net", "/es/x", "net/es/", "block"),
        ("a.net", "/ES/x", None, "allow"),
        ("a.com", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.org", "/", None, "allow"),
        ("É.net", "/fr/\n", "net/fr/", "block"),
    ]


def test_reputation_needs_evidence_and_spreads_to_siblings(spark):
    outcomes = [("bad.spam.org", 0)] * 200 + [("new.org", 0)]
    for i in range(20):
        outcomes += [(f"www.site{i}.org", 1)] * 30
    outcomes += [(None, 1), ("x.org", None)]
    got = verdicts(spark, ["http://bad.spam.org/", "http://new.org/", "http://other.spam.org/", "http://fresh.org/"], outcomes)
    means = [r[5] for r in got]
    assert [r[4] for r in got][:2] == ["block", "allow"]
    assert means[2] < 0.1 and means[3] > 0.5


def test_outcomes_come_from_labelled_articles(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.org/", "<article><h1>One</h1><p>One &amp; two<br><p>three</p></article>"), (2, None, None)],
        "page_id long, url string, html string",
    )
    docs = spark.createDataFrame([(7, "One & two\nthree"), (8, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(7, 1, 1), (8, 1, 0)], "doc_id long, quality int, toxic int")
    assert [tuple(r) for r in u.page_outcomes(pages, docs, labels).collect()] == [("a.org", 0)]


def test_empty_table(spark):
    assert verdicts(spark, []) == []
