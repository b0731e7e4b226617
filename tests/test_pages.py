"""Lenient HTML reading of stored pages (markup below is made up for the test)."""

from dqforge.functions import html as hx

PAGE = """<html><head><script>var t = "<nav class='ddc-paging'><a class='ddc-paging-item' href='/trap'>x</a></nav>";</script></head>
<body><h1> Belbel &amp; Co </h1>
<nav class="ddc-paging ddc-mgb-2"><a class="ddc-paging-item" href="/p/list/a.html">1</a><a class="ddc-paging-item" href="">2</a>
<a class="other" href="/x">3</a><a class="ddc-paging-item" href="https://elsewhere.example/b.html">4</a></nav>
<nav class="ddc-paging"><a class="ddc-paging-item" href="/ignored">x</a></nav>
<ul class="ddc-list-column-2"><li><a href="/p/drug/one.html">One</a><li><a href="/p/drug/two.html">Two</a></ul>
<ul class="ddc-list-column-2"><li><a href="/second">no</a></li></ul>
<p class="drug-subtitle"><b>Generic name:</b> <a href="#">toglyteine</a><br><b>Drug class:</b>
<a href="#">statins &aacute;</a></p></body></html>"""


def test_first_paging_nav_and_links():
    root = hx.parse(PAGE)
    assert hx.paging_links(root) == ["/p/list/a.html", "https://elsewhere.example/b.html"]
    assert hx.secondary_paging_links(root) == ["/p/list/a.html", "https://elsewhere.example/b.html"]
    assert hx.list_links(root) == ["/p/drug/one.html", "/p/drug/two.html"]
    assert hx.resolve("https://www.medindex.example/", "/p/list/a.html") == "https://www.medindex.example/p/list/a.html"


def test_drug_fields_with_entities():
    assert hx.drug_details(hx.parse(PAGE)) == ("Belbel & Co", "toglyteine", "statins á")


def test_missing_parts_give_nulls():
    assert hx.drug_details(hx.parse("<html><body><p>error</p></body></html>")) == (None, None, None)
    assert hx.drug_details(hx.parse('<h1>X</h1><div class="drug-subtitle"><b>Drug class:</b><a>c</a></div>')) \
        == ("X", None, "c")


def test_number_rows_follows_group_then_order(spark):
    from dqforge.operators.pages import number_rows

    rows = [(g, p, f"x{g}-{p}") for g in (5, 1, 3, 2) for p in (3, 1, 2)]
    df = spark.createDataFrame(rows, "g long, p int, v string").repartition(4)
    got = {r["v"]: r["seq"] for r in number_rows(df, ["g"], ["p"]).collect()}
    want = {v: i for i, (_, _, v) in enumerate(sorted(rows), start=1)}
    assert got == want
