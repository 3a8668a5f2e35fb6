"""Main text of web pages made up for these tests."""

from tallyhouse.llm import pages

FIELDS = "page_id long, url string, html string, text string, site string, row int, branch string"


def extract(spark, rows):
    table = spark.createDataFrame([(k, url, html, "x", "x", 1, "x") for k, (url, html) in enumerate(rows)], FIELDS)
    return {r.page_id: r.text for r in pages.main_text(table).collect()}


def test_declared_main_text_is_kept_whole(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>if (a</p>b) "</article>"</script></head><body class="has-sidebar">
      <nav><ul><li>Menu</ul></nav><div class="cookie-notice">Cookies</div><p>Outside</p>
      <article class="post"><h1>One &amp; <i>on</i>ly</h1><p><b>Un&eacute;\n closed<br><p>a &lt; b, 1 < 2 &am<!-- <p>no</p> -->
      <div class="ad">Buy</div><aside>Side</aside><form><input>Name</form>
      <p>Again</p><p>Again</p><section id="comments"><article>Reader</article></section><p data-x="a>b">Last</p></article>
      <footer>Foot</footer>"""
    found = extract(spark, [("http://a.example/1", page), ("http://a.example/1", page), (None, None), ("x", ""), ("x", "plain\n text")])
    assert found[0] == found[1] == "One & only\nUné closed\na < b, 1 < 2 &am\nAgain\nAgain\nLast"
    assert found[2] == found[3] == "" and found[4] == "plain text"


def test_sites_tell_their_own_furniture(spark):
    def page(k):
        return f"""<div class="top"><p>All the news</p></div><div class="story"><p>Report {k} from town</p>{'<p>more</p>' * (k % 3)}</div>
          <div class="low"><p>Printed since 1900</p></div>"""

    rows = [(f"https://news.example/{k}", page(k)) for k in range(20)]
    rows += [("https://news.example/copy", page(3))] * 200 + [("https://alone.example/", page(1))]
    found = extract(spark, rows)
    assert [found[k] for k in range(20)] == ["\n".join([f"Report {k} from town", *["more"] * (k % 3)]) for k in range(20)]
    assert found[219] == found[3]
    assert found[220] == "All the news\nReport 1 from town\nmore\nPrinted since 1900"


def test_tree_holds_the_branches_of_all_pages(spark, monkeypatch):
    seen, importance = [], pages.branch_importance

    def kept(blocks):
        seen.append({tuple(r) for r in importance(blocks).collect()})
        return importance(blocks)

    monkeypatch.setattr(pages, "branch_importance", kept)
    declared, plain = "<p>Outside</p><article><p>Report</p><p>Same</p></article>", "<p>Outside</p>"
    found = extract(spark, [("http://a.example/1", declared), ("http://a.example/2", declared + " "), ("http://a.example/3", plain)])
    assert found == {0: "Report\nSame", 1: "Report\nSame", 2: "Outside"}
    assert seen == [{("a.example", "/p", False, 0.0), ("a.example", "/article/p", True, 1.0), ("a.example", "/p", None, 1.0)}]


def test_pages_with_many_removed_blocks_are_joined_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(pages, "REMOVED_ROWS", 2)
    test_sites_tell_their_own_furniture(spark)


def test_very_long_and_broken_pages():
    assert [t for *_, t in pages.page_blocks("<p>" + "word " * 300_000)] == ["word " * 299_999 + "word"]
    assert [t for *_, t in pages.page_blocks("a" + "<p x='" * 20_000)] == ["a"]
    assert len(list(pages.page_blocks("<div>x" * 3000 + "</div>" * 5000))) == 3000
