"""Article extraction and web archives; all pages are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import zipfile

from tracklake.llm import archives
from tracklake.llm.pages import extract, main_text, read_page


def test_declared_parts_are_left_out():
    page = """<!DOCTYPE html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
    <nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div>
    <article><header><h1>Big &amp; small</h1></header><p><b>First<br>line<p>Second
     line&nbsp;&lt;3 <script>var t="</p>";</script>end<div class=ad>Buy</div>
    <div id="comments"><p>Nice post</div></article><aside>More</aside><footer>&copy; us</footer>"""
    assert main_text(page) == "Big & small\n\nFirst line\n\nSecond line <3 end"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text('a "b" <p title="x>y">c') == 'a "b"\n\nc'


def test_stray_quotes_and_tags_without_an_end():
    assert main_text("""<p title=it's>One</p><p>don't <a href="x"">stop</a> 2 > 1</p><p data-x = "1 > 0">Two""") == "One\n\ndon't stop 2 > 1\n\nTwo"
    assert main_text("<p>One</p><p class='cut") == "One"
    assert main_text("<p>One</p>" + "<p a='" * 50_000) == "One"


def test_repeated_branches_of_a_host_are_left_out(spark):
    def page(k: int) -> str:
        return f"<body><div class=top><span>Welcome to our site</span></div><div class=txt><p>Story number {k}</p><p>{'so ' * k}it went</p></div></body>"

    rows = [(k, f"https://a.example/{k}", page(k), "x") for k in range(8)]
    rows += [(20, "https://b.example/", page(20), "x"), (21, None, page(21), "x"), (22, "https://a.example/", None, "x"), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract(spark, pages).collect()
    texts = {r["page_id"]: r["text"] for r in got}
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    assert texts[3] == "Story number 3\n\nso so so it went"
    assert texts[20].startswith("Welcome") and texts[21].startswith("Welcome") and texts[22] == ""
    assert extract(spark, pages.limit(0)).count() == 0


def test_words_on_wrappers_keep_the_article():
    for wrapper in (
        'body class="no-sidebar"', 'body class="sidebar"', 'div class="overflow-hidden"', 'div style="overflow: hidden"', "form", 'div class="banner"',
        'article class="category-social"', 'article class="social"', 'main id="widget"', 'div class="content-sidebar-wrap"',
    ):
        page = f"<{wrapper}><article><p>Story</p><div class='cookie-notice'>We use cookies</div></article></{wrapper.split()[0]}>"
        assert main_text(page) == "Story", wrapper
        assert main_text(page.replace("article>", "section>")) == ("" if wrapper == 'div class="banner"' else "Story"), wrapper
    assert main_text("<main><h1>Title</h1><form><article>Story</article><nav>Home</nav></form></main>") == "Title\n\nStory"
    comments = "<section id=comments><article class=comment-body>Nice</article><article>Post</article></section>"
    assert main_text(f"<main><article>Story{comments}</article>{comments}</main><div class=related-posts><article>More</article></div>") == "Story"
    assert main_text("<div class='site-header'>Site</div><div class='has-header'><p hidden>x</p>Story</div>") == "Story"


def test_forms_count_by_what_they_hold():
    story = "<div><h1>Title</h1><p>" + "Long story. " * 40 + "</p></div>"
    want = "Title\n\n" + " ".join(["Long story."] * 40)
    assert main_text('<body><form id="aspnetForm"><input type="hidden" name="state"><div><h1>Title</h1><p>Long story</p></div></form></body>') == "Title\n\nLong story"
    assert main_text(f"<body><form><input name=q><button>Go</button>{story}</form></body>") == want
    ask = "<form><p>Leave your address to hear from us</p><input type=email><select><option>Daily<option>Weekly</select><button>Join</button></form>"
    assert main_text(f"<body>{story}{ask}</body>") == main_text(f"<article>{story}{ask}</article>") == want
    assert main_text("<div class='post-header'><h1>Title</h1></div><p>Story</p><div class='post-footer'>x</div>") == "Title\n\nStory"
    assert main_text("<div class='site-header title'>Site</div><p>Story</p>") == "Story"


def test_repeated_branches_inside_an_article_are_left_out(spark):
    def page(k: int, box: str) -> str:
        story = f"<h1>Story {k}</h1><p>It went <em>on</em> for <a href=/{k}>{k}</a> days</p><p><b>Then</b> {k} more</p>"
        return f"<html><body><{box}><div class=x><p>Support our site</p></div>{story}<div><a>Read more</a></div></{box}></body></html>"

    rows = [(k, f"https://{box}.example/{k}", page(k, box)) for box in ("article", "main", "div") for k in range(20)]
    for r in extract(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        k = r["page_id"]
        assert r["text"] == f"Story {k}\n\nIt went on for {k} days\n\nThen {k} more"


def test_copies_of_a_page_are_no_boilerplate(spark):
    def page(k: int, token: int, box: str) -> str:
        return f"<html><head><script>var t={token}</script></head><body data-t={token}><{box}><p>Story {k} went on</p></{box}></body></html>"

    rows = [(k, f"https://one-{box}.example/?t={k}", page(1, k, box)) for box in ("article", "div") for k in range(8)]
    rows += [(k, f"https://five-{box}.example/?t={k}", page(k % 5, k, box)) for box in ("article", "div") for k in range(5000)]
    got = extract(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows)
    assert all(r["text"] == f"Story {r['page_id'] % 5 if 'five' in r['url'] else 1} went on" for r in got)
    low = frozenset(e.path[-1] for e in read_page(page(1, 1, "article"))[1])
    assert main_text(page(1, 1, "article"), low) == "Story 1 went on"


def test_archives_round_trip(spark):
    long, short = "ä" * 60, "b" * 99
    pages = [(5, "u", long), (3, None, long), (9, "u", long), (1, "u", short), (2, "u", short), (4, "u", None), (6, "u\r\nX: y", "\r\n\r\n" * 40), (7, "u", "")]
    frame = spark.createDataFrame(pages + pages[1:2], "page_id long, url string, html string")
    got = archives.archive_and_read_back(spark, frame).collect()
    assert len(got) == len(pages) + 1
    for r in got:
        payload = (dict((p, h) for p, _, h in pages)[r["page_id"]] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 3) if r["page_id"] in (5, 9) else ("response", None))
    assert archives.archive_and_read_back(spark, frame.limit(0)).count() == 0


def test_tasks_go_on_after_a_full_package(spark, tmp_path):
    frame = spark.range(0, 100, 1, 2).selectExpr("id page_id", "'u' url", "concat('page ', id) html")
    packages = archives.write_archives(spark, frame, str(tmp_path), most_bytes=1000)
    sizes = [r["records"] for r in packages.collect()]
    assert sum(sizes) == 100 and len(sizes) > 2 and max(sizes) > 1
    assert sorted(r["page_id"] for r in archives.read_archives(spark, packages).collect()) == list(range(100))


def test_packages_are_read_side_by_side(spark, tmp_path):
    frame = spark.range(0, 64, 1, 4).selectExpr("id page_id", "'u' url", "concat('page ', id) html")
    packages = archives.write_archives(spark, frame, str(tmp_path), most_bytes=1)
    rows = archives.read_archives(spark, packages).selectExpr("page_id", "spark_partition_id() task").collect()
    assert packages.count() == 64 == len(rows) and len({r["task"] for r in rows}) > 30


def test_directory_with_more_members_than_a_plain_zip_can_count():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for k in range(66_000):
            package.writestr(f"m{k}", str(k))
    found = archives.members(out, len(out.getvalue()))
    assert len(found) == 66_000
    for k in (0, 65_999):
        at, n = found[f"m{k}"]
        assert out.getvalue()[at : at + n] == str(k).encode()
