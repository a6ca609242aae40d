"""Tests for template inference and main text extraction on synthetic HTML pages."""

import html
import re

from pyspark.sql.functions import regexp_replace

from ratebook.llm import queries
from ratebook.llm.html_templates import infer_templates, extract_main_text
from ratebook.operators.skew import MIN_HOT_ROWS_KEY
from tests.helpers import session_settings
from tests.llm.samples import to_multiset, prose, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_page_texts(spark, pages) -> dict[int, str]:
    return dict(
        extract_main_text(table(spark, pages, PAGES_SCHEMA))
        .select("page_id", "text")
        .collect()
    )


def extract_article_text(page: str) -> str:
    body = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        html.unescape(re.sub("<[^>]*>", "", part))
        for part in re.split("</?(?:p|h1)>", body)
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def make_non_semantic_page(n: int) -> tuple[str, str]:
    """Return an HTML page with no semantic hints in its markup, and its expected article text."""
    blocks = [
        prose(n, 4),
        *(prose(100 * n + k, 60 if n else 3) for k in range(1 + n % 4)),
    ]
    comments = "".join(
        f"<div class=r><div class=u>{prose(-n - k, 1)}</div>"
        f"<div class=v>{prose(7000 + n + k, 80)}</div></div>"
        for k in range((n + 2) % 3)
    )
    page = (
        f"<title>{n}</title>"
        "<div class=a><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></div>"
        f"<div class=t><h1>{blocks[0]}</h1></div><div class=w><div class=b>"
        + "".join(f"<p>{block}" for block in blocks[1:])
        + f"<p>Tell your friends!</p></div><div class=c>{prose(9000 + n, 12)}</div>"
        f"<div class=d>{comments}</div></div><div class=e>{prose(5555, 300)}</div>"
    )
    return page, "\n\n".join(blocks)


def test_template_separates_article_from_boilerplate_without_semantic_tags(spark):
    pages = [
        (n, f"https://Site.example:8080/{n}", make_non_semantic_page(n)[0])
        for n in range(12)
    ]
    other_host_page = (99, "https://other.example/", make_non_semantic_page(0)[0])
    texts = extract_page_texts(spark, [*pages, other_host_page])
    assert texts.pop(99) != make_non_semantic_page(0)[1]
    assert texts == {n: make_non_semantic_page(n)[1] for n in range(12)}


def test_splits_unordered_or_interleaved_equivalence_classes(spark):
    def get_class_sizes(make_page) -> list[int]:
        pages = table(
            spark,
            [(n, "http://a.example", make_page(n)) for n in range(6)],
            PAGES_SCHEMA,
        )
        members = infer_templates(pages).selectExpr("inline(members)")
        return sorted(
            row["count"] for row in members.groupBy("vector").count().collect()
        )

    a, b, x, y = (f"<div class={name}></div>" for name in "abxy")
    assert get_class_sizes(lambda n: a + (x + y) * n + b) == [2, 3]
    assert get_class_sizes(lambda n: a + (x + y if n % 2 else y + x) * n + b) == [
        1,
        1,
        3,
    ]
    assert get_class_sizes(lambda n: x + a + y + b if n else a + b) == [1, 1, 3]


def test_shared_passages_and_near_duplicates_are_not_boilerplate(spark):
    def make_page(blocks: list[str]) -> str:
        return f"<title>{blocks[0]}</title><div>" + "".join(
            f"<p>{block}</p>" for block in blocks
        )

    overlapping = {
        n: [prose(n, 30), *["A passage that a third share."] * (n % 3 == 0)]
        for n in range(15)
    }
    near_duplicates = {
        n: ["One headline", prose(1, 30), prose(n, 3)] for n in range(20, 30)
    }
    pages = [
        (n, f"http://{n < 20}.example/", make_page(blocks))
        for n, blocks in (overlapping | near_duplicates).items()
    ]
    assert extract_page_texts(spark, pages) == {
        n: "\n\n".join(blocks) for n, blocks in (overlapping | near_duplicates).items()
    }


def test_edge_case_pages(spark, no_broadcasts):
    long_text = [prose(n, 20) for n in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        ("just text, 1 < 2", "just text, 1 < 2"),
        (
            "<P>a&nbsp;&amp;lt;&#233;&#x1F600;&bogus;\n b<BR>c<i>d</i></P><p> </p>",
            "a &lt;é😀&bogus; b cd",
        ),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes<!-- open',
            "yes",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ("<nav>menu</nav><header>site</header><footer>small print</footer>", ""),
        (
            "<form><div class='page sidebar-left'><article><header><h1>Title</h1></header>"
            "<p>One<span class=ad><span>buy</span> now</span>."
            "<button>Go</button><div hidden>no</div>"
            "<ul><li>a<li><a href=x>b</a></ul>"
            "<section id=comments><p>hi</section></article></form>",
            "Title\n\nOne.\n\na\n\nb",
        ),
        (
            "<div class=l>left half</div><div class=r>same size</div>",
            "left half\n\nsame size",
        ),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep"),
        ("<article><p>" + "<p>".join(long_text), "\n\n".join(long_text)),
    ]
    urls = [None, "no host", *(f"//host{n}.example" for n in range(len(cases)))]
    rows = [
        (n or None, url, page, text)
        for n, (url, (page, text)) in enumerate(zip(urls, cases))
    ]
    rows += [(50, "http://hot.example", "<p>again", "again")] * 40 + [
        (51, None, "<p>lost", "lost")
    ]
    pages = with_conflicting_columns(
        table(spark, [row[:3] for row in rows], PAGES_SCHEMA),
        "text",
        "host",
        "page",
        "members",
    )
    with session_settings(spark, {MIN_HOT_ROWS_KEY: "4"}):
        result = to_multiset(
            extract_main_text(pages).select("page_id", "url", "text", "host")
        )
    assert result == to_multiset(
        (page_id, url, text, "mine") for page_id, url, _, text in rows
    )


def test_empty_input(spark):
    assert extract_page_texts(spark, []) == {}


def test_main_texts_query_on_realistic_pages(spark, realistic_source, stored):
    pages = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in stored("pages", "page_id", "url", "html")
    ]
    assert to_multiset(queries.main_texts(spark, realistic_source)) == to_multiset(
        (*page, len(page[2])) for page in pages
    )


def test_accuracy_on_realistic_pages_without_semantic_tags(
    spark, realistic_source, stored
):
    open_tags_replaced = regexp_replace(
        "html", '<(nav|article|footer)>|<div class="(ad)">', '<div class="x$1$2">'
    )
    pages = spark.read.parquet(f"{realistic_source}/pages.parquet")
    non_semantic_pages = pages.withColumn(
        "html", regexp_replace(open_tags_replaced, "</(nav|article|footer)>", "</div>")
    )
    texts = dict(
        extract_main_text(non_semantic_pages).select("page_id", "text").collect()
    )
    matches = [
        texts[page_id] == extract_article_text(page)
        for page_id, page in stored("pages", "page_id", "html")
    ]
    assert sum(matches) >= 0.98 * len(matches)
