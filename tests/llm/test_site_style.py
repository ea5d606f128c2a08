"""Sites made up for the test, whose markup says nothing about what an element is for."""

import random

from quayside.llm import site_style


def _site(host, pages):
    """Pages as (url, html, article text): menu, notice, advert, links and footer are plain elements."""
    draw = random.Random(host)

    def words(n):
        return " ".join("".join(draw.choices("aeioubdfgklmnprst", k=draw.randint(2, 8))) for _ in range(n))

    adverts, links, notice, footer = [words(7) for _ in range(6)], [words(2) for _ in range(12)], words(9), words(12)
    menu = "".join(f"<li><a href=/{i}>{link}</a>" for i, link in enumerate(links[:6]))
    for i in range(pages):
        article = [words(5), *(words(draw.randint(8, 60)) for _ in range(draw.randint(1, 7)))]
        related = "".join(f"<li>{link}" for link in draw.sample(links, 4))
        text = "<h1>" + "<p>".join(article)
        yield (
            f"http://{host}/{i}",
            f"<body><div><ul>{menu}</ul></div><div>{notice}</div><div><div>{text}</div><div>{draw.choice(adverts)}</div></div>"
            f"<div><ul>{related}</ul></div><div>{footer}</div>",
            "\n".join(article),
        )


def test_the_tree_alone_finds_articles_between_plain_elements(spark):
    rows = [*_site("a.example", 80), *_site("b.example", 120)]
    pages = spark.createDataFrame([(i, url, page) for i, (url, page, _) in enumerate(rows)], "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in site_style.extract_text(pages).collect()}
    assert got == {i: article for i, (_, _, article) in enumerate(rows)}
    without_tree = [site_style.main_text(site_style.read_page(page)[0], set()) for _, page, _ in rows]
    assert all(text != article for text, (_, _, article) in zip(without_tree, rows, strict=True))


def test_empty_table(spark):
    assert site_style.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
