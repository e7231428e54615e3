import random

import pytest

from cardiolens.llm.html_text import extract_main_text, fit_judge
from tests.llm.made_texts import prose

SCHEMA = "page_id long, url string, html string"


def sentences(rng, n):
    return ". ".join(" ".join(prose(rng, 9)) for _ in range(n)) + "."


def page(rng, paragraphs, frame="article", extra=""):
    """A made-up page: menu, advert, article and footer."""
    links = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in prose(rng, 6))
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    name = frame.split()[0]
    return (f'<!DOCTYPE html><html><head><title>t</title><script>var a="</p><p>no";</script></head><body><nav><ul>{links}</ul></nav>'
            f'<!-- <p>hidden</p> --><div class="ad">{" ".join(prose(rng, 8))}</div><{frame}>{body}{extra}</{name}>'
            f'<footer>&copy; {" ".join(prose(rng, 6))}</footer></body></html>')


@pytest.fixture(scope="module")
def judge(spark):
    rng = random.Random(0)
    rows = [(i, "u", page(rng, [sentences(rng, rng.randint(1, 6)) for _ in range(rng.randint(2, 9))])) for i in range(150)]
    return fit_judge(spark.createDataFrame(rows, SCHEMA))


def texts(spark, judge, pages):
    rows = [(i, "u", p) for i, p in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA), judge).orderBy("page_id").collect()]


def test_article_of_named_and_unnamed_pages(spark, judge):
    rng = random.Random(1)
    wanted = [[sentences(rng, 4) for _ in range(5)] for _ in range(20)]
    for frame in ("article", 'div class="post-content"', "div"):
        assert texts(spark, judge, [page(rng, w, frame) for w in wanted]) == ["\n".join(w) for w in wanted]


def test_parts_within_the_article_that_are_none(spark, judge):
    rng = random.Random(2)
    wanted = [sentences(rng, 4) for _ in range(4)]
    extra = ('<aside><p>More on this, and on that.</p></aside><form>Mail <input name="m"><button>Go</button></form>'
             '<div class="comment-list"><p>Great post, I liked it very much, thank you.</p></div>')
    assert texts(spark, judge, [page(rng, wanted, extra=extra)]) == ["\n".join(wanted)]


def test_white_space_references_and_broken_markup(spark, judge):
    body = "<h1>A &amp;&lt;b&gt;\n\t title,&nbsp;long</h1><p><b>First<br>line, of <i>se</i>veral.<p>Second, of them.</div></i> More<p>"
    assert texts(spark, judge, [f"<body><article>{body}"]) == ["A &<b> title, long\nFirst line, of several.\nSecond, of them.\nMore"]


def test_odd_pages(spark, judge):
    long = sentences(random.Random(3), 20_000)
    found = texts(spark, judge, [None, "", "<", "<p", '<article class="', f"<article><p>{long}</article>", "<script>", "<div>" * 300])
    assert found[0] == found[1] == "" and found[5] == long
    assert texts(spark, judge, []) == []


def test_nothing_to_learn_from(spark):
    plain = fit_judge(spark.createDataFrame([], SCHEMA))
    assert texts(spark, plain, ["<nav>menu</nav><article><p>Text.</p></article>"]) == ["Text."]


def test_forgotten_end_tags_do_not_take_the_article_along(spark, judge):
    """Made-up pages that lack end tags of parts that are never shown."""
    rng = random.Random(8)
    wanted = [sentences(rng, 4) for _ in range(4)]
    plain = page(rng, wanted)
    broken = [plain.replace("</head><body>", ""), plain.replace("<article>", "<button>press<article>"),
              plain.replace("<article>", "<article><select><option>one<option>two"), plain.replace("<article>", "<article><svg><button>x"),
              plain.replace("<article>", "<article><button><div>press</div></button>")]
    assert texts(spark, judge, broken) == ["\n".join(wanted)] * len(broken)
    assert "x = y" in texts(spark, judge, [plain.replace("<article><p>", "<article><p><math>x = y</math> ")])[0]
    assert texts(spark, judge, ["<article><p>" + wanted[0] + "</p><script>var a = '<p>no</p>'"]) == [wanted[0]]
