"""Page extraction and vector searches, on small rows made up for the tests."""

import numpy as np
import pytest

from cartwright.llm import embeddings, nearest, pages

PROSE = "The words of this paragraph are the main text of the page and it is long enough to tell."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""),
    (f"<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p><b>{PROSE}<br>More<p>Short.</article><footer>x</footer>",
     f"A & B\n{PROSE} More\nShort."),
    (f"<article><p>{PROSE}</p><section class='comments'><p>{PROSE}</p></section></article>", PROSE),
    (f"<div class=sidebar>{PROSE}</div><div><p>{PROSE}</p><p>It is the end.</p></div><form>{PROSE}</form>",
     f"{PROSE}\nIt is the end."),
    (f"<main><script>var t='</p>';</script><p>{PROSE}</p><ul><li><a>Read</a></li></ul>", PROSE),
])
def test_main_text(html, text):
    # "It is the end." is short: it takes the label of the paragraph before it.
    if html and "sidebar" in html:
        assert pages.main_text(html).startswith(PROSE) and pages.main_text(html).count(PROSE) == 1
    else:
        assert pages.main_text(html) == text


def test_extract_text_keeps_other_columns_and_replaces_its_own(spark):
    rows = [(1, "u", f"<article><p>{PROSE}</article>", "old"), (2, None, None, None)]
    got = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert [tuple(r) for r in got.orderBy("page_id").collect()] == [(1, "u", PROSE, len(PROSE)), (2, None, "", 0)]


def made_up_vectors(spark, tail=()):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 32))
    close = base[:30] + rng.normal(size=(30, 32)) * 0.2
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.concatenate([base, close, base[:5], base[:5]]))]
    return rows, spark.createDataFrame(rows + list(tail), "vec_id long, embedding array<double>")


def test_near_duplicate_vectors_find_nearly_all_links(spark):
    odd = [(900, None), (901, []), (902, [0.0] * 32), (903, [None] * 32), (904, [float("nan")] * 32), (905, [1.0] * 8)]
    rows, vectors = made_up_vectors(spark, odd)
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(vectors).collect()}
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() > 0
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    assert len(got) == len(rows) + len(odd)


def test_top_products_equal_brute_force(spark):
    rows, vectors = made_up_vectors(spark, [(900, None), (901, [float("inf")] * 32)])
    data = nearest.whole_vectors(vectors)
    whole = np.floor(np.array([v for _, v in rows]) * 256)
    got = {}
    for r in nearest.top_products(data.where("vec_id % 10 = 0"), data, 5, pivots=7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for query in range(0, len(rows), 10):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[query]) if i != query)[:5]
        assert sorted(got[query]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert nearest.top_products(data.where("false"), data.where("false")).count() == 0


# Made-up pages without <article>, in languages of which no function words are listed.
@pytest.mark.parametrize("paragraphs", [
    ["Wczoraj wieczorem mieszkańcy miasteczka zebrali się przed ratuszem, żeby wspólnie obejrzeć nowy zegar, który "
     "rzemieślnicy naprawiali przez ponad dwa lata.",
     "Burmistrz podziękował wszystkim, którzy pomogli zebrać pieniądze, oraz zapowiedział kolejne prace przy wieży "
     "jeszcze przed nadejściem zimy."],
    ["Вчера вечером жители городка собрались перед ратушей, чтобы вместе посмотреть новые часы, которые мастера "
     "чинили больше двух лет подряд.", "Работы продолжатся весной."],
    ["昨天晚上，小镇的居民聚集在市政厅前，一起观看工匠们花了两年多时间才修好的新钟。", "市长感谢了所有帮助筹集资金的人，并宣布冬天到来之前还会继续修缮塔楼。"],
])
def test_main_text_in_other_languages(paragraphs):
    links = "".join(f"<li><a href=/{i}>{paragraphs[0][:20]}</a></li>" for i in range(9))
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    notice = f"<div><p>{PROSE}</p></div>"
    assert pages.main_text(f"<ul>{links}</ul><div>{body}</div><footer>{PROSE}</footer>") == "\n".join(paragraphs)
    assert "\n".join(paragraphs) in pages.main_text(f"<div>{body * 2}</div>{notice}")


MENU = "<nav><a href=/>Home</a></nav>"


# Made-up pages with markup that is common on real sites.
@pytest.mark.parametrize("html, text", [
    (f"{MENU}<article><header class='entry-header'><h1>The title</h1></header><p>{PROSE}</p></article>", f"The title\n{PROSE}"),
    (f"<div class='page has-sidebar'><div><p>{PROSE}</p><p>{PROSE}</p></div><div class=sidebar><p>{PROSE}</p></div></div>",
     f"{PROSE}\n{PROSE}"),
    (f"<form id=aspnet>{MENU}<div><h1>{PROSE}</h1><p>{PROSE}</p></div><footer>{PROSE}</footer></form>", f"{PROSE}\n{PROSE}"),
    (f"<form><p>{PROSE}</p></form><div><h1>The title is on the page</h1><p>{PROSE}</p></div>",
     f"The title is on the page\n{PROSE}"),
    (f"<article><h2><a href=/1>A linked title</a></h2><p>{PROSE}</p><p><a href=/2>{PROSE}</a></p><p>{PROSE}</p></article>",
     f"A linked title\n{PROSE}\n{PROSE}\n{PROSE}"),
    (f"<article><p>{PROSE}</p><button>Share<p>{PROSE}</p></article>", f"{PROSE}\n{PROSE}"),
    (f"<article><p>A short teaser.</p></article><div><p>{PROSE}</p><p>{PROSE}</p></div>", f"{PROSE}\n{PROSE}"),
    (f"<article><svg><svg><text>a</text></svg><text>drawn</text></svg><p>{PROSE}</p></article>", PROSE),
    (f"<article><p>{PROSE}</p><a href=/3><div>Buy the new one now</div><div>{PROSE}</div></a><p>{PROSE}</p></article>",
     f"{PROSE}\n{PROSE}"),
    (f"<article><p><a href=/4>Unclosed link</p><p>{PROSE}</p></article>", f"Unclosed link\n{PROSE}"),
])
def test_main_text_on_common_markup(html, text):
    assert pages.main_text(html) == text
