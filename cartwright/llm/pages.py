"""Main text of web pages by block rules in two passes.

A page is cut into blocks at block-level tags. Containers that never hold the article (menus,
footers, forms, adverts, comments, ...) are out at once. The first pass decides the other blocks
by stop-word density, length and link density and leaves short ones open; the second gives an
open block the label of its nearest decided neighbours. Where most of a page's running text lacks
the known stop words, it is in another language, and length and link density decide alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.tokens import wider_schema

MOST_LINKED = 0.5
LEAST_STOP_WORDS = 0.2
LONG_WORDS = 15

# Frequent function words of English, German, French and Spanish, then of languages that share so many
# of these that only some of their blocks would seem dense: Portuguese, Italian, Dutch, Danish, Norwegian, Swedish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has he in is it its of on that the this to was were will with
aber als auf aus bei das dem den der des die ein eine einer es für ich im in ist mit nicht sich sie sind und von war
wie zu au aux avec ce ces dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se
son sur un une vous al como con del el ella en entre era es esta este la las lo los más no para pero por que se sin
son su sus un una y
ao as com como da das do dos e em foi mais mas na nas no nos não o os ou para por que se seu sua um uma é
al alla che con da dal dei del della di e gli i il in la le lo ma nel nella non o per più si sono un una è
aan als bij dat de die door een en er het in is met naar niet om ook op te uit van voor was werd zijn
af att av den det en er ett for fra från för har i ikke inte med och og om på sig som til till var är
""".split())
# Elements whose text is never shown or never part of an article.
UNREAD = frozenset(["script", "style", "noscript", "template", "svg", "math", "iframe", "object", "title",
                    "select", "textarea", "button"])
OUTSIDE = frozenset(["nav", "footer", "aside", "form", "menu", "dialog"])
ARTICLE = frozenset(["article", "main"])
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
TEXT_ONLY = frozenset(["button", "select"])  # cannot hold blocks, so an unclosed one ends there
CLOSED_BY_BLOCK = frozenset(["p", "h1", "h2", "h3", "h4", "h5", "h6"])
CLOSED_BY_SAME = frozenset(["li", "dt", "dd", "tr", "td", "th"])
# Words in class, id or role that mark such containers.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|respond|search|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.IGNORECASE)
# Names that tell what a container has beside it or how it looks, and an article's own header.
BESIDE = re.compile(r"(?:^|(?<=\s))(?:has|with|without|no|is)[-_]\S+", re.IGNORECASE)
OWN_HEADER = re.compile(r"(?:^|(?<=[\s_-]))header(?=$|[\s_-])", re.IGNORECASE)

# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


class _Blocks(HTMLParser):
    """Collects (text, characters in links, outside, in article, tag, form) of each block in page order.

    ``form`` is the number of the outermost form around the block, whose fate is left to the caller.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, bool, bool, str, int]] = []
        self.headed: set[int] = set()  # forms that hold an article or a main heading
        self._forms = 0
        self._open: list[tuple[str, bool, bool, int]] = []  # block element, outside, in article, form
        self._text: list[str] = []
        self._linked, self._link_from, self._unread, self._depth = 0, None, None, 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            tag, outside, article, form = self._open[-1] if self._open else ("", False, False, 0)
            self.found.append((text, self._linked, outside, article, tag, form))
        self._text, self._linked = [], 0

    def _leave(self, at: int) -> None:
        """Close the open elements from ``at`` on, and a link that began in one of them."""
        del self._open[at:]
        if self._link_from is not None and self._link_from > at:
            self._link_from = None

    def handle_starttag(self, tag, attrs):
        if self._unread in TEXT_ONLY and tag in BLOCKS:
            self._unread = None
        if self._unread:
            self._depth += tag == self._unread
        elif tag in UNREAD:
            self._unread, self._depth = tag, 1
        elif tag == "a":
            self._link_from = len(self._open)
        elif tag == "br":
            self._text.append(" ")
        elif tag in BLOCKS:
            self._end_block()
            if self._open and (self._open[-1][0] in CLOSED_BY_BLOCK
                               or tag in CLOSED_BY_SAME and self._open[-1][0] == tag):
                self._leave(len(self._open) - 1)
            if tag == "hr":
                return
            _, outside, article, form = self._open[-1] if self._open else ("", False, False, 0)
            names = BESIDE.sub("", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
            if article and tag in ("header", "div", "h1", "h2", "h3"):
                names = OWN_HEADER.sub("", names)
            if tag == "form" and not form:
                self._forms += 1
                form = self._forms
            elif tag in ARTICLE or tag == "h1":
                self.headed.add(form)
            outside = (outside or tag in OUTSIDE and tag != "form" or tag == "header" and not article
                       or tag not in ("html", "body", "article", "main", "form") and bool(OUTSIDE_NAMES.search(names))
                       or any(k == "hidden" for k, _ in attrs))
            self._open.append((tag, outside, article or tag in ARTICLE, form))

    def handle_endtag(self, tag):
        if self._unread:
            self._depth -= tag == self._unread
            if not self._depth:
                self._unread = None
        elif tag == "a":
            self._link_from = None
        elif tag in BLOCKS:
            self._end_block()
            for at in range(len(self._open) - 1, -1, -1):
                if self._open[at][0] == tag:
                    self._leave(at)
                    break

    def handle_data(self, data):
        if not self._unread:
            self._text.append(data)
            if self._link_from is not None:
                self._linked += len(data.strip())

    def close(self):
        super().close()
        self._end_block()

    def blocks(self) -> list[tuple[str, int, bool, bool, str]]:
        """The blocks with forms outside, but for a form around the page: one with its heading and most text."""
        sizes = {}
        for text, *_, form in self.found:
            sizes[form] = sizes.get(form, 0) + len(text)
        around = {form for form in self.headed if 2 * sizes.get(form, 0) > sum(sizes.values())}
        return [(text, linked, outside or bool(form) and form not in around, article, tag)
                for text, linked, outside, article, tag, form in self.found]


def length_in_words(text: str) -> int:
    """Words of ``text``; in scripts without spaces two characters count as one."""
    return len(text.split()) + (0 if text.isascii() else len(UNSPACED.findall(text)) // 2)


def first_label(text: str, linked: int, outside: bool, in_article: bool, tag: str) -> bool | None:
    """True for main text, False for the rest, None where a short block says too little."""
    if outside:
        return False
    if linked > MOST_LINKED * len(text):
        return None if in_article and tag in CLOSED_BY_BLOCK else False
    words = text.lower().split()
    dense = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * len(words)
    if length_in_words(text) >= LONG_WORDS:
        return True if dense or in_article else False
    return True if dense and in_article else None


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty if the page has none.

    Where a page marks its article, only blocks in it count; if more running text lies beside it, it
    is a teaser, and only the others count. An open block between two labels
    takes the nearer one, the main text's on a tie.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = parser.blocks()
    inside = sum(len(text) for text, _, outside, article, _ in blocks if article and not outside)
    beside = sum(len(block[0]) for block in blocks if not block[3] and first_label(*block))
    marked = inside > 0 and inside >= beside
    if inside:
        blocks = [b for b in blocks if b[3] == marked]
    labels = [first_label(*block) for block in blocks]
    sparse = [at for at, (text, linked, outside, *_) in enumerate(blocks)
              if labels[at] is False and not outside and linked <= MOST_LINKED * len(text)]
    if sum(len(blocks[at][0]) for at in sparse) > sum(len(b[0]) for b, label in zip(blocks, labels) if label):
        for at in sparse:
            labels[at] = True
    before, after, last = [], [None] * len(labels), None
    for at, label in enumerate(labels):
        last = (at, label) if label is not None else last
        before.append(last)
    last = None
    for at in range(len(labels) - 1, -1, -1):
        last = (at, labels[at]) if labels[at] is not None else last
        after[at] = last
    kept = []
    for at, label in enumerate(labels):
        if label is None:
            near = [(abs(at - place), not good) for place, good in filter(None, (before[at], after[at]))]
            label = not min(near)[1] if near else marked
        if label:
            kept.append(blocks[at][0])
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (with html) followed by text and n_chars; null or empty pages have empty text."""
    pages = pages.drop("text", "n_chars")
    others = [name for name in pages.columns if name != "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(batch.schema.get_field_index("html"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(name)) for name in others), pa.array(texts, pa.string())],
                names=[*others, "text"])

    return pages.mapInArrow(run, wider_schema(pages.drop("html"), "text string")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return extract_text(pages.select("page_id", "url", F.col("html").cast("string")))
