"""Synthetic labelled training pages for the extractor, built from common layouts and filler text.

Crawled pages have no main text labels. These pages do, and they vary the way real sites do:
semantic tags, descriptive class names or no hints at all, wrappers with misleading names, ads
inside the article, comment threads longer than the article, and pages without an article.
"""

import random
from collections.abc import Callable
from functools import partial

# Maps each page section to its semantic tag, if it has one, and its common class names.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs"),
    "header": ("header", "header site-header masthead"),
    "footer": ("footer", "footer site-footer main-footer"),
    "sidebar": ("aside", "sidebar side-content widget-area"),
    "related": ("aside", "related-posts share-article tags"),
    "advert": (None, "ad advert sponsored-content promo"),
    "notice": (None, "cookie-notice consent modal"),
    "form": ("form", "newsletter search-box login"),
    "comments": (None, "comments post-comments discussion"),
    "comment": ("article", "comment reply item"),
    "teaser": ("article", "card post teaser"),
    "main": ("main", "main content page"),
    "article": ("article", "post article story entry content"),
    "title": ("header", "entry-header title"),
    "body": (None, "entry-content article-body text"),
}
_WRAPPER_CLASS_NAMES = "wrapper container row has-sidebar layout-with-nav".split()
_MARKUP_STYLES = ("semantic", "named", "opaque")
_PARAGRAPH_TEMPLATE_WEIGHTS = {
    "<p>{}</p>": 14,
    "<div>{}</div>": 2,
    "{}<br><br>": 2,
    "<div><div><p>{}</p></div></div>": 1,
    "<tr><td>{}</td></tr>": 1,
}


def generate_labelled_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` (HTML, main text) pairs. The output is deterministic for a given `seed`."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) + suffix
        for suffix in rng.choices(["", ",", "."], [16, 1, 1], k=5000)
    ]
    return [_PageGenerator(rng, vocabulary).page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random, vocabulary: list[str]):
        self._random = rng
        self._vocabulary = vocabulary
        self._styles = rng.choice(
            [["semantic"], ["semantic"], ["named"], ["opaque"], _MARKUP_STYLES]
        )
        self._paragraph_form = rng.choices(*zip(*_PARAGRAPH_TEMPLATE_WEIGHTS.items()))[
            0
        ]
        self._longest_paragraph = rng.choice([6, 40, 80, 80, 200])
        self._main_blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        if self._chance(0.1):
            return self._plain_page(), "\n\n".join(self._main_blocks)
        main_column = (
            self._article(boxed=self._chance(0.95)) if self._chance(0.93) else ""
        )
        main_column = self._some(0.15, self._menu, self._advert) + main_column
        main_column += self._some(
            0.25, self._related, self._advert, self._form, self._teasers
        )
        main_column += self._some(0.45, self._comments)
        columns = [self._box("main", main_column) if self._chance(0.5) else main_column]
        columns.insert(self._random.randint(0, 1), self._some(0.5, self._sidebar))
        if self._chance(0.08):
            columns += [self._words(2, 20)] * self._chance(0.5)
            columns = [
                "<table><tr>",
                *map("<td>{}</td>".format, columns),
                "</tr></table>",
            ]
        top = self._some(0.55, self._header, self._menu)
        top += self._some(0.3, self._notice, self._advert)
        bottom = self._some(0.85, self._footer) + self._some(0.15, self._notice)
        page = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        page = f"<form>{page}</form>" if self._chance(0.03) else page
        return page, "\n\n".join(self._main_blocks)

    def _plain_page(self) -> str:
        """Generate a standalone article, or an unwrapped one between a line of links and a copyright line."""
        if self._chance(0.5):
            return self._article(boxed=self._chance(0.5))
        article = self._article(boxed=False)
        links = self._repeat(2, 7, lambda: f"<a href='/'>{self._words(1, 2)}</a> | ")
        return f"<p>{links}</p>{article}<p>© {self._words(2, 15)} {links * self._chance(0.3)}</p>"

    def _article(self, boxed: bool) -> str:
        title = ""
        if self._chance(0.85):
            tag = (
                "h1" if self._chance(0.75) else self._random.choice(["h2", "h2", "div"])
            )
            title = f"<{tag}>{self._content(1, 14)}</{tag}>"
            title += f"<p>{self._content(2, 25)}</p>" if self._chance(0.2) else ""
            title = self._box("title", title) if self._chance(0.25) else title
        sections = [
            self._section() for _ in range(self._random.choice([1, 1, 1, 2, 3, 6]))
        ]
        section_template = self._random.choice(
            ["{}"] * 3 + ["<section>{}</section>", "<div>{}</div>"]
        )
        if boxed and self._chance(0.15):
            sections[-1] += f"<p>{self._content(1, 8, 'Copyright')}</p>"
        if self._chance(0.3):
            title, sections[0] = "", title + sections[0]
        body = self._some(0.3, partial(self._note, "advert")).join(
            map(section_template.format, sections)
        )
        body = self._box("body", body) if self._chance(0.3) else body
        appendix = self._some(0.12, self._related, self._comments)
        if not boxed:
            return title + body
        if self._chance(0.08):
            return title + self._box("article", body + appendix)
        return self._box(
            "article" if self._chance(0.85) else "main", title + body + appendix
        )

    def _section(self) -> str:
        def generate_items(template: str, max_words: int) -> str:
            return self._repeat(
                2, 5, lambda: template.format(self._content(1, max_words))
            )

        def generate_table_row() -> str:
            return f"<tr>{generate_items('<td>{}</td>', 3)}</tr>"

        extra_block_factories = [
            lambda: f"<h2>{self._content(1, 8)}</h2>",
            lambda: f"<h3>{self._content(1, 8, self._wording(0.1, 'Discussion'))}</h3>",
            lambda: f"<ul>{generate_items('<li>{}</li>', self._random.choice([3, 20]))}</ul>",
            lambda: f"<table>{self._repeat(1, 4, generate_table_row)}</table>",
            lambda: f"<blockquote><p>{self._content(3, 50)}</p></blockquote>",
            lambda: f"<pre>{self._content(2, 40)}</pre>",
            lambda: f"<figure><img><figcaption>{self._content(2, 15)}</figcaption></figure>",
            lambda: f"<p><a href='/'>{self._content(1, 10)}</a></p>",
            lambda: f"<p>{self._content(2, 12, 'Copyright')}</p>",
            *(
                partial(self._note, section_type)
                for section_type in ("advert", "notice", "related", "footer")
            ),
            lambda: f"<p class='advert'>{self._words(2, 30)}</p>",
            lambda: f"<p><span class='advert'>{self._words(1, 20)}</span></p>",
            self._related,
            self._form,
        ]
        extra_block_probability = self._random.choice([0, 0.2, 0.5])
        return self._repeat(
            1,
            self._random.choice([1, 3, 8, 14]),
            lambda: self._paragraph_form.format(
                self._content(1, self._longest_paragraph)
            )
            + self._some(
                extra_block_probability, self._random.choice(extra_block_factories)
            ),
        )

    def _content(self, min_words: int, max_words: int, prefix: str = "") -> str:
        words = f"{prefix} {self._words(min_words, max_words)}".split()
        self._main_blocks.append(" ".join(words))
        if len(words) > 3 and self._chance(0.25):
            for _ in range(self._random.randint(1, len(words) // 2)):
                index = self._random.randrange(len(words))
                words[index] = f"<a href='/'>{words[index]}</a>"
        return " ".join(words)

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _header(self) -> str:
        site_name = self._random.choice(["{}", "<a href='/'>{}</a>"]).format(
            self._words(1, 3)
        )
        site_name = self._random.choice(["<h1>{}</h1>", "<div>{}</div>"]).format(
            site_name
        )
        return self._box(
            "header", site_name + self._some(0.4, self._text, self._menu, self._form)
        )

    def _footer(self) -> str:
        copyright_line = self._text(self._wording(0.6, "©"))
        return self._box(
            "footer", self._some(0.4, self._menu, self._text) + copyright_line
        )

    def _note(self, section_type: str) -> str:
        return self._box(
            section_type, self._text(self._wording(0.3, "Sponsored")), hinted=True
        )

    def _teasers(self) -> str:
        def generate_teaser() -> str:
            title = f"<h3><a href='/'>{self._words(1, 9)}</a></h3>"
            return self._box("teaser", f"{title}<p>{self._words(8, 60)}</p>")

        return self._box("related", self._repeat(2, 4, generate_teaser))

    def _sidebar(self) -> str:
        def generate_widget() -> str:
            factories = [self._teasers, self._related, self._advert, self._form]
            return self._random.choice(
                [*factories, lambda: self._heading() + self._text()]
            )()

        return self._box("sidebar", self._repeat(1, 3, generate_widget))

    def _related(self) -> str:
        return self._box("related", self._some(0.6, self._heading) + self._links(9))

    def _advert(self) -> str:
        link = f"<a href='/'>{self._words(1, 6)}</a>" if self._chance(0.5) else ""
        return self._box("advert", self._text(self._wording(0.3, "Sponsored")) + link)

    def _notice(self) -> str:
        button = self._random.choice(["<button>ok</button>", "<a href='/'>ok</a>", ""])
        return self._box("notice", self._text(self._wording(0.6, "Cookies")) + button)

    def _form(self) -> str:
        field = f"<label>{self._words(1, 4)}</label><input><button>ok</button>"
        return self._box("form", self._some(0.5, self._heading, self._text) + field)

    def _comments(self) -> str:
        tag = self._random.choice(["div", "b", "a", "footer", ""])
        author_template = f"<{tag} href='/'>{{}}</{tag}>" if tag else ""
        reply_link = self._random.choice(["<a href='/'>reply</a>", ""])
        max_words = self._random.choice([20, 60, 150])
        layout_variant = self._random.randrange(5)

        def generate_comment() -> str:
            body = self._repeat(1, 2, lambda: f"<p>{self._words(2, max_words)}</p>")
            body = self._box("body", body) if layout_variant == 1 else body
            comment_html = author_template.format(self._words(1, 4)) + body + reply_link
            return {0: f"<li>{comment_html}</li>", 2: comment_html}.get(
                layout_variant
            ) or self._box("comment", comment_html)

        thread = self._repeat(1, 7, generate_comment)
        keyword = self._wording(0.6, "Comments")
        heading = f"<h2>{keyword}</h2>" if keyword else self._some(0.5, self._heading)
        thread = heading + (thread if layout_variant else f"<ol>{thread}</ol>")
        hinted = not (author_template or reply_link or keyword)
        return self._box("comments", thread + self._some(0.3, self._form), hinted)

    def _links(self, max_words: int) -> str:
        list_template, item_template = self._random.choice(
            [("<ul>{}</ul>", "<li>{}</li>")] * 2
            + [("{}", "{} | "), ("{}", "<div>{}</div>")]
        )
        link_template = item_template.format("<a href='/'>{}</a>")
        return list_template.format(
            self._repeat(2, 7, lambda: link_template.format(self._words(1, max_words)))
        )

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _text(self, prefix: str = "") -> str:
        words = f"{prefix} {self._words(1, self._random.choice([8, 20, 70]))}"
        return self._random.choice(["{} ", "<p>{}</p>", "<div>{}</div>"]).format(words)

    def _wording(self, probability: float, keyword: str) -> str:
        """Randomly include `keyword`, since real pages may omit it or use a language the model does not know."""
        return keyword if self._chance(probability) else ""

    def _box(self, section_type: str, inner_html: str, hinted: bool = False) -> str:
        """Wrap HTML in a container. `hinted` forces a tag or class hint for sections that otherwise look like article text."""
        tag, class_names = _PAGE_SECTIONS[section_type]
        style = self._random.choice(self._styles)
        class_attr = f" class='{self._random.choice(class_names.split())}'"
        if style == "semantic" and tag:
            return (
                f"<{tag}{class_attr if self._chance(0.3) else ''}>{inner_html}</{tag}>"
            )
        return f"<div{class_attr if hinted or style != 'opaque' else ''}>{inner_html}</div>"

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.3):
            inner_html = f"<div class='{self._random.choice(_WRAPPER_CLASS_NAMES)}'>{inner_html}</div>"
        return inner_html

    def _some(self, probability: float, *factories: Callable[[], str]) -> str:
        return "".join(factory() for factory in factories if self._chance(probability))

    def _repeat(
        self, min_count: int, max_count: int, factory: Callable[[], str]
    ) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._vocabulary) - max_words)
        return " ".join(
            self._vocabulary[start : start + self._random.randint(min_words, max_words)]
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
