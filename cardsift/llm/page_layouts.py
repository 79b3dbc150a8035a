"""Data augmentation for the extraction model: render a page's words in a random layout.

Pages that can be labelled from their markup are the easy cases. A model trained only on those would
overfit to the markup and fail on sites built from tables or ``div`` elements without class names.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random

# Maps each page component to its semantic HTML tag and common CSS class names.
_LAYOUT_COMPONENTS = {
    "article": ("article", ("content", "post", "entry-content", "story")),
    "column": ("main", ("main", "column")),
    "header": ("header", ("header", "masthead")),
    "menu": ("nav", ("menu", "navbar", "breadcrumbs")),
    "notice": ("dialog", ("cookie-notice", "banner")),
    "advert": ("aside", ("ad", "sponsored", "promo")),
    "sidebar": ("aside", ("sidebar", "related")),
    "comments": ("section", ("comments", "discussion")),
    "footer": ("footer", ("footer", "copyright")),
}


def generate_synthetic_page(words: Sequence[str], seed: int) -> tuple[str, list[str]]:
    """Generate an article and boilerplate from ``words``; return the HTML and article blocks."""
    layout = _LayoutGenerator(words, Random(seed))
    return layout.page(), layout.article_blocks


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self.article_blocks: list[str] = []
        self._words, self._random = words, rng
        self._markup = rng.choice(
            ["semantic", "named", "nameless", "nameless", "table"]
        )

    def page(self) -> str:
        title = self._text(3, 10)
        self.article_blocks.append(title)
        main_column = self._article(title) + self._some(
            0.4, self._links, self._comments, self._form
        )
        if self._chance(0.5):
            main_column = self._part("column", main_column)
        columns = [
            main_column,
            self._some(0.7, self._sidebar),
            self._some(0.2, self._menu),
        ]
        self._random.shuffle(columns)
        if self._markup == "table":
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        top_html = self._some(0.8, self._header, self._menu)
        top_html += self._some(0.4, self._notice, self._advert)
        bottom_html = self._some(0.3, self._advert, self._notice) + self._some(
            0.9, self._footer
        )
        content = top_html + "".join(columns) + bottom_html
        if self._chance(0.4):
            content = f"<div>{content}</div>"
        page_title = escape(title if self._chance(0.7) else self._text(2, 4))
        return f"<html><head><title>{page_title}</title></head><body>{content}</body></html>"

    def _article(self, title: str) -> str:
        tag = self._random.choice(["p", "p", "p", "p", "div"])
        n_paragraphs = self._random.choice([1, 1, 2, 3, 4, 6, 9, 14])
        blocks = [self._paragraph(tag, 12, 120)]
        for _ in range(n_paragraphs - 1):
            if self._chance(0.3):
                blocks.append(self._inset())
            if self._chance(0.1):
                advert = self._part("advert", self._prose(4, 30), 0)
                blocks.append(
                    advert if self._markup in ("semantic", "named") else self._links()
                )
            blocks.append(self._paragraph(tag, 1, 120))
        wrapper_tag = self._random.choice([None, None, None, "div", "section"])
        if wrapper_tag:
            step = len(blocks) if self._chance(0.5) else self._random.randint(2, 4)
            groups = (
                "".join(blocks[i : i + step]) for i in range(0, len(blocks), step)
            )
            blocks = [f"<{wrapper_tag}>{group}</{wrapper_tag}>" for group in groups]
        level = self._random.choice([1, 1, 1, 2])
        heading = f"<h{level}>{escape(title)}</h{level}>" if self._chance(0.85) else ""
        if self._markup == "semantic" and self._chance(0.3):
            heading = f"<header>{heading}</header>"
        boilerplate = self._some(0.12, self._links, self._comments, self._form)
        if self._chance(0.1):
            return heading + self._part("article", "".join(blocks) + boilerplate)
        return self._part("article", heading + "".join(blocks) + boilerplate)

    def _paragraph(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words) + (
            "." if max_words > 20 and self._chance(0.8) else ""
        )
        if self._chance(0.03):
            text = f"Copyright {text}"
        self.article_blocks.append(text)
        words = escape(text).split()
        if self._chance(0.25):
            link_start = self._random.randrange(len(words))
            link_span = slice(link_start, link_start + self._random.randint(1, 5))
            words[link_span] = [f'<a href="/">{" ".join(words[link_span])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _inset(self) -> str:
        block_types = ["heading", "heading", "list", "quote", "code", "table", "figure"]
        match self._random.choice(block_types):
            case "heading":
                return self._paragraph(self._random.choice(["h2", "h3"]), 1, 8)
            case "list":
                tag = self._random.choice(["ul", "ol"])
                return f"<{tag}>{self._several(2, 5, lambda: self._paragraph('li', 1, 25))}</{tag}>"
            case "quote":
                nested = f"<blockquote>{self._paragraph('p', 5, 40)}</blockquote>"
                return (
                    nested
                    if self._chance(0.5)
                    else self._paragraph("blockquote", 5, 40)
                )
            case "code":
                return self._paragraph("pre", 3, 20)
            case "table":
                cells = self._several(2, 6, lambda: self._paragraph("td", 1, 6))
                return f"<table><tr>{self._paragraph('th', 1, 3)}</tr><tr>{cells}</tr></table>"
        return f"<figure><img>{self._paragraph('figcaption', 2, 15)}</figure>"

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "h1"])
        tagline = self._prose(3, 12) if self._chance(0.5) else ""
        return self._part("header", f"<{tag}>{self._link(1, 3)}</{tag}>{tagline}")

    def _menu(self) -> str:
        if self._chance(0.3):
            return self._part(
                "menu", self._several(3, 8, lambda: f"{self._link(1, 2)} | ")
            )
        items = self._several(3, 8, lambda: f"<li>{self._link(1, 2)}</li>")
        return self._part("menu", f"<ul>{items}</ul>")

    def _notice(self) -> str:
        return self._part(
            "notice", self._prose(8, 45, "cookies") + self._some(0.5, self._link)
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._prose(4, 35, "Sponsored") + self._some(0.4, self._link)
        )

    def _links(self) -> str:
        tag = self._random.choice(["li", "li", "p", "div"])
        items = self._several(1, 5, lambda: f"<{tag}>{self._link(1, 12)}</{tag}>")
        items = f"<ul>{items}</ul>" if tag == "li" else items
        return self._part("sidebar", self._some(0.5, self._caption) + items, 0)

    def _sidebar(self) -> str:
        teasers = self._several(
            0, 3, lambda: self._some(0.6, self._link) + self._prose(5, 50)
        )
        return self._part(
            "sidebar", self._some(0.6, self._caption, self._links) + teasers
        )

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li"])
        has_author = self._chance(0.75)
        has_reply_link = self._chance(0.4)

        def render_comment() -> str:
            author = f"<div>{escape(self._text(1, 4))}</div>" if has_author else ""
            return f"<{tag}>{author}{self._prose(3, 80)}{self._link() * has_reply_link}</{tag}>"

        thread = self._some(0.7, self._caption) + self._several(1, 6, render_comment)
        return self._part("comments", thread, 0)

    def _form(self) -> str:
        return f"<form>{self._prose(2, 25, 'newsletter')}<input><button>Send</button></form>"

    def _footer(self) -> str:
        return self._part(
            "footer", self._prose(3, 35, "©") + self._some(0.4, self._menu)
        )

    def _part(self, component: str, content: str, plain_div_prob: float = 0.1) -> str:
        """Wrap a component in the site's markup. Even well-structured sites use some plain divs."""
        tag, class_names = _LAYOUT_COMPONENTS[component]
        if self._markup in ("nameless", "table") or self._chance(plain_div_prob):
            return f"<div>{content}</div>"
        if self._markup == "semantic" and tag != "section" and self._chance(0.8):
            return f"<{tag}>{content}</{tag}>"
        return f'<div class="{self._random.choice(class_names)}">{content}</div>'

    def _caption(self) -> str:
        level = self._random.randint(2, 4)
        return f"<h{level}>{escape(self._text(1, 4))}</h{level}>"

    def _prose(self, min_words: int, max_words: int, prefix: str = "") -> str:
        text = (
            f"{prefix * self._chance(0.5)} {escape(self._text(min_words, max_words))}"
        )
        text += "." * self._chance(0.8)
        return f"<p>{text}</p>" if self._chance(0.6) else f"{text} "

    def _link(self, min_words: int = 1, max_words: int = 3) -> str:
        return f'<a href="/">{escape(self._text(min_words, max_words))}</a>'

    def _text(self, min_words: int, max_words: int) -> str:
        """Generate random text. The word count is sampled on a log scale to favour short texts."""
        n_words = round(
            min_words * (max_words / min_words) ** self._random.random() ** 0.6
        )
        return " ".join(self._random.choices(self._words, k=n_words))

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
