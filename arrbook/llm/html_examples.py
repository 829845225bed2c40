"""Synthetic labelled training pages: common layouts filled with placeholder text of varying length.

The classifier never uses the words themselves, so they only need to distinguish main content from boilerplate.
"""

from random import Random

# Page layouts, ranging from fully semantic markup to none at all.
_LAYOUT_TEMPLATES = (
    "<header>{line}</header><nav>{menu}</nav>{extra}<article>{story}</article>{extra}<footer>{line}</footer>",
    "{extra}<main>{links}<article>{story}</article>{line}{comments}</main><aside>{prose}{menu}</aside>{line}",
    "<div>{menu}</div>{line}<article>{story}{comments}</article><div>{prose}</div>{links}",
    "<nav>{menu}</nav><main>{story}</main>{extra}<div>{prose}</div>{line}",
    '<div id="menu">{menu}</div><div id="content">{story}</div><div id="sidebar">{prose}</div>{comments}{line}',
    '<div class="header">{line}{links}</div>{extra}<div>{story}</div>{comments}<div class="footer">{prose}</div>',
    "<div>{menu}</div>{line}<div>{story}</div><div>{line}{menu}</div>{links}{line}",
    "<table><tr><td>{menu}</td><td>{story}</td><td>{line}{links}</td></tr></table>{line}",
    "<div>{prose}</div><div><div>{story}</div><div>{line}{prose}{menu}</div></div>{remarks}<div>{prose}</div>",
    "{links}<div>{headline}<div>{body}</div>{remarks}</div>{line}<div>{prose}{links}</div>",
    '<div id="main"><div>{story}</div>{remarks}<div>{prose}{menu}</div></div>{line}',
    '{masthead}<div class="post">{headline}<div class="entry-content">{body}</div>{links}</div>{teaser}{line}',
    "{masthead}<main><div>{story}</div>{remarks}{teaser}</main>",
    "{masthead}<article><header>{headline}{line}</header><section>{body}</section><section>{body}</section></article>",
    "{masthead}<div>{story}</div>{line}",
    '{extra}{headline}<div class="post">{body}</div><div>{teaser}</div>{line}',
    "{story}",
    "<article>{story}</article>",
)
_BOILERPLATE_TEMPLATES = (
    '<div class="ad">{}</div>',
    '<div class="cookie-notice"><p>{}</p></div>',
    '<p class="sponsored">{}</p>',
    "<form><p>{}</p></form>",
    "<aside><p>{}</p></aside>",
    "",
)


def generate_labelled_pages(n_pages: int = 900, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs, where ``main_text`` contains every content block of the page."""
    generator = _PageGenerator(Random(seed))
    return [
        generator.page(_LAYOUT_TEMPLATES[i % len(_LAYOUT_TEMPLATES)])
        for i in range(n_pages)
    ]


class _PageGenerator:
    """Renders a layout template, filling each placeholder by calling the method of the same name."""

    def __init__(self, rng: Random) -> None:
        self._random, self._main = rng, []

    def __getitem__(self, placeholder: str) -> str:
        return getattr(self, placeholder)()

    def page(self, layout: str) -> tuple[str, str]:
        self._main = []
        return layout.format_map(self), " ".join(self._main)

    def line(self) -> str:
        return f"<div>{self._words(1, 14)}</div>"

    def prose(self) -> str:
        return "".join(
            f"<p>{self._words(3, 150)}</p>" for _ in range(self._random.randint(1, 2))
        )

    def menu(self) -> str:
        return (
            "<ul>"
            + "".join(
                f"<li>{self._link()}</li>" for _ in range(self._random.randint(1, 6))
            )
            + "</ul>"
        )

    def links(self) -> str:
        return (
            "<div>"
            + " | ".join(self._link() for _ in range(self._random.randint(1, 6)))
            + "</div>"
        )

    def extra(self) -> str:
        return self._random.choice(_BOILERPLATE_TEMPLATES).format(self._words(1, 80))

    def comments(self) -> str:
        return f'<section class="comments"><h3>{self._words(1, 3)}</h3><article>{self.prose()}</article></section>'

    def remarks(self) -> str:
        entries = (
            f"<div>{self.line()}{self.prose()}</div>"
            for _ in range(self._random.randint(1, 4))
        )
        return f"<div><h3>{self._words(1, 3)}</h3>{''.join(entries)}</div>"

    def teaser(self) -> str:
        return f"<article><h2>{self._link()}</h2><p>{self._words(5, 25)}</p></article>"

    def masthead(self) -> str:
        return f"<header><h1>{self._words(1, 4)}</h1></header>"

    def headline(self) -> str:
        return f"<h1>{self._told(1, 14)}</h1>"

    def story(self) -> str:
        return (self.headline() if self._random.random() < 0.8 else "") + self.body()

    def body(self) -> str:
        parts = []
        tag = self._random.choice(["p", "p", "p", "div"])
        for _ in range(self._count(3, 14)):
            parts.append(f"<{tag}>{self._told(1, 400)}</{tag}>")
            if self._random.random() < 0.4:
                parts.append(self._insert())
        return "".join(parts)

    def _insert(self) -> str:
        """Generate a random content or boilerplate fragment to insert between paragraphs."""
        fragment_factories = (
            lambda: f"<h2>{self._told(1, 8)}</h2>",
            lambda: f"<ul><li>{self._told(1, 15)}<li>{self._told(1, 15)}</ul>",
            lambda: f'<p>{self._told(2, 40)} <a href="/">{self._told(1, 5)}</a> {self._told(1, 40)}</p>',
            lambda: f'<p>{self._told(1, 4)} <a href="/">{self._told(3, 14)}</a> {self._told(1, 4)}</p>',
            lambda: f"{self._told(1, 200)}<br>",
            lambda: f"<div><p>{self._told(1, 200)}</p>{self.extra()}{self.extra()}</div>",
            self.extra,
            self.menu,
            self.links,
        )
        return self._random.choice(fragment_factories)()

    def _link(self) -> str:
        return f'<a href="/">{self._words(1, 9)}</a>'

    def _told(self, min_words: int, max_words: int) -> str:
        self._main.append(self._words(min_words, max_words, "story"))
        return self._main[-1]

    def _words(self, min_words: int, max_words: int, word: str = "other") -> str:
        return " ".join([word] * self._count(min_words, max_words))

    def _count(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self._random.random())
