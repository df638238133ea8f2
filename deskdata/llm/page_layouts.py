"""Made-up page layouts with known main text, to train the main-text extractor on.

Each page is drawn at random from the ways in which sites mark up an article
and what surrounds it. The words are nonsense; only markup, lengths and
punctuation matter. Elements of the article carry the attribute ``data-main``,
which the trainer reads as the label and the features never see.
"""

from __future__ import annotations

import random

SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "an", "er"]
#: Attributes by the role of the element that carries them; the empty one is frequent on real pages.
MAIN = ['class="post-content"', 'id="content"', 'class="entry-content"', 'class="article-body"', 'class="story"', 'itemprop="articleBody"', 'class="main text"', ""]
MENU = ['class="menu"', 'id="nav"', 'class="navbar top"', 'role="navigation"', 'class="breadcrumb"', 'class="pagination"', ""]
HEADER = ['class="site-header"', 'id="header"', 'class="masthead"', 'class="top-bar"', ""]
FOOTER = ['class="site-footer"', 'id="footer"', 'class="copyright"', 'class="bottom legal"', ""]
SIDEBAR = ['class="sidebar"', 'id="sidebar"', 'class="widget-area"', 'class="related"', 'class="aside recent-posts"']
NOTICE = ['class="cookie-notice"', 'id="cookie-consent"', 'class="banner alert"', 'role="alert"', 'class="paywall notice"', 'class="popup modal"']
ADVERT = ['class="ad"', 'class="advert"', 'id="ads-top"', 'class="sponsored"', 'class="promo-box"', 'class="ad-slot"']
SHARE = ['class="share"', 'class="social-links"', 'class="tags meta"', 'class="author-bio"']
COMMENTS = ['class="comments"', 'id="comments"', 'class="comment-list"', 'id="disqus_thread"', 'class="replies discussion"']
FORM = ['class="newsletter"', 'class="subscribe"', 'id="search"', 'class="contact-form"', ""]


class _Page:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        pick = self.random.choice
        return " ".join("".join(pick(SYLLABLES) for _ in range(self.random.randint(1, 4))) for _ in range(self.random.randint(low, high)))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(3, 16).capitalize() + "." for _ in range(self.random.randint(low, high)))

    def links(self, low: int, high: int) -> str:
        stop = lambda: self.random.choice(["", "", "", "", ",", ".", "!"])
        each = [f'<a href="/x">{self.words(1, 4)}{stop()}</a>' for _ in range(self.random.randint(low, high))]
        return "<ul>" + "".join(f"<li>{a}</li>" for a in each) + "</ul>" if self.random.random() < 0.7 else " | ".join(each)

    def wrap(self, tags: list[str], attributes: list[str], inner: str) -> str:
        tag = self.random.choice(tags)
        return f"<{tag} {self.random.choice(attributes)}>{inner}</{tag}>"

    def aside(self) -> str:
        """Something that is not the article."""
        blurb = lambda: self.random.choice([self.sentences(1, 3), self.words(2, 12), f"<p>{self.sentences(1, 2)}</p>"])
        return self.random.choice([
            lambda: self.wrap(["div", "aside", "ins", "section"], ADVERT, blurb()),
            lambda: self.wrap(["div", "section"], NOTICE, blurb() + "<button>ok</button>"),
            lambda: self.wrap(["div", "ul", "p"], SHARE, self.links(2, 5)),
            lambda: self.wrap(["aside", "div"], SIDEBAR, f"<h3>{self.words(1, 3)}</h3>" + self.random.choice([self.links(3, 8), blurb()])),
            lambda: self.wrap(["form"], FORM, f"<label>{self.words(1, 4)}</label><input><p>{self.words(2, 9)}</p>"),
        ])()

    def block(self) -> str:
        """Something that is part of the article."""
        kind, text = self.random.random(), self.sentences(1, self.random.choice([1, 2, 6, 12, 30]))
        if kind < 0.72:
            link = f' <a data-main href="/y">{self.words(1, 3)}</a> ' if self.random.random() < 0.2 else " "
            return f"<p data-main>{text}{link}{self.sentences(0, 2)}</p>"
        if kind < 0.82:
            return f"<p data-main>{self.words(1, 9).capitalize()}.</p>"
        if kind < 0.88:
            return f"<h2 data-main>{self.words(1, 7)}</h2><p data-main>{text}</p>"
        if kind < 0.93:
            return "<ul data-main>" + "".join(f"<li data-main>{self.words(2, 14)}</li>" for _ in range(self.random.randint(2, 6))) + "</ul>"
        if kind < 0.96:
            return f"<blockquote data-main><p data-main>{text}</p></blockquote>"
        cells = "".join(f"<tr data-main><td data-main>{self.words(1, 3)}</td><td data-main>{self.words(1, 3)}</td></tr>" for _ in range(3))
        return self.random.choice([f"<table data-main>{cells}</table>", f"<pre data-main>{text}</pre>", f"<div data-main>{text}</div>"])

    def comments(self) -> str:
        each = []
        for _ in range(self.random.randint(1, 6)):
            name = self.random.choice([f"<b>{self.words(1, 2)}</b>", f'<div class="comment-author">{self.words(1, 2)}</div>', ""])
            each.append(self.wrap(["li", "div", "article"], ['class="comment"', 'class="reply"', ""], f"{name}<p>{self.sentences(1, 4)}</p>"))
        return self.wrap(["section", "div", "ol"], COMMENTS, f"<h3>{self.words(1, 2)}</h3>" + "".join(each))

    def html(self) -> str:
        chance = self.random.random
        title = f"<h1 data-main>{self.words(2, 10)}</h1>"
        blocks = [self.block() for _ in range(self.random.choice([1, 2, 3, 5, 8, 14, 20]))]
        if chance() < 0.35:
            blocks.insert(self.random.randint(0, len(blocks)), self.aside())
        inner = title + "".join(blocks)
        tag, attribute = self.random.choice(["article", "article", "main", "div", "div", "section", "td"]), self.random.choice(MAIN)
        after = self.comments() if chance() < 0.4 else ""
        if chance() < 0.3:
            inner, after = inner + after, ""
        article = f"<{tag} data-main {attribute}>{inner}</{tag}>"
        if tag == "td":
            article = f"<table data-main><tr data-main>{article}</tr></table>"
        before = [self.aside() for _ in range(self.random.choice([0, 0, 1, 2]))]
        behind = [self.aside() for _ in range(self.random.choice([0, 0, 1, 2]))]
        body = "".join([*before, article, after, *behind])
        if chance() < 0.5:
            body = self.wrap(["div", "main"], ['id="page"', 'class="container"', 'class="wrapper"', ""], body)
        menu = self.wrap(["nav", "div", "ul"], MENU, self.links(3, 9))
        header = self.wrap(["header", "div"], HEADER, self.random.choice([menu, f"<p>{self.words(1, 6)}</p>" + menu]))
        footer = self.wrap(["footer", "div"], FOOTER, self.random.choice([self.words(2, 14), f"&copy; {self.sentences(1, 2)}", self.links(2, 6)]))
        top = self.random.choice([header, menu, header, ""])
        return f"<html><body>{top}{body}{footer if chance() < 0.9 else ''}</body></html>"


def page(seed: int) -> str:
    """One page; the same for the same seed."""
    return _Page(seed).html()
