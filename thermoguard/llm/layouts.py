"""Made-up web pages with known main text, to learn page structure from.

Only structure matters to the learner, so words are random letters. Words of the
main text start with ``MAIN``, a private-use character that no page has.
"""

from __future__ import annotations

import random

MAIN = "\ue000"

# Names that sites give to the parts of a page.
BODY_NAMES = ["content", "main-content", "post", "entry-content", "article-body", "story", "post-body", "text"]
ASIDE_NAMES = ["sidebar", "widget", "related", "recommended", "share", "social", "tags", "author-box", "breadcrumb"]
AD_NAMES = ["ad", "ads", "advert", "sponsored", "promo", "banner"]
NOTICE_NAMES = ["cookie-notice", "consent", "notice", "alert", "popup", "newsletter", "subscribe"]
COMMENT_NAMES = ["comments", "comment-list", "disqus", "responses", "replies"]
MENU_NAMES = ["menu", "nav", "navbar", "navigation", "top-links"]


def made_up_page(seed: int) -> str:
    r = random.Random(seed)

    def words(n: int, mark: str = "") -> str:
        return " ".join(mark + "".join(r.choices("abcdefgé", k=r.randint(2, 9))) + r.choice(["", "", "", "", ",", "."]) for _ in range(n))

    def tag(name: str, inner: str, names: list[str] | None = None) -> str:
        label = f' {r.choice(["class", "id"])}="{r.choice(names)}"' if names and r.random() < 0.9 else ""
        end = "" if name in ("p", "li") and r.random() < 0.15 else f"</{name}>"
        return f"<{name}{label}>{inner}{end}"

    def paragraph(mark: str = "", most: int = 90) -> str:
        text = words(r.randint(1, r.choice([6, 25, most])), mark)
        if r.random() < 0.3:
            text += f" <{(x := r.choice(['b', 'a', 'em']))}>{words(r.randint(1, 4), mark)}</{x}> {words(3, mark)}"
        return text

    def links(n: int) -> str:
        return tag("ul", "".join(tag("li", f'<a href="/">{words(r.randint(1, 4))}</a>') for _ in range(n)))

    def menu() -> str:
        return tag(r.choice(["nav", "div", "header"]), links(r.randint(2, 9)), MENU_NAMES)

    def advert() -> str:
        return tag(r.choice(["div", "aside", "div"]), r.choice([words(r.randint(1, 30)), tag("p", paragraph())]), AD_NAMES)

    def sidebar() -> str:
        inner = r.choice([links(r.randint(2, 8)), tag("h3", words(2)) + tag("p", paragraph()), words(r.randint(2, 30))])
        return tag(*r.choice([("aside", inner), ("aside", inner, ASIDE_NAMES), ("div", inner, ASIDE_NAMES)]))

    def notice() -> str:
        return tag(r.choice(["div", "section"]), tag("p", paragraph()) + r.choice(["", f"<button>{words(1)}</button>"]), NOTICE_NAMES)

    def form() -> str:
        return tag("form", f"<label>{words(r.randint(1, 5))}</label><input><button>{words(1)}</button>" + r.choice(["", tag("p", paragraph())]))

    def comments() -> str:
        one = r.choice(["li", "div", "article"])
        return tag(r.choice(["section", "div"]), tag("h3", words(2)) + "".join(tag(one, r.choice(["", words(2)]) + tag("p", paragraph()), r.choice([None, ["comment"]])) for _ in range(r.randint(1, 6))), COMMENT_NAMES)

    def main_text() -> str:
        out = [tag(r.choice(["h1", "h1", "h2"]), words(r.randint(1, 10), MAIN))] if r.random() < 0.85 else []
        for _ in range(r.choice([1, 1, 2, 4, 8, 14])):
            kind = r.random()
            if kind < 0.8:
                out.append(tag("p", paragraph(MAIN, 200)))
            elif kind < 0.88:
                out.append(tag(r.choice(["h2", "h3", "blockquote", "pre"]), words(r.randint(1, 12), MAIN)))
            elif kind < 0.94:
                out.append(tag("ul", "".join(tag("li", paragraph(MAIN, 20)) for _ in range(r.randint(1, 5)))))
            else:
                out.append(r.choice([advert, sidebar, notice])())
        return "".join(out)

    inner = main_text()
    if r.random() < 0.2:
        inner += r.choice([comments, form, sidebar])()
    if r.random() < 0.3:
        inner = tag("div", inner, BODY_NAMES)
    body = tag("article", inner) if r.random() < 0.5 else tag(r.choice(["main", "div", "section", "div"]), inner, BODY_NAMES)
    before = [f() for f in (menu, advert, notice, sidebar, form, lambda: tag("header", tag("p", words(r.randint(1, 8))))) if r.random() < 0.4]
    after = [f() for f in (comments, sidebar, advert, notice, form, lambda: tag("footer", words(r.randint(1, 30))), lambda: tag("div", words(r.randint(1, 20)), ["footer", "copyright", "bottom"])) if r.random() < 0.45]
    r.shuffle(before)
    page = "".join([*before, body, *after])
    return f"<html><head><title>{words(5)}</title></head><body>{tag('div', page, ['page', 'wrapper', 'container']) if r.random() < 0.4 else page}</body></html>"
