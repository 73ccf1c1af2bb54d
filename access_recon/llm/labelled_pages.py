"""Made-up web pages whose blocks are labelled, from which the extractor learns.

Pages vary in the elements and names that sites use for the same part. The
names below are those common on the web; the text is random letters, as its
words don't matter.
"""

from __future__ import annotations

import random
import re

MAIN = ["article", "main", "div class='content'", "div id='main'", "section class='post body'", "div class='entry text'",
        "div class='article story'", "div"]
MENU = ["nav", "div class='menu'", "ul class='nav navigation'", "header", "div class='header top'", "div role='navigation'",
        "div class='breadcrumb breadcrumbs'", "div class='toolbar'"]
ASIDE = ["aside", "div class='sidebar side'", "div class='related recommended'", "div class='widget'", "div id='sidebar'",
         "section class='popular trending more'"]
FOOT = ["footer", "div class='footer bottom'", "div class='copyright legal'", "div role='contentinfo'"]
INSET = ["div class='ad'", "div class='ads advert advertisement'", "div class='promo sponsored banner'",
         "div class='cookie notice consent'", "div class='newsletter subscribe signup'", "form", "div class='share social'",
         "div class='popup modal alert'", "p class='ad'", "div class='login'", "aside", "p class='notice'"]
COMMENTS = ["div class='comments'", "section id='comments'", "div class='comment reply replies'", "ol class='discussion'",
            "div class='reader responses'", "div class='disqus thread'"]
# Words that sites also use in names of articles: share-price, top-story.
MISLEADING = "top share side more related popular trending header bottom promo alert notice social legal banner".split()


def labelled_pages(n: int = 500, seed: int = 1) -> list[tuple[str, list[int]]]:
    """``n`` pages with a label for each block: 1 for main text, else 0."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("aeinorst", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high)))

    def page() -> tuple[str, list[int]]:
        html, labels = [f"<!DOCTYPE html><html><head><title>{words(2, 9)}</title></head><body>"], []

        def block(tag: str, text: str, label: int) -> None:
            html.append(f"<{tag}>{text}</{tag.split()[0]}>")
            labels.append(label)

        def renamed(around: str) -> str:
            """With some class names as parts of longer ones."""
            longer = lambda name: f"{name[0]}-{words(1, 1)}" if rng.random() < 0.3 else name[0]
            return around if "role=" in around else re.sub("(?<=[' ])[a-z]+(?=[' ])", longer, around)

        def group(around: str, fill) -> None:
            around = renamed(around)
            html.append(f"<{around}>")
            fill()
            html.append(f"</{around.split()[0]}>")

        def links() -> None:
            for _ in range(rng.randint(1, 7)):
                link = rng.choice(("a href='/'", "a href='/'", "a href='/'", "button"))
                block(rng.choice(("li", "li", "p", "div")), f"<{link}>{words(1, 5)}</{link.split()[0]}>", 0)

        def prose(label: int) -> None:
            for _ in range(rng.randint(1, 4)):
                block(rng.choice(("p", "p", "div", "li")), words(1, 50) + rng.choice((".", ".", "")), label)

        def inset() -> None:
            around = rng.choice(INSET)
            if around.startswith("p ") or rng.random() < 0.5:
                block(around, words(1, 25) + rng.choice((".", "")), 0)
            else:
                group(around, lambda: rng.choice((links, lambda: prose(0)))())

        def article() -> None:
            if rng.random() < 0.8:
                block(rng.choice(("h1", "h1", "h2")), words(1, 12) + rng.choice((".", "")), 1)
            for _ in range(rng.randint(1, 12)):
                kind = rng.random()
                if kind < 0.12:
                    inset()
                elif kind < 0.2:
                    block(rng.choice(("h2", "h3", "h4")), words(1, 8), 1)
                elif kind < 0.27:
                    group(rng.choice(("ul", "ol", "blockquote", "figure", "section")), lambda: prose(1))
                elif kind < 0.32:
                    block("p", f"{words(1, 20)} <a href='/'>{words(1, 6)}</a> {words(0, 20)}", 1)
                else:
                    block("p", words(1, 90) + rng.choice((".", ".", ".", "")), 1)
            if rng.random() < 0.2:
                group(rng.choice(COMMENTS), lambda: prose(0))

        def lone_text() -> None:
            lines = "<br>".join(words(3, 40) + rng.choice((".", "")) for _ in range(rng.choice((1, 1, 2, 5, 20))))
            html.append(lines)
            labels.append(1)

        for part in (MENU, MENU, INSET):
            if rng.random() < 0.6:
                inset() if part is INSET else group(rng.choice(part), links)
        if rng.random() < 0.25:
            group(rng.choice(ASIDE), lambda: rng.choice((links, lambda: prose(0)))())
        main = rng.choice(MAIN)
        if rng.random() < 0.2:
            main = f"div class='{rng.choice(MISLEADING)}-{words(1, 1)}'"
        group(main, lone_text if rng.random() < 0.25 else article)
        for part, chance in ((COMMENTS, 0.3), (ASIDE, 0.3), (INSET, 0.2), (FOOT, 0.8)):
            if rng.random() < chance:
                group(rng.choice(part), lambda: rng.choice((links, lambda: prose(0)))())
        html.append("</body></html>")
        return "".join(html), labels

    return [page() for _ in range(n)]
