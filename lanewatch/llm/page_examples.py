"""Generate synthetic pages, labelled with their main text, to train the default extraction tree.

The tree does not use the actual words in a block, so the pages are placeholder text in common layouts. Each page
part uses one of three markup styles: a semantic tag, a descriptive class name, or a plain div.
"""

from random import Random

import pyarrow as pa

# Boilerplate part -> (tag, class name, probabilities of appearing before, inside and after the article).
_PAGE_PARTS = {
    "menu": ("nav", "menu", 0.9, 0.0, 0.2),
    "site_name": ("header", "masthead", 0.5, 0.0, 0.0),
    "notice": ("dialog", "cookie-notice", 0.3, 0.0, 0.2),
    "advert": ("aside", "ad", 0.5, 0.4, 0.3),
    "links": ("aside", "related", 0.2, 0.3, 0.5),
    "sidebar": ("aside", "sidebar", 0.2, 0.0, 0.4),
    "form": ("form", "newsletter", 0.2, 0.1, 0.3),
    "comments": ("aside", "comments", 0.0, 0.1, 0.5),
    "footer": ("footer", "footer", 0.0, 0.1, 0.9),
}
_MARKUP_STYLES = ("tags", "classes", "plain")


def generate_example_pages(n_pages: int = 300, seed: int = 0) -> pa.Table:
    """Generate `n_pages` rows of `html` with the expected extracted `text`."""
    rng = Random(seed)
    return pa.Table.from_pylist(
        [_ExamplePageBuilder(rng).row() for _ in range(n_pages)]
    )


class _ExamplePageBuilder:
    def __init__(self, rng: Random):
        self.random = rng
        self.styles = rng.choice(
            [
                _MARKUP_STYLES[:1],
                _MARKUP_STYLES[1:2],
                _MARKUP_STYLES[2:],
                _MARKUP_STYLES,
            ]
        )
        self.main_text: list[str] = []

    def row(self) -> dict[str, str]:
        before, after = self.parts(0), self.parts(2)
        if self.random.random() < 0.3:
            before.insert(self.random.randint(0, len(before)), "<main>")
            after.insert(self.random.randint(0, len(after)), "</main>")
        html = "".join([*before, self.article(), *after])
        return {
            "html": f"<html><body>{html}</body></html>",
            "text": "\n".join(self.main_text),
        }

    def words(self, min_words: int, max_words: int, word: str = "aside") -> list[str]:
        """Repeat `word`, sampling the count log-uniformly so that short blocks are common."""
        return [word] * int(
            min_words * ((max_words + 1) / min_words) ** self.random.random()
        )

    def filler(self, tag: str, min_words: int, max_words: int) -> str:
        href_attr = ' href="/"' if tag == "a" else ""
        return f"<{tag}{href_attr}>{' '.join(self.words(min_words, max_words))}</{tag}>"

    def marked(self, content: str, tag: str, class_name: str, style: str) -> str:
        opening_tag = {
            "tags": tag,
            "classes": f'div class="{class_name}"',
            "plain": "div",
        }[style]
        return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"

    def main_block(
        self, tag: str, min_words: int, max_words: int, max_link_density: float = 0.0
    ) -> str:
        words = self.words(min_words, max_words, "story")
        self.main_text.append(" ".join(words))
        n_linked = (
            round(len(words) * max_link_density * self.random.random())
            if self.random.random() < 0.3
            else 0
        )
        return f'<{tag}><a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}</{tag}>'

    def article(self) -> str:
        rng = self.random
        style = self.random.choice(self.styles)
        headline = (
            self.main_block(rng.choice(["h1", "h1", "h2"]), 1, 14)
            if rng.random() < 0.9
            else ""
        )
        lead = (
            self.main_block("p", 10, 60)
            if "<h1>" in headline and rng.random() < 0.3
            else ""
        )
        paragraph_tag = rng.choice(["p", "p", "p", "div"])
        # An article with no semantic markup must be identifiable by its length.
        body = [self.main_block(paragraph_tag, 100 if style == "plain" else 1, 150)]
        block_types = ["text"] * 14 + ["h2", "h2", "ul", "table", "blockquote"]
        for block_type in rng.choices(block_types, k=rng.randint(0, 12)):
            if block_type == "ul":
                body.append(
                    f"<ul>{''.join(self.main_block('li', 1, 20, 0.3) for _ in range(3))}</ul>"
                )
            elif block_type == "table":
                body.append(
                    f"<table><tr>{''.join(self.main_block('td', 1, 6) for _ in range(3))}</tr></table>"
                )
            elif block_type == "text":
                body.append(
                    self.main_block(
                        paragraph_tag, 1, 200, 1.0 if paragraph_tag == "p" else 0.3
                    )
                )
            else:
                body.append(
                    self.main_block(block_type, 1, 10 if block_type == "h2" else 50)
                )
        unwrapped_links = [
            self.content_of(part)
            for part in ("link_list", "link_row")
            if rng.random() < 0.25
        ]
        for boilerplate in self.parts(1) + unwrapped_links:
            body.insert(rng.randint(1, len(body)), boilerplate)
        if style != "plain" and rng.random() < 0.4:
            body = [
                "<section>",
                *(
                    block + "</section><section>" * (rng.random() < 0.4)
                    for block in body
                ),
                "</section>",
            ]
        elif rng.random() < 0.4:
            body = ["<div>", *body, "</div>"]
        if lead and style == "plain":
            return f"<div>{headline}{lead}</div><div>{''.join(body)}</div>"
        return self.marked(headline + lead + "".join(body), "article", "post", style)

    def parts(self, position: int) -> list[str]:
        fragments = []
        for part, (tag, class_name, *probabilities) in _PAGE_PARTS.items():
            style = self.random.choice(self.styles)
            # Skip plain-style boilerplate inside the article: even a human could not distinguish it from main text.
            if self.random.random() < probabilities[position] and (
                position != 1 or style != "plain"
            ):
                content = self.content_of(part)
                if style != "plain" and self.random.random() < 0.15:
                    content = (
                        self.filler("h2", 1, 8) + self.filler("p", 40, 250) + content
                    )
                fragments.append(self.marked(content, tag, class_name, style))
        return fragments

    def content_of(self, part: str) -> str:
        filler = self.filler
        item_range = range(self.random.randint(2, 5))
        prose_tag = self.random.choice(["p", "span"])
        match part:
            case "menu":
                tag = self.random.choice(["li", "span"])
                return " ".join(
                    f"<{tag}>{filler('a', 1, 2)}</{tag}>" for _ in item_range
                )
            case "site_name":
                return self.random.choice(
                    [
                        f"<h2>{filler('a', 1, 3)}</h2>{filler(prose_tag, 2, 8)}",
                        filler("h1", 1, 3),
                    ]
                )
            case "link_list":
                return f"<ul>{''.join('<li>' + filler('a', 1, 10) for _ in item_range)}</ul>"
            case "link_row":
                return f"<div>{' | '.join(filler('a', 1, 2) for _ in item_range)}</div>"
            case "links":
                return filler("h3", 1, 3) + self.content_of("link_list")
            case "sidebar":
                return filler("h3", 1, 3) + filler("p", 5, 100)
            case "comments":
                return filler("h3", 1, 2) + "".join(
                    f"<div>{filler('a', 1, 2)}{filler('p', 3, 100)}</div>"
                    for _ in item_range
                )
            case _:
                return filler(prose_tag, 2, 60) + self.random.choice(
                    ["", f" {filler('a', 1, 4)}"]
                )
