"""Synthetic pages with labelled main content in common site layouts, used to train the bundled model.

``python -m ackledger.llm.pages.layouts FILE`` fits that model and writes it to a file.
"""

import random
import sys
from pathlib import Path

from ackledger.llm.pages.dom import ATTRIBUTE_WORDS
from ackledger.llm.pages.extraction import fit_extractor
from ackledger.session import build_session

_TRAINING_PAGES = 6000

_MAIN = ' data-main="yes"'
_OTHER = ' data-main="no"'


def annotated_page(seed: int) -> str:
    """Generate a labelled HTML page in the format that `fit_extractor` expects."""
    return _SyntheticSite(seed).page()


class _SyntheticSite(random.Random):
    """Random page generator with per-site text lengths and rates of semantic tags and descriptive class names."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.semantic, self.telling = self.choice(
            [(1, 1), (1, 0.5), (0.6, 0.9), (0, 1), (0, 0.9), (0, 0)]
        )
        self.article_words, self.other_words = self.choice(
            [2, 8, 30, 80, 200]
        ), self.choice([5, 12, 30, 70])
        if not self.telling:
            self.article_words, self.other_words = self.choice(
                [40, 80, 200]
            ), self.choice([5, 12])

    def page(self) -> str:
        body = (
            self.article()
            + self.maybe(0.4, self.comments())
            + self.maybe(0.3, self.teasers())
        )
        if self.random() < 0.4:
            body = self.part(
                "main", "content word", self.maybe(0.3, self.notice()) + body
            )
        columns = self.sample([body, self.maybe(0.5, self.sidebar())], 2)
        body = self.layout_table(columns) if self.random() < 0.12 else "".join(columns)
        for _ in range(self.choice([0, 0, 1, 2])):
            body = f'<div class="{self.choice(["row", "wrap", "page", "content", "has-sidebar"])}">{body}</div>'
        top_sections = [
            self.maybe(0.5, self.header()),
            self.maybe(0.7, self.menu()),
            self.maybe(0.5, self.notice()),
        ]
        body = (
            "".join(self.sample(top_sections, 3))
            + body
            + self.maybe(0.3, self.notice())
            + self.maybe(0.85, self.footer())
        )
        wrapper = self.choices(["body", "div", "form"], [12, 5, 1])[0]
        return f"<html><head><title>{self.words(6)}</title></head><{wrapper}>{body}</{wrapper}></html>"

    def layout_table(self, columns: list[str]) -> str:
        """Render the columns as table cells, adding one cell that contains only links."""
        columns.insert(self.choice([0, 0, len(columns)]), self.links())
        return f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"

    def maybe(self, probability: float, markup: str) -> str:
        return markup if self.random() < probability else ""

    def several(self, max_count: int, factory) -> str:
        return "".join(factory() for _ in range(self.randint(1, max_count)))

    def words(self, mean_words: int) -> str:
        count = 1 + int(self.expovariate(1 / mean_words))
        return " ".join("lorem-ipsum"[: self.randint(2, 9)] for _ in range(count))

    def part(self, tag: str, word_group: str, inner: str, label_attr: str = "") -> str:
        """Render an element whose tag or class may indicate its role. For in-article boilerplate, one always does."""
        tag = (
            tag
            if self.random() < self.semantic
            else self.choice(["div", "div", "section"])
        )
        is_generic = tag in ("div", "section")
        has_class_hint = self.random() < self.telling * (1 if is_generic else 0.3) or (
            label_attr == _OTHER and is_generic
        )
        class_name = (
            self.choice(ATTRIBUTE_WORDS[word_group].split()) if has_class_hint else "c7"
        )
        if has_class_hint and word_group != "content word":
            class_name += self.maybe(
                0.15, "-" + self.choice(ATTRIBUTE_WORDS["content word"].split())
            )
        return f'<{tag} class="{class_name}"{label_attr}>{inner}</{tag}>'

    def link(self, mean_words: int = 2) -> str:
        return f'<a href="/">{self.words(mean_words)}</a>'

    def prose(self, mean_words: int) -> str:
        tag = self.choice(["b", "em", "span", "a", "a"])
        inline = self.several(
            3,
            lambda: f" <{tag}>{self.words(3)}</{tag}> {self.words(1 + mean_words // 6)}",
        )
        return self.words(mean_words) + self.maybe(0.25, inline)

    def paragraphs(self, max_count: int) -> str:
        return self.several(max_count, lambda: f"<p>{self.prose(self.other_words)}</p>")

    def links(self, mean_words: int = 1) -> str:
        if self.random() < 0.4:
            return self.choice([" | ", "<br>"]).join(
                self.link(mean_words) for _ in range(self.randint(2, 7))
            )
        return (
            f"<ul>{self.several(9, lambda: f'<li>{self.link(mean_words)}</li>')}</ul>"
        )

    def block(self, paragraph_tag: str) -> str:
        text = self.prose(self.article_words)
        cells = self.several(4, lambda: f"<td>{self.words(3)}</td>")
        block_weights = {
            f"<{paragraph_tag}>{text}</{paragraph_tag}>": 30,
            f"<p><b>{text}<br></b></p>": 4,
            f"<h2>{self.words(4)}</h2>": 3,
            f"<ul>{self.several(5, lambda: f'<li>{self.prose(6)}</li>')}</ul>": 2,
            f"<blockquote><p>{text}</p></blockquote>": 1,
            f"<pre><code>{text}</code></pre>": 1,
            f"<table>{self.several(4, lambda: f'<tr>{cells}</tr>')}</table>": 0.7,
            f"<figure><img><figcaption>{self.words(8)}</figcaption></figure>": 0.7,
            f"<p>{self.link(5)}</p>": 0.5,
            f"{text}<br><br>": 1,
        }
        return self.choices(list(block_weights), list(block_weights.values()))[0]

    def insert(self) -> str:
        hidden = f"<div hidden{_OTHER}>{self.paragraphs(1)}</div>"
        factories = [
            self.notice,
            self.notice,
            self.menu,
            self.sidebar,
            self.footer,
            self.form,
            self.comments,
        ]
        return self.maybe(0.9, self.choice(factories)(_OTHER)) or hidden

    def article(self) -> str:
        paragraph_tag = self.choices(["p", "div"], [9, 1])[0]
        max_blocks = self.choice([1, 3, 8, 25] if self.telling else [5, 12, 25])
        blocks = [
            self.block(paragraph_tag)
            for _ in range(self.randint(1 + max_blocks // 3, max_blocks))
        ]
        for _ in range(self.choice([0, 0, 0, 1, 2]) if self.telling else 0):
            blocks.insert(self.randint(0, len(blocks)), self.insert())
        if self.random() < 0.2:
            blocks = [
                f"<section>{''.join(blocks[i : i + 3])}</section>"
                for i in range(0, len(blocks), 3)
            ]
        body = "".join(blocks)
        title = self.maybe(0.85, f"<h1>{self.words(6)}</h1>")
        body = self.maybe(0.25, self.part("div", "content word", body)) or body
        title = self.maybe(0.15, self.part("header", "header word", title)) or title
        if self.random() < 0.06:
            return f"<table><tr><td>{self.links()}</td><td{_MAIN}>{title}{body}</td></tr></table>"
        return self.part("article", "content word", title + body, _MAIN)

    def menu(self, label_attr: str = "") -> str:
        return self.part("nav", "furniture word", self.links(), label_attr)

    def header(self) -> str:
        tag = self.choice(["h1", "h2", "div", "p"])
        title = (
            f"<{tag}>{self.choice([self.link(), self.words(2)])}</{tag}>"
            + self.maybe(0.3, self.paragraphs(1))
        )
        return self.part(
            "header",
            "header word",
            title + self.maybe(0.5, self.menu()) + self.maybe(0.2, self.form()),
        )

    def notice(self, label_attr: str = "") -> str:
        if self.telling and self.random() < 0.2:
            tag = self.choice(["p", "span", "ins"])
            class_name = self.choice(ATTRIBUTE_WORDS["furniture word"].split())
            return f'<{tag} class="{class_name}"{label_attr}>{self.words(self.other_words)}</{tag}>'
        inner = self.choice(
            [self.words(self.other_words), self.paragraphs(2), self.link(8)]
        )
        inner += self.maybe(0.2, f"<button>{self.words(1)}</button>")
        return self.part(
            self.choice(["div", "div", "aside"]), "furniture word", inner, label_attr
        )

    def form(self, label_attr: str = "") -> str:
        fields = self.several(3, lambda: f"<label>{self.words(2)}</label><input>")
        return f"<form{label_attr}>{self.maybe(0.5, self.paragraphs(1))}{fields}<button>{self.words(1)}</button></form>"

    def sidebar(self, label_attr: str = "") -> str:
        def render_widget() -> str:
            inner = self.maybe(0.6, f"<h3>{self.words(2)}</h3>") + self.choice(
                [self.links(5), self.paragraphs(3)]
            )
            return self.maybe(0.5, f"<div>{inner}</div>") or inner

        return self.part(
            "aside", "furniture word", self.several(3, render_widget), label_attr
        )

    def teasers(self) -> str:
        def render_teaser() -> str:
            inner = (
                f"<h3>{self.link(5)}</h3>{self.maybe(0.6, f'<p>{self.words(12)}</p>')}"
            )
            return self.part(
                self.choice(["article", "div"]),
                self.choice(["content word", "furniture word"]),
                inner,
            )

        return self.part(
            self.choice(["aside", "section"]),
            "furniture word",
            self.several(4, render_teaser),
        )

    def comments(self, label_attr: str = "") -> str:
        tag = self.choice(["article", "div", "div", "li"])
        style = self.choice(["plain", "named", "nested"])

        def render_comment() -> str:
            author = self.maybe(
                0.7,
                self.choice([f"<b>{self.words(1)}</b>", f"<div>{self.link(1)}</div>"]),
            )
            text = self.paragraphs(2)
            inner = author + (
                self.part("div", "content word", text) if style == "nested" else text
            )
            if style == "plain":
                return self.choice([inner, f"<{tag}>{inner}</{tag}>"])
            return self.part(tag, "comment word", inner)

        inner = (
            self.maybe(0.6, f"<h3>{self.words(2)}</h3>")
            + self.several(7, render_comment)
            + self.maybe(0.3, self.form())
        )
        return self.part("section", "comment word", inner, label_attr)

    def footer(self, label_attr: str = "") -> str:
        inner = self.choice(
            [self.words(self.other_words), self.paragraphs(2)]
        ) + self.maybe(0.4, self.links())
        return self.part("footer", "furniture word", inner, label_attr)


def write_model(path: str) -> None:
    spark = build_session(settings={"spark.ui.enabled": "false"})
    pages_df = spark.createDataFrame(
        [(annotated_page(seed),) for seed in range(_TRAINING_PAGES)], "html string"
    )
    Path(path).write_text(fit_extractor(pages_df).to_lines(), encoding="utf-8")


if __name__ == "__main__":
    write_model(sys.argv[1])
