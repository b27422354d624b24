"""Made-up texts and brute-force helpers shared by the tests of the text operators."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def sentence(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" + rng.choice(["", "", "", ".", ",\n"]) for _ in range(n))


def odd_texts(seed: int = 1) -> list[str | None]:
    """Null, empty and blank texts, other scripts, controls, repeats and one long text."""
    rng = random.Random(seed)
    fixed = [
        None, "", " ", "\n \t\n", "a", "a b", "one  two\n three\x0b four", "ÉTÉ été ß İ 日本語　テキスト", "x\x1cy \x85 z\xa0q",
        "same line\nsame line\nsame line\n\n", "aaaa " * 300, "don't we'll 's <|endoftext|> </s>", "🙂 é́ À",
        "# $ % & | < > * #", "no newline at end\nlast", "1234 5678",
    ]
    return fixed + [sentence(rng, n) for n in (5, 12, 13, 19, 20, 60, 300)] + [sentence(rng, 30_000)]


def documents(spark, texts, extra_column: bool = True, **columns):
    """A documents table of ``texts``, with a column whose name clashes with results."""
    n = len(texts)
    langs, sources = columns.get("lang", ["en"] * n), columns.get("source", ["s"] * n)
    ids = columns.get("doc_id", range(n))
    rows = [(i, t, lang, s, len(t or ""), True) for i, t, lang, s in zip(ids, texts, langs, sources, strict=True)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, kept boolean")
