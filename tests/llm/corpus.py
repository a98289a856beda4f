"""Synthetic text and edge cases for the corpus tests."""

import random
import re
from itertools import accumulate

from tests.build import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003space\x1cor\x85next line",
    "İSTANBUL Straße ÉTÉ 😀 漢字かな",
    "nul\0inside",
    "<|endoftext|>",
    "same same same same same same same same same same same same",
]

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


class TextGenerator:
    """Generates sentences of synthetic words with a Zipf-like frequency distribution."""

    def __init__(self, seed, syllables=SYLLABLES, n_words=600):
        self.random = random.Random(seed)
        candidate_words = (
            "".join(self.random.choices(syllables, k=self.random.randint(1, 4)))
            for _ in range(n_words)
        )
        self.vocabulary = list(dict.fromkeys(candidate_words))
        self.weights = list(
            accumulate(1 / (rank + 5) for rank in range(len(self.vocabulary)))
        )

    def words(self, count):
        return self.random.choices(self.vocabulary, cum_weights=self.weights, k=count)

    def text(self, count):
        words = self.words(count)
        return "\n".join(
            " ".join(words[start : start + 12]).capitalize() + "."
            for start in range(0, count, 12)
        )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def make_docs_df(spark, texts):
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts))).coalesce(2)


def collect_by_id(df):
    """Collect the rows sorted by ``doc_id``, asserting that the ids are consecutive from 0."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in rows] == list(range(len(rows)))
    return rows
