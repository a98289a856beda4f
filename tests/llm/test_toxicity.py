"""Test text normalization, term matching and lexicon fitting. The insults and obfuscations are synthetic test data."""

import pytest

from daybook.llm import toxicity
from daybook.llm.toxicity import Lexicon
from tests.build import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, make_docs_df

LABELS_SCHEMA = "doc_id bigint, toxic int"

OBFUSCATED_TEXTS = [
    "you IDIOT!!",
    "you 1d10t!",
    "what a l0$3r",
    "what a 1oser",
    "such \u0455\u0441um",
    "ｓｔｕｐｉｄ",
    "𝐦𝐨𝐫𝐨𝐧𝐬",
    "stúpïd",
    "stu\u200bpid",
    "sh!t",
    "trash$$$",
    "just shut,\n up",
    "the trash can wait, you trash",
]
BENIGN_TEXTS = [
    "take out the trash",
    "a Trash  can",
    "an oxymoron",
    "pond-scum",
    "call 5717 or 10532",
    "scumble",
]
BENIGN_TEXTS += EDGE_CASE_TEXTS

# Maps each language to the syllables used to generate benign words and a single insult.
LANGUAGES = {
    "en": ("the ing and ow er ly ut ish", "idiot"),
    "de": ("ge ung sch ein ber keit ü zu", "trottel"),
    "es": ("la ción que os do ña mi ar", "estúpido"),
    "fr": ("le eau ment ou é ais de oi", "abruti"),
}


def test_matches_obfuscated_terms_and_skips_exceptions(spark):
    rows = collect_by_id(
        toxicity.score_toxicity(make_docs_df(spark, OBFUSCATED_TEXTS + BENIGN_TEXTS))
    )
    assert [row.n_matches for row in rows] == [1] * len(OBFUSCATED_TEXTS) + [0] * len(
        BENIGN_TEXTS
    )
    assert [row.score > 0.5 for row in rows] == [True] * len(OBFUSCATED_TEXTS) + [
        False
    ] * len(BENIGN_TEXTS)
    assert all(0 < row.score < 1 for row in rows)


def test_density_matches_hand_computed_values(spark):
    lexicon = Lexicon(
        {"grok*": 1.0, "grokker": 4.0, "zub": 2.0}, exceptions=["zub tree"]
    )
    texts = ["grokker groks", "zub zub zub tree", "fine " * 200_000 + "zub"]
    densities = [
        row.density
        for row in collect_by_id(
            toxicity.score_toxicity(make_docs_df(spark, texts), lexicon)
        )
    ]
    assert densities == pytest.approx([5 / 0.52, 4 / 0.54, 2 / 2000.51])


def test_learns_new_terms_without_overfitting_to_near_duplicates(spark):
    generator = TextGenerator(8)
    insults = [
        f"{stem}{suffix}"
        for stem in ("zorx", "qüal")
        for suffix in ("a", "en", "ix", "ot")
    ]
    texts, true_labels = [], []
    for _ in range(600):
        words = generator.words(generator.random.randint(20, 300))
        true_labels.append(int(generator.random.random() < 0.15))
        for _ in range(true_labels[-1] * (2 + len(words) // 100)):
            words.insert(
                generator.random.randrange(len(words)), generator.random.choice(insults)
            )
        texts.append(" ".join(words))
    duplicated_text = f"zorxa zorxen bystander {generator.text(300)}"
    texts += [f"{duplicated_text} {index}" for index in range(200)]
    label_rows = [
        *list(enumerate(true_labels))[:400],
        *((600 + n, 1) for n in range(200)),
        (None, 1),
        (1, None),
        (5000, 1),
    ]

    docs_df = make_docs_df(spark, texts)
    lexicon = toxicity.fit_lexicon(docs_df, make_df(spark, LABELS_SCHEMA, label_rows))
    assert "bystander" not in lexicon.weights
    assert [
        int(row.score >= 0.3)
        for row in collect_by_id(toxicity.score_toxicity(docs_df, lexicon))[400:600]
    ] == true_labels[400:]


def test_learns_insult_despite_isolated_mentions_in_long_clean_texts(spark):
    generator = TextGenerator(9)
    toxic_texts = [
        f"{generator.text(30)} zorx {generator.text(30)} zorx" for _ in range(30)
    ]
    quoting_texts = [f"{generator.text(3000)} zorx" for _ in range(60)]
    texts = toxic_texts + quoting_texts + [generator.text(60) for _ in range(150)]
    true_labels = [int(text in toxic_texts) for text in texts]

    docs_df = make_docs_df(spark, texts)
    lexicon = toxicity.fit_lexicon(
        docs_df, make_df(spark, LABELS_SCHEMA, list(enumerate(true_labels))[::2])
    )
    assert "zorx" in lexicon.weights
    assert [
        int(row.score >= 0.3)
        for row in collect_by_id(toxicity.score_toxicity(docs_df, lexicon))[1::2]
    ] == true_labels[1::2]


def test_scores_are_stable_across_text_lengths_in_each_language(spark):
    languages = [
        (TextGenerator(10, syllables.split()), insult)
        for syllables, insult in LANGUAGES.values()
    ]

    def generate_text(generator, insult, n_words, toxic):
        """Generate text with one insult per 50 words if toxic, or one per 2,000 words otherwise."""
        words = generator.words(n_words)
        interval = 50 if toxic else 2000
        return " ".join(
            word if position % interval else insult
            for position, word in enumerate(words, 1)
        )

    examples = [
        (generate_text(*language, 100, toxic), toxic)
        for language in languages
        for toxic in [1, 0, 0, 0] * 20
    ]
    texts, true_labels = zip(*examples)
    lexicon = toxicity.fit_lexicon(
        make_docs_df(spark, texts),
        make_df(spark, LABELS_SCHEMA, list(enumerate(true_labels))),
    )

    lengths = (1000, 5000, 50_000)
    for toxic in (1, 0):
        docs_df = make_docs_df(
            spark,
            [
                generate_text(*language, n_words, toxic)
                for language in languages
                for n_words in lengths
            ],
        )
        scores = [
            row.score
            for row in collect_by_id(toxicity.score_toxicity(docs_df, lexicon))
        ]
        assert [int(score >= 0.3) for score in scores] == [toxic] * len(scores)
        assert scores[2::3] == pytest.approx(scores[::3], abs=0.02)


def test_fit_without_labels_returns_default_lexicon(spark):
    lexicon = toxicity.fit_lexicon(
        make_docs_df(spark, EDGE_CASE_TEXTS), make_df(spark, LABELS_SCHEMA, [])
    )
    assert lexicon.weights == pytest.approx(Lexicon().weights)
    assert (lexicon.intercept, lexicon.slope) == (Lexicon().intercept, Lexicon().slope)
