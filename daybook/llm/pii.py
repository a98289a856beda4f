"""Detect and redact personally identifiable information (PII) using weak supervision.

Regexes extract candidate spans, and four labelers vote on each based on its format, its checksum, gazetteers and
the preceding context. Expectation-maximisation estimates each labeler's accuracy from the whole corpus. The
resulting soft labels train a logistic span classifier, which also uses a span's kind and shape as features and
can therefore classify spans on which all labelers abstain.

All text processing uses built-in DataFrame functions. A document's spans are stored in a single array on its
row, and only vote pattern counts are collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.documents import ROW_KEY, text_hash
from daybook.llm.label_model import LabelModel
from daybook.llm.logistic import fit_logistic, logit
from daybook.llm.pii_kinds import NON_PII_CUES, KINDS, PiiKind
from daybook.sources.scratch import materialize

LABELERS = ("form", "checksum", "gazetteer", "context")
PRIOR = LabelModel.assumed(
    len(LABELERS), prevalence=0.4, sensitivity=0.9, specificity=0.85
)

# Boolean features used only by the classifier: the value is long, contains a letter, or contains a separator.
_SHAPES = (r"(?s).{16}", r"\p{L}", r"[ ().-]")

_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted label model and the coefficients of the logistic classifier trained on its soft labels."""

    labelers: LabelModel
    coefficients: np.ndarray

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII."""
        terms = F.zip_with(
            _extract_features(candidate),
            F.lit(self.coefficients.tolist()),
            lambda x, weight: x * weight,
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )


def find_pii(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and PII ``spans``, using a classifier fitted on all of ``docs``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the same offsets in UTF-8 bytes,
    and a ``probability``. Spans are sorted in the order of :data:`~daybook.llm.pii_kinds.KINDS`, then by start.
    Email addresses are ``certain``, as are IP addresses, cards and phone numbers that pass validation: they
    are always reported, even when they overlap. Spans of other kinds are included if they reach
    ``min_probability`` and do not overlap a ``certain`` span. Null and empty texts have no spans.
    """
    candidates = materialize(find_candidates(docs), "pii-candidates")
    spans = _select_spans(
        F.col("candidates"), fit_classifier(candidates), min_probability
    )
    return candidates.select(*ROW_KEY, spans.alias("spans"))


def redact(
    docs: DataFrame,
    min_probability: float = 0.5,
    classifier: SpanClassifier | None = None,
) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. Null texts and texts without spans are left
    unchanged. If there is an ``n_chars`` column, it is updated for rows whose text changes.

    Texts are never shuffled or copied. They are read twice, or once if a fitted ``classifier`` is given.
    """
    classifier = classifier or fit_classifier(find_candidates(docs))
    doc = F.col("doc")
    text = F.col("doc.text").cast("string")

    def replace_text(masked_text: Column) -> Column:
        updated_doc = doc.withField("text", masked_text)
        if "n_chars" not in docs.columns:
            return updated_doc
        return updated_doc.withField(
            "n_chars", F.length(masked_text).cast(docs.schema["n_chars"].dataType)
        )

    def redact_doc(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, _let(_mask_spans(text, spans), replace_text)
        ).otherwise(doc)

    rows = F.transform(
        F.array(_select_spans(_extract_candidates(text), classifier, min_probability)),
        redact_doc,
    )
    return docs.select(F.struct("*").alias("doc")).select(F.inline(rows))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return each row's ``candidates`` with their offsets, labeler votes and shape features."""
    return docs.select(
        "doc_id",
        text_hash(),
        _extract_candidates(F.col("text").cast("string")).alias("candidates"),
    )


def fit_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit the label model and classifier on the output of :func:`find_candidates`. Duplicate values count once.

    At most one row per combination of kind, vote pattern and shape is collected to the driver.
    """
    spans = candidates.select(F.explode("candidates").alias("span"))
    patterns = spans.groupBy(
        _extract_features(F.col("span")).alias("features"), "span.votes"
    )
    rows = sorted(
        patterns.agg(F.count_distinct("span.value_hash").alias("n")).collect()
    )
    votes = np.array([row.votes for row in rows]).reshape(-1, len(LABELERS))
    # Candidates on which all labelers abstain are unlabeled, so give them zero weight.
    counts = np.array([row.n for row in rows]) * votes.any(axis=1)
    label_model = PRIOR.fitted(votes, counts)

    prior = np.concatenate(
        [
            np.full(len(KINDS), logit(PRIOR.prevalence)),
            *label_model.evidence,
            np.zeros(len(_SHAPES)),
        ]
    )
    features = np.array([row.features for row in rows]).reshape(-1, len(prior))
    return SpanClassifier(
        label_model, fit_logistic(features, label_model.posterior(votes), counts, prior)
    )


def _extract_candidates(text: Column) -> Column:
    hints = sorted({kind.hint for kind in KINDS})

    def find_all_matches(has_hint: Column) -> Column:
        matches_by_kind = (
            F.when(has_hint[hints.index(kind.hint)], _find_matches(text, kind))
            for kind in KINDS
        )
        return F.flatten(F.array_compact(F.array(*matches_by_kind)))

    return F.transform(
        _let(F.array(*map(text.rlike, hints)), find_all_matches), _label_match
    )


def _select_spans(
    candidates: Column, classifier: SpanClassifier, min_probability: float
) -> Column:
    kind_names = F.lit([kind.name for kind in KINDS])
    needs_check = F.lit([kind.certain for kind in KINDS])

    def is_accepted(span: Column) -> Column:
        return span["certain"] | (
            ~needs_check[span["kind"]] & (span["probability"] >= min_probability)
        )

    def format_span(span: Column) -> Column:
        return span.withField("kind", kind_names[span["kind"]]).dropFields(
            "votes", "shape", "value_hash"
        )

    scored = F.transform(
        candidates,
        lambda span: span.withField("probability", classifier.probability(span)),
    )
    return F.transform(
        F.sort_array(_drop_overlapping_spans(F.filter(scored, is_accepted))),
        format_span,
    )


def _find_matches(text: Column, kind: PiiKind) -> Column:
    """Find the matches of one PII kind, deriving offsets from the lengths of the matches and the gaps between them."""

    def add_offsets(pairs: Column) -> Column:
        def end_offsets(length_fn: Callable) -> Column:
            sizes = F.transform(
                pairs, lambda pair: length_fn(pair["gap"]) + length_fn(pair["value"])
            )
            return _prefix_scan(sizes, lambda a, b: a + b)

        return F.transform(
            F.arrays_zip(
                pairs.alias("pair"),
                end_offsets(F.length).alias("end"),
                end_offsets(F.octet_length).alias("byte_end"),
            ),
            lambda match: F.struct(
                F.lit(KINDS.index(kind)).alias("kind"),
                match["pair"]["value"].alias("value"),
                F.right(match["pair"]["gap"], F.lit(_CONTEXT_CHARS)).alias("before"),
                match["end"].alias("end"),
                match["byte_end"].alias("byte_end"),
            ),
        )

    def build_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern), 1, F.size(values))
        pairs = F.zip_with(
            gaps,
            values,
            lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")),
        )
        return F.when(F.size(values) > 0, _let(pairs, add_offsets))

    return _let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), build_matches)


def _label_match(match: Column) -> Column:
    value = match["value"]
    left_context = match["before"]

    def apply_rule(field: str, evaluate: Callable) -> Column:
        """Apply ``evaluate`` to the ``field`` attribute of the match's kind, or return null if it is unset."""
        rules = ((index, getattr(kind, field)) for index, kind in enumerate(KINDS))
        return F.coalesce(
            *(
                F.when(match["kind"] == index, evaluate(rule))
                for index, rule in rules
                if rule
            )
        )

    def is_preceded_by(cues: str) -> Column:
        return left_context.rlike(
            rf"(?iU)(?<!\p{{L}}){cues}\W+(?:\p{{Ll}}+\W+){{0,2}}\z"
        )

    is_valid = apply_rule("check", lambda check: check(value))
    votes = {
        "form": apply_rule("form", lambda form: value.rlike(rf"\A(?:{form})\z")),
        "checksum": is_valid,
        "gazetteer": F.when(apply_rule("harmless", value.rlike), False).when(
            apply_rule("listed", value.rlike), True
        ),
        "context": F.when(is_preceded_by(NON_PII_CUES), False).when(
            apply_rule("cues", is_preceded_by), True
        ),
    }
    return F.struct(
        match["kind"].alias("kind"),
        (match["end"] - F.length(value)).alias("start"),
        match["end"].alias("end"),
        (match["byte_end"] - F.octet_length(value)).alias("byte_start"),
        match["byte_end"].alias("byte_end"),
        (
            F.isnotnull(apply_rule("certain", F.lit))
            & F.coalesce(is_valid, F.lit(True))
        ).alias("certain"),
        F.array(
            *(
                F.coalesce(2 * votes[name].cast("int") - 1, F.lit(0))
                for name in LABELERS
            )
        ).alias("votes"),
        F.array(*map(value.rlike, _SHAPES)).alias("shape"),
        F.xxhash64(value).alias("value_hash"),
    )


def _extract_features(candidate: Column) -> Column:
    """Build a binary feature vector from the one-hot kind, positive votes, negative votes and shape."""
    return F.concat(
        F.transform(
            F.sequence(F.lit(0), F.lit(len(KINDS) - 1)),
            lambda kind: kind == candidate["kind"],
        ),
        F.transform(candidate["votes"], lambda vote: vote > 0),
        F.transform(candidate["votes"], lambda vote: vote < 0),
        candidate["shape"],
    ).cast("array<int>")


def _drop_overlapping_spans(spans: Column) -> Column:
    """Drop uncertain spans that overlap a ``certain`` span, using a sweep line to avoid pairwise comparisons.

    ``certain`` spans are sorted by their start and the others by their end, so an uncertain span overlaps if and
    only if a ``certain`` span earlier in that order extends past its start.
    """

    def to_event(span: Column) -> Column:
        position = F.when(span["certain"], span["start"]).otherwise(span["end"])
        return F.struct(
            position.alias("place"),
            span["certain"].alias("certain"),
            span.alias("span"),
        )

    def sweep(ordered: Column) -> Column:
        max_ends = _prefix_scan(
            F.transform(
                ordered, lambda span: F.when(span["certain"], span["end"]).otherwise(0)
            ),
            F.greatest,
        )
        return F.zip_with(
            ordered,
            max_ends,
            lambda span, end: F.when(span["certain"] | (end <= span["start"]), span),
        )

    return F.array_compact(
        _let(F.sort_array(F.transform(spans, to_event))["span"], sweep)
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slices by byte offset, as each code point slice would rescan from the start."""

    def splice(content: Column, ordered: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            gap_end = F.coalesce(span["start"], F.length(content))
            gap = F.substring(content, prev_end + 1, gap_end - prev_end).cast("string")
            return F.when(
                gap_end >= prev_end,
                F.concat_ws(
                    "", gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
                ),
            )

        # There is one more end offset than there are spans. It is zipped with null and yields the trailing text.
        return F.array_join(
            F.zip_with(
                ordered,
                F.array_prepend(_prefix_scan(ordered["end"], F.greatest), 0),
                build_segment,
            ),
            "",
        )

    def to_byte_range(span: Column) -> Column:
        return F.struct(
            span["byte_start"].alias("start"),
            span["byte_end"].alias("end"),
            span["kind"].alias("kind"),
        )

    byte_ranges = F.sort_array(F.transform(spans, to_byte_range))
    return _let(
        text.cast("binary"),
        lambda content: _let(byte_ranges, lambda ordered: splice(content, ordered)),
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of an array of non-negative integers in O(log n) doubling steps."""

    def step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, index: combine(
                x, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, step
        )

    return _let(numbers, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
