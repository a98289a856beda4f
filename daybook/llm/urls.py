"""URL filtering with explicit rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a prior centred on its registered
domain's rate, the domain's on its public suffix's, and the suffix's on the global rate. Prior strengths are
estimated from the data. Hosts with few labelled pages are shrunk towards their domain, while hosts with many
are rated mostly on their own labels. Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.errors import SettingsError
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Second-level labels that form a public suffix with a two-letter country code, as in co.uk.
COUNTRY_SECOND_LEVELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)

# Shared hosting services whose subdomains are independently owned.
SHARED_SUFFIXES = (
    "blogspot.com",
    "github.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "wordpress.com",
)

# Prior strength is a pseudo-count of pages. The default applies when there is too little data to estimate it.
MIN_STRENGTH = 2.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 200.0

_PARENT = {"site": "domain", "domain": "suffix", "suffix": "root"}


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains with the prefix ``path``. Only the path is case-sensitive."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, or empty strings if absent."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return _lowercase_host(host), path


def looks_like_spam(html: Column | str, max_symbol_ratio: float = 0.05) -> Column:
    """Flag pages whose visible text has a high symbol ratio, as a heuristic for crawls without reviewed labels.

    Returns null for a page with no visible text.
    """
    markup_pattern = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w{1,32};"
    # Bind the text to a lambda argument so it is evaluated only once.
    return F.transform(
        F.array(F.regexp_replace(html, markup_pattern, "")),
        lambda text: F.try_divide(
            F.regexp_count(text, F.lit("[#*$%|!]")), F.length(F.trim(text))
        )
        > max_symbol_ratio,
    )[0]


def host_reputation(
    labels_df: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = SHARED_SUFFIXES,
) -> DataFrame:
    """Estimate each site's bad-page rate from ``labels_df`` (``host``, and a boolean ``bad``, null if unlabelled).

    A ``site`` is a host without user info, port or trailing dot. Returns ``site``, its ``n_labelled`` page count,
    the posterior mean ``bad_rate``, and ``bad_rate_bound``, an approximate one-sided Wilson lower bound at the
    given ``confidence``. An unlabelled site gets its domain's rate, and with no labels at all every rate is 0.5.
    ``suffixes`` lists two-label public suffixes in addition to country-code ones such as ``co.uk``.
    """
    if not 0.5 <= confidence < 1:
        raise SettingsError("confidence must be at least 0.5 and below 1")
    sites_df = labels_df.groupBy(_normalize_host("host").alias("site")).agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("bad")
    )
    domain, suffix = _domain_and_suffix(F.col("site"), suffixes)
    level_df = sites_df.withColumns(
        {"domain": domain, "suffix": suffix, "root": F.lit("")}
    )

    # Bottom-up pass: limit each child's contribution to about its prior strength, so that one very large host
    # cannot dominate its domain.
    levels = []
    for level_name, parent_col in _PARENT.items():
        level_df = materialize(level_df, f"{level_name}-outcomes")
        strength = _prior_strength(level_df, parent_col)
        discount = (strength + 1) / (strength + F.col("n"))
        level_df = level_df.withColumns(
            {"passed_n": discount * F.col("n"), "passed_bad": discount * F.col("bad")}
        )
        levels.append((level_df, parent_col, strength))
        ancestor_cols = list(_PARENT.values())[len(levels) - 1 :]
        level_df = level_df.groupBy(*ancestor_cols).agg(
            F.sum("passed_n").alias("n"), F.sum("passed_bad").alias("bad")
        )

    # Top-down pass: exclude each child's own contribution from its prior to avoid double-counting pages.
    posterior_df = level_df.withColumns(
        {"alpha": F.col("bad") + 1, "weight": F.col("n") + 2}
    )
    for level_df, parent_col, strength in reversed(levels):
        prior_mean = (F.col("alpha") - F.col("passed_bad")) / (
            F.col("weight") - F.col("passed_n")
        )
        posterior_df = lookup_join(
            level_df, posterior_df.select(parent_col, "alpha", "weight"), [parent_col]
        ).withColumns(
            {
                "alpha": strength * prior_mean + F.col("bad"),
                "weight": strength + F.col("n"),
            }
        )
    rate = F.col("alpha") / F.col("weight")
    bound = _lower_bound(rate, F.col("weight") + 1, NormalDist().inv_cdf(confidence))
    return posterior_df.select("site", "n", rate, bound).toDF(
        "site", "n_labelled", "bad_rate", "bad_rate_bound"
    )


def judge_urls(
    pages_df: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
) -> DataFrame:
    """Mark each row of ``pages_df`` (``page_id``, ``url``) as allowed or blocked, given the nullable label ``is_bad``.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule``, the ``verdict`` and the metrics from
    :func:`host_reputation`. The longest rule takes precedence, with ties going to block rules. If no rule matches,
    a page is blocked when its host's lower bound exceeds ``max_bad_rate``. URLs that are null or have no host
    have no reputation and are allowed. Duplicate rows are each evaluated and counted.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise SettingsError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path = host_and_path("url")
    parsed_df = materialize(
        pages_df.select(
            "page_id", host.alias("host"), path.alias("path"), is_bad.alias("bad")
        ),
        "urls",
    )
    reputation_df = host_reputation(parsed_df.filter(F.col("host") != ""), confidence)
    scored_df = lookup_join(
        parsed_df.withColumns(
            {"site": _normalize_host("host"), "fit": _best_rule(rules)}
        ),
        reputation_df,
        ["site"],
    )
    fallback_verdict = F.when(F.col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("fit.verdict", fallback_verdict).alias("verdict")
    return scored_df.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict,
        "n_labelled",
        "bad_rate",
        "bad_rate_bound",
    )


def _best_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(_lowercase_host(F.lit(f".{rule.host}")))
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _normalize_host(host_col: str) -> Column:
    return F.regexp_replace(
        F.substring_index(host_col, "@", -1), r"\.?(:[0-9]*+)?\z", ""
    )


def _domain_and_suffix(site: Column, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """Extract the registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    tld, last_two, last_three = (
        F.substring_index(site, ".", -count) for count in (1, 2, 3)
    )
    is_ip = site.rlike(r"\A(\[|[0-9.]++\z)")
    has_two_label_suffix = last_two.isin(list(suffixes)) | last_two.rlike(
        rf"\A({'|'.join(COUNTRY_SECOND_LEVELS)})\.[a-z]{{2}}\z"
    )
    domain = (
        F.when(is_ip, site).when(has_two_label_suffix, last_three).otherwise(last_two)
    )
    return domain, F.when(is_ip, "").when(has_two_label_suffix, last_two).otherwise(tld)


def _prior_strength(children_df: DataFrame, parent_col: str) -> float:
    """Estimate the beta prior's strength from the overdispersion among children of the same parent.

    Uses the ANOVA estimator of the intraclass correlation between two pages of the same child, which is
    ``1 / (strength + 1)`` under a beta-binomial model.
    """
    n = F.col("n").cast("double")
    n_bad = F.col("bad").cast("double")
    parent_stats_df = (
        children_df.filter(n > 0)
        .groupBy(parent_col)
        .agg(
            F.count("*").alias("size"),
            F.sum(n).alias("n"),
            F.sum(n_bad).alias("bad"),
            F.sum(n * n).alias("n_squares"),
            F.sum(n_bad * n_bad / n).alias("explained"),
        )
    )
    anova = (
        parent_stats_df.filter(F.col("size") > 1)
        .agg(
            F.try_divide(
                F.sum(F.col("explained") - n_bad * n_bad / n), F.sum(F.col("size") - 1)
            ).alias("between"),
            F.try_divide(
                F.sum(n_bad - F.col("explained")), F.sum(n - F.col("size"))
            ).alias("within"),
            F.try_divide(
                F.sum(n - F.col("n_squares") / n), F.sum(F.col("size") - 1)
            ).alias("typical_n"),
        )
        .first()
    )
    if anova.within is None:
        return DEFAULT_STRENGTH
    if anova.between <= anova.within:
        return MAX_STRENGTH
    return min(
        max(
            anova.typical_n * anova.within / (anova.between - anova.within),
            MIN_STRENGTH,
        ),
        MAX_STRENGTH,
    )


def _lower_bound(rate: Column, n: Column, z: float) -> Column:
    margin = z * F.sqrt(
        F.greatest(rate * (1 - rate), F.lit(0.0)) / n + z * z / (4 * n * n)
    )
    return F.greatest((rate + z * z / (2 * n) - margin) / (1 + z * z / n), F.lit(0.0))
