"""Secret scanning with built-in SQL functions, using owner counts to distinguish live credentials from examples.

An example key from documentation appears under many unrelated owners, while a leaked key appears only under its own.
Each candidate is therefore hashed and counted across the corpus. Intermediate tables store hashes, never secrets.
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    lit,
    log2,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
)

from hubbub.llm import spans
from hubbub.llm.documents import keyed_rows, row_fingerprint, join_findings
from hubbub.operators.skew import broadcast_if_small, lookup_join
from hubbub.sources.folders import materialize, scratch_scope

REDACTION_MARKER = "[SECRET]"
MIN_ENTROPY_BITS = 2.5


class SecretRule(NamedTuple):
    """Regex rule in which `secret` follows the prefix `lead`. `certain` matches are reported regardless of owners."""

    kind: str
    lead: str
    secret: str
    min_length: int
    certain: bool = False


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        r"[\w+/.=-]+",
        12,
        True,
    ),
    SecretRule("access", "", r"AKIA[A-Z0-9]+", 18, True),
    SecretRule("hex", "", r"[0-9a-f]{16,}+", 16, True),
    SecretRule(
        "vendor",
        "",
        r"(?<!\w)(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|npm_)[\w-]++",
        24,
    ),
    SecretRule("jwt", "", r"eyJ(?<![\w-]...)[\w-]++\.[\w-]++\.[\w-]++", 40),
    SecretRule(
        "pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", r"[A-Za-z0-9+/=\s]++", 40
    ),
    SecretRule("url", r"://[^\s:/@]++:", r"[^\s/@]++(?=@)", 8),
    SecretRule("bearer", r"Bearer ++", r"(?=[A-Za-z_.~+/-]*+[0-9])[\w.~+/=-]++", 16),
    SecretRule(
        "opaque",
        "",
        r"(?<![A-Za-z0-9+])(?=[A-Za-z+]*+[0-9])(?=[0-9+]*+[A-Za-z])[A-Za-z0-9+]{24,}+={0,2}",
        24,
    ),
)

# Every match of these rules contains one of the listed substrings, which are much cheaper to check than the regex.
_PREFILTER_SUBSTRINGS = {
    "assign": (":", "="),
    "access": ("AKIA",),
    "vendor": ("_", "glpat-", "xox", "AIza"),
    "jwt": ("eyJ",),
    "pem": ("-----BEGIN ",),
    "url": ("://",),
    "bearer": ("Bearer ",),
}

_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{6}|0{8}|12345678"


def _find_candidates(rule: SecretRule) -> Column:
    def to_candidate(match: Column) -> Column:
        secret = (
            regexp_replace(match["value"], f"^{rule.lead}", "")
            if rule.lead
            else match["value"]
        )
        return struct(
            lit(rule.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            lit(rule.certain).alias("certain"),
            secret.alias("secret"),
        )

    text = col("text")
    if rule.kind in _PREFILTER_SUBSTRINGS:
        text = when(
            reduce(operator.or_, map(text.contains, _PREFILTER_SUBSTRINGS[rule.kind])),
            text,
        )
    candidates = transform(
        spans.find_spans(text, rule.lead + rule.secret), to_candidate
    )
    return F.filter(
        candidates, lambda candidate: F.length(candidate["secret"]) >= rule.min_length
    )


def _is_likely_real_secret(secret: Column) -> Column:
    """Return whether the value has enough Shannon entropy to look generated and matches no placeholder pattern."""
    char_freqs = transform(
        array_distinct(split(secret, "")),
        lambda char: 1 - F.length(replace(secret, char)) / F.length(secret),
    )
    entropy = aggregate(char_freqs, lit(0.0), lambda acc, freq: acc - freq * log2(freq))
    return (entropy >= MIN_ENTROPY_BITS) & ~secret.rlike(_PLACEHOLDER_PATTERN)


def classify_candidates(
    docs: DataFrame,
    repository: Column | None = None,
    owner: Column | None = None,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return one row per candidate secret and repository, with owner and repository counts and a ``verdict``.

    A candidate is an ``example`` if it appears under at least `example_owners` owners, or in at least
    `example_repositories` repositories across multiple owners. Otherwise it is ``live`` if it looks generated and a
    ``placeholder`` if not. `repository` defaults to the ``source`` column, and `owner` to the part of the repository
    before the first slash. Null counts as a distinct owner or repository.
    """
    repository = col("source") if repository is None else repository
    owner = substring_index(repository, "/", 1) if owner is None else owner
    keyed_df = docs.select(
        row_fingerprint(),
        "doc_id",
        repository.alias("repository"),
        owner.alias("owner"),
        "text",
    )
    matches = keyed_df.select(
        *keyed_df.columns[:-1], inline(concat(*map(_find_candidates, SECRET_RULES)))
    )
    hashed_df = matches.withColumns(
        {
            "secret_start": col("end") - F.length("secret"),
            "fingerprint": unhex(sha2("secret", 256)),
            "looks_live": _is_likely_real_secret(col("secret")),
        }
    )
    candidates = materialize(hashed_df.drop("secret").distinct())

    by_owner = (
        candidates.select("fingerprint", "owner", "repository")
        .distinct()
        .groupBy("fingerprint", "owner")
    )
    ownership_counts = (
        by_owner.count()
        .groupBy("fingerprint")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    is_example = expr(
        f"n_owners >= {example_owners} OR n_owners > 1 AND n_repositories >= {example_repositories}"
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    joined_df = lookup_join(
        candidates, materialize(ownership_counts), ["fingerprint"], rereadable=True
    )
    return joined_df.withColumn("verdict", verdict).drop("looks_live")


def _find_secret_spans(
    docs: DataFrame, keep_examples: bool = False, **options
) -> DataFrame:
    should_report = expr(
        "verdict = 'live' OR certain" + " AND verdict <> 'example'" * keep_examples
    )
    span = struct(
        "kind",
        "start",
        "end",
        "secret_start",
        "certain",
        "verdict",
        "n_owners",
        "n_repositories",
    )
    with scratch_scope():
        spans_df = (
            classify_candidates(docs, **options)
            .filter(should_report)
            .select("key", span.alias("span"))
            .distinct()
        )
        findings = spans_df.groupBy("key").agg(collect_list("span").alias("secrets"))
        return materialize(
            findings.withColumn("secrets", spans.drop_covered(col("secrets"))),
            lasting=True,
        )


def find_secrets(docs: DataFrame, keep_examples: bool = False, **options) -> DataFrame:
    """Add ``secrets``, the detected spans sorted by start offset. `options` are passed to `classify_candidates`.

    All matches of `certain` rules are reported, except examples when `keep_examples` is set. Other candidates are
    reported if they are live and not contained in another span. The full text is scanned, regardless of length.

    Null and empty texts have no secrets. All rows are preserved, including those with null ids. Duplicate rows get
    identical results and do not inflate owner or repository counts. An existing ``secrets`` column is replaced, and
    empty input produces empty output.
    """
    return join_findings(
        docs, _find_secret_spans(docs, keep_examples, **options), "secrets"
    )


def redact_secrets(
    docs: DataFrame,
    marker: str = REDACTION_MARKER,
    length: str | None = None,
    **options,
) -> DataFrame:
    """Replace each secret in ``text`` with `marker`, detecting secrets as `find_secrets` does with `options`.

    A secret's prefix, such as the variable name in an assignment, is preserved. So are all rows, null texts and other
    columns, regardless of name, except that the column named by `length` is recomputed for redacted texts.
    """
    joined_df = keyed_rows(docs).join(
        broadcast_if_small(_find_secret_spans(docs, **options)), "key", "left"
    )
    secrets = transform(
        "secrets", lambda span: span.withField("start", span["secret_start"])
    )
    redacted_df = joined_df.withColumn(
        "text", spans.replace(col("row.text"), secrets, lambda _: lit(marker))
    )
    row = col("row").withField("text", col("text"))
    if length in docs.columns:
        row = row.withField(
            length,
            when(col("secrets").isNull(), col("row")[length]).otherwise(
                F.length("text")
            ),
        )
    return redacted_df.select(row.alias("row")).select("row.*")
