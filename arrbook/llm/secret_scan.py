"""Detect credentials in documents and distinguish widely copied examples from likely live secrets.

Regex rules produce candidates. Distinct repositories and owners are then counted per value hash across the whole
corpus. A value shared by many owners is an ``example``. Any other value is ``live`` if it looks like a real
credential and a ``placeholder`` if not. Rows are processed with built-in Spark functions only, and a scan
shuffles and stores only hashes of the values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrbook.llm.columns import (
    document_key,
    pack_columns,
    text_or_empty,
    unpack_with_text,
)
from arrbook.llm.hot_keys import salted_join
from arrbook.llm.sieve import split_by_bloom_filter
from arrbook.llm.spans import replace_spans
from arrbook.sources.scratch import materialize

REDACTION_MARKER = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    The value is capture group ``group`` of ``pattern``. It must be a suffix of the match and have at least
    ``min_length`` characters. ``trace`` is a cheaper prefilter regex that occurs in every match with such a value.
    Texts that fail the prefilter are skipped.
    """

    kind: str
    trace: str
    pattern: str
    group: int = 0
    min_length: int = 0


_LONG_TOKEN_PATTERN = r"[\w+/.-]{23}"
_ASSIGNMENT_PATTERN = r"""[:=] *["']?"""
_VENDOR_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ"

# Matches of these rules are always reported, regardless of verdict.
BASE_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN + "[A-Za-z0-9+/_.=-]{8}",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *"""
        + _ASSIGNMENT_PATTERN
        + "([A-Za-z0-9+/_.=-]+)",
        group=1,
        min_length=8,
    ),
    Rule("access", "AKIA", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", _LONG_TOKEN_PATTERN, "[0-9a-f]{32,}"),
)
# Matches of these looser rules are reported only if they are classified as live.
EXTENDED_RULES = (
    Rule(
        "vendor",
        _LONG_TOKEN_PATTERN,
        rf"(?<![\w-])(?:{_VENDOR_PREFIXES})[\w.-]{{19,}}\w",
    ),
    Rule(
        "private_key",
        "PRIVATE KEY-----",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=]++-----END [A-Z ]{0,31}-----",
    ),
    Rule(
        "url_password", "://", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=8
    ),
    # A long mixed-case token with at least three separate runs of digits.
    Rule(
        "opaque",
        _LONG_TOKEN_PATTERN,
        r"(?<![\w+/-])(?=[\w+/-]{32})(?=[\w+/-]*[a-z][A-Z])(?=(?:[A-Za-z_+/-]*+\d++){3})[\w+/-]+=*",
    ),
)
RULES = BASE_RULES + EXTENDED_RULES
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

# Substrings commonly found in placeholder values.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxxx|000000|1234567|abcdefg"
_MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class OwnershipConfig:
    """SQL expressions for a document's repository and owner, and the thresholds that make a value an example.

    By default the repository is ``source`` and the owner is its prefix before the first slash. Nulls are not
    counted, so documents of unknown origin never make a value look widely copied.
    """

    repository: str = "source"
    owner: str = "substring_index(source, '/', 1)"
    example_repositories: int = 5
    example_owners: int = 4


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each row, with spans sorted by start and then by rule.

    A span has ``kind``, ``start`` and ``end`` (code point offsets of the full match, end exclusive), ``verdict``,
    and the number of ``repositories`` and ``owners`` that share its value. Each rule's matches are leftmost and
    non-overlapping, and those with too short a value are dropped. Null and empty texts have no spans. Duplicate
    rows are preserved and do not inflate the counts.
    """
    span = F.struct("start", "rule", "kind", "end", "verdict", "repositories", "owners")
    doc_spans = (
        _classify_candidates(docs, ownership)
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    joined = docs.select("doc_id", document_key()).join(doc_spans, "document", "left")
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace the value of every span found by :func:`scan_secrets` with ``marker`` and update ``n_chars``.

    Overlapping values are merged into one marker. No rows are dropped; clean rows and other columns are unchanged.
    """
    span_window = Window.partitionBy("document").orderBy("value_start", "rule")
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(
        F.col("value_start") >= previous_max_end, F.lit(True)
    ).cast("int")
    runs = (
        _classify_candidates(docs, ownership)
        .withColumn("opens", is_run_start)
        .withColumn("run", F.sum("opens").over(span_window))
    )
    merged_spans = runs.groupBy("document", "run").agg(
        F.min("value_start").alias("start"), F.max("end").alias("end")
    )
    spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    doc_spans = materialize(merged_spans.groupBy("document").agg(spans))
    candidate_docs, clean_docs = split_by_bloom_filter(
        docs.select(pack_columns(*docs.columns), document_key()),
        doc_spans,
        ["document"],
    )
    redacted_text = replace_spans(F.col("row.text"), F.col("spans"), marker)
    return clean_docs.select("row.*").union(
        unpack_with_text(
            candidate_docs.join(doc_spans, "document", "left"), redacted_text
        )
    )


def _classify_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per reported candidate in each document, with its verdict."""
    candidates = materialize(_find_candidates(docs, ownership))
    value_sources = candidates.select("value_hash", "owner", "repository").distinct()
    repo_counts = value_sources.groupBy("value_hash", "owner").agg(
        F.count("repository").alias("repositories")
    )
    value_stats = repo_counts.groupBy("value_hash").agg(
        F.sum("repositories").alias("repositories"), F.count("owner").alias("owners")
    )
    is_example = (F.col("repositories") >= ownership.example_repositories) & (
        F.col("owners") >= ownership.example_owners
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    classified = salted_join(
        _resolve_offsets(candidates), value_stats, "value_hash", "document"
    ).withColumn("verdict", verdict)
    return classified.filter(
        F.col("kind").isin(*BASE_KINDS) | (F.col("verdict") == "live")
    )


def _find_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per match, with the gap length since the rule's previous match.

    Values shorter than the rule's minimum length get a null hash.
    """
    texts = docs.select(
        document_key(),
        F.expr(ownership.repository).cast("string").alias("repository"),
        F.expr(ownership.owner).cast("string").alias("owner"),
        text_or_empty().alias("text"),
    )
    prefilter_columns = {rule.trace: f"has_{rule.kind}" for rule in RULES}
    flagged = texts.withColumns(
        {
            name: F.col("text").rlike(prefilter)
            for prefilter, name in prefilter_columns.items()
        }
    )
    match_arrays = (
        F.when(
            F.col(prefilter_columns[rule.trace]),
            F.regexp_extract_all("text", F.lit(rule.pattern), 0),
        )
        for rule in RULES
    )
    matches_per_rule = F.posexplode_outer(F.array(*match_arrays)).alias(
        "rule", "matches"
    )
    matched = flagged.select("*", matches_per_rule).filter(F.size("matches") > 0)
    parts = F.coalesce(
        *(
            F.when(F.col("rule") == index, _parts(rule))
            for index, rule in enumerate(RULES)
        )
    )
    exploded = matched.select(
        "document",
        "repository",
        "owner",
        "rule",
        F.posexplode_outer(parts).alias("number", "at"),
    )
    value = F.col("at.value")
    min_length = F.lit([rule.min_length for rule in RULES])[F.col("rule")]
    return exploded.filter(value.isNotNull()).select(
        *("document", "repository", "owner", "rule", "number"),
        F.length("at.gap").alias("gap"),
        F.length("at.matches").alias("length"),
        F.length(value).alias("value_length"),
        F.when(F.length(value) >= min_length, F.unhex(F.sha2(value, 256))).alias(
            "value_hash"
        ),
        _looks_live(value).alias("looks_live"),
    )


def _parts(rule: Rule) -> Column:
    """Split the text on a rule's pattern and zip each match with its value and the preceding gap."""
    values = (
        F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
        if rule.group
        else F.col("matches")
    )
    return F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"), "matches", values.alias("value")
    )


def _looks_live(value: Column) -> Column:
    """Check that a value has enough distinct characters, a digit or camel case, and no placeholder substring."""
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        has_enough_distinct_chars
        & value.rlike("[0-9]|[a-z][A-Z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _resolve_offsets(candidates: DataFrame) -> DataFrame:
    """Deduplicate matches per document, convert gaps and lengths to offsets, and drop values that are too short."""
    cumulative_window = Window.partitionBy("document", "rule").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(cumulative_window).cast("int")
    with_offsets = (
        candidates.drop("repository", "owner").distinct().withColumn("end", end)
    )
    return with_offsets.filter(F.col("value_hash").isNotNull()).select(
        *("document", "rule", "value_hash", "looks_live", "end"),
        F.lit([rule.kind for rule in RULES])[F.col("rule")].alias("kind"),
        (F.col("end") - F.col("length")).alias("start"),
        (F.col("end") - F.col("value_length")).alias("value_start"),
    )
