"""Discover recurring topics in high-risk accounts' tickets that the agent-assigned themes do not cover.

1. Select seeds: unigrams and bigrams that are significantly overrepresented among high-risk accounts.
2. Expand each seed to the longest phrase, with no length limit, that most of those accounts share.
3. Where phrases overlap in a clause, keep the one with the highest evidence. A fragment such as "error", or a
   topic with a filler prefix such as "I wonder about", thus loses the mentions that made it significant.
4. Report as topics the phrases that are still associated with risk and that no theme covers.

Evidence is based on distinct accounts, so one account's ticket volume or email footer cannot create a topic.
"""

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrbook.functions.frames import union_by_name
from arrbook.functions.numbers import safe_divide, total
from arrbook.functions.text import split_clauses, words
from arrbook.operators.lookups import lookup_join, split_by_hot_keys
from arrbook.sources.scratch import materialize

HIGH_RISK_SCORE = 30
MIN_ACCOUNTS = 3

_MIN_VOTE_SHARE = 0.6
_COVERAGE_THRESHOLD = 0.5
_QUOTED_LINE_PATTERN = r"(?m)^\s*>.*$"

# Exploded seeds are many times larger than their source files, so partitions are sized by character and row counts.
_CHARACTERS_PER_TASK = 4_000_000
_USES_PER_TASK = 200_000


def discover_topics(
    scored: DataFrame,
    tickets: DataFrame,
    messages: DataFrame | None = None,
    min_score: float = HIGH_RISK_SCORE,
    min_accounts: int = MIN_ACCOUNTS,
) -> DataFrame:
    """Return topics raised by at least ``min_accounts`` high-risk accounts in tickets or follow-up ``messages``.

    ``lift`` is the high-risk share of a topic's tickets divided by that of all texts, and is always above 1.
    ``evidence``, the sort key, is the log-likelihood ratio of its high-risk account share against the base rate.
    ``nearest_theme`` is the most common agent label on its tickets, and ``theme_share`` is that label's share.
    A theme covers a phrase if the phrase contains the theme's name or most of its labelled tickets have that theme.
    Tickets without an account are excluded.
    """
    texts = materialize(
        _union_ticket_texts(
            tickets, messages, scored.filter(F.col("risk_score") >= min_score)
        )
    )
    base_rate_expr = F.coalesce(
        safe_divide(F.count_if("is_risky"), F.count("*")), F.lit(0.0)
    )
    base_rate, total_chars = texts.agg(base_rate_expr, total(F.length("body"))).first()

    seed_accounts = _distinct_seed_accounts(
        texts, _num_partitions(texts, total_chars / _CHARACTERS_PER_TASK)
    )
    seed_stats = materialize(
        _compute_phrase_stats(seed_accounts, "seed", base_rate).filter(
            F.col("accounts") >= min_accounts
        )
    )
    # Multiple-testing correction: at this threshold, fewer than one false positive is expected across all seeds.
    is_significant = (F.col("evidence") > math.log1p(seed_stats.count())) & (
        F.col("high_risk_accounts") >= min_accounts
    )
    seeds = seed_stats.filter(is_significant).select(
        "seed", "evidence", "high_risk_accounts"
    )
    occurrences = materialize(
        lookup_join(_extract_seeds(texts), seeds, "seed", spread_by="ticket_id")
    )
    occurrences = occurrences.repartition(
        _num_partitions(occurrences, occurrences.count() / _USES_PER_TASK),
        "ticket_id",
        "words",
    )

    mentions = materialize(_find_mentions(occurrences, _expand_seeds(occurrences)))
    topics = _compute_phrase_stats(
        _distinct_phrase_accounts(mentions, "topic"), "topic", base_rate
    ).filter(is_significant)
    topics = topics.join(_summarize_topics(mentions), "topic")
    lift = safe_divide("high_risk_tickets", F.col("all_tickets") * base_rate)
    is_new = (F.col("lift") > 1) & (
        F.coalesce("theme_share", F.lit(0)) <= _COVERAGE_THRESHOLD
    )
    unmatched = topics.join(
        _find_topics_matching_themes(mentions, texts), "topic", "left_anti"
    )
    return (
        unmatched.withColumn("lift", lift)
        .filter(is_new)
        .orderBy(F.desc("evidence"), "topic")
    )


def _union_ticket_texts(
    tickets: DataFrame, messages: DataFrame | None, risky_accounts: DataFrame
) -> DataFrame:
    """Return one row per ticket and per message, with the ticket's id, account, theme and risk flag."""
    account_tickets = tickets.filter(F.col("account_id").isNotNull()).select(
        "ticket_id", "account_id", "theme", "body"
    )
    risk_flags = risky_accounts.select("account_id", F.lit(True).alias("is_risky"))
    flagged = lookup_join(
        account_tickets.distinct(), risk_flags, "account_id", "ticket_id", "left"
    ).fillna(False, "is_risky")
    if messages is None:
        return flagged
    follow_ups = messages.select("message_id", "ticket_id", "body").distinct()
    return flagged.unionByName(
        lookup_join(follow_ups, flagged.drop("body"), "ticket_id", "message_id").drop(
            "message_id"
        )
    )


def _is_content_word(word: Column) -> Column:
    return ~word.isin(StopWordsRemover.loadDefaultStopWords("english"))


def _num_partitions(rows: DataFrame, min_partitions: float) -> int:
    return max(
        math.ceil(min_partitions), rows.sparkSession.sparkContext.defaultParallelism
    )


def _extract_seeds(texts: DataFrame) -> DataFrame:
    """Return one row per ``seed``: a unigram or bigram starting with a content word at index ``place`` of ``words``."""
    clauses = texts.withColumn(
        "clause",
        F.explode(split_clauses(F.regexp_replace("body", _QUOTED_LINE_PATTERN, ""))),
    )
    clauses = clauses.withColumn("words", words("clause")).drop("body", "clause")
    tokens = clauses.select(
        "*", F.posexplode_outer("words").alias("place", "word")
    ).filter(_is_content_word(F.col("word")))
    bigram = F.concat("word", F.lit(" "), F.get("words", F.col("place") + 1))
    return (
        tokens.withColumn("seed", F.explode(F.array("word", bigram)))
        .dropna(subset="seed")
        .drop("word")
    )


def _distinct_phrase_accounts(occurrences: DataFrame, phrase_col: str) -> DataFrame:
    return occurrences.select(phrase_col, "account_id", "is_risky").distinct()


def _distinct_seed_accounts(texts: DataFrame, num_partitions: int) -> DataFrame:
    """Return one row per seed and account that uses it.

    Texts are partitioned by account, so the exploded seeds are deduplicated without a shuffle. Only hot-key
    accounts have their texts spread across all partitions, to avoid skew.
    """
    regular, skewed = split_by_hot_keys(texts, "account_id")
    subsets = regular.repartition(num_partitions, "account_id"), skewed.repartition(
        num_partitions, "ticket_id", "body"
    )
    return union_by_name(
        _distinct_phrase_accounts(_extract_seeds(subset), "seed") for subset in subsets
    )


def _compute_phrase_stats(
    phrase_accounts: DataFrame, phrase_col: str, base_rate: float
) -> DataFrame:
    """Count total and high-risk accounts per phrase, with the one-sided log-likelihood ratio against ``base_rate``."""
    grouped = phrase_accounts.groupBy(phrase_col)
    account_count = F.count("*")
    risky_count = F.count_if("is_risky")

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return F.coalesce(
            observed * F.log(safe_divide(observed, account_count * expected_rate)),
            F.lit(0.0),
        )

    llr = llr_term(risky_count, base_rate) + llr_term(
        account_count - risky_count, 1 - base_rate
    )
    llr = F.when(risky_count > account_count * base_rate, llr).otherwise(0.0)
    return grouped.agg(
        account_count.alias("accounts"),
        risky_count.alias("high_risk_accounts"),
        llr.alias("evidence"),
    )


def _expand_seeds(occurrences: DataFrame) -> DataFrame:
    """Expand each seed to a ``phrase``, with ``begins`` as its start offset from the seed (zero or negative).

    One occurrence is sampled per high-risk account and votes for the word at each offset from the seed. The phrase
    is the contiguous run of majority words around the seed, with leading stop words removed.
    """
    sample = F.min_by(
        F.struct("words", "place"), F.xxhash64("ticket_id", "words", "place")
    ).alias("ballot")
    samples = (
        occurrences.filter("is_risky")
        .groupBy("seed", "high_risk_accounts", "account_id")
        .agg(sample)
    )
    votes = samples.select("*", F.posexplode("ballot.words").alias("at", "word"))
    offset = (F.col("at") - F.col("ballot.place")).alias("distance")
    vote_counts = votes.groupBy("seed", "high_risk_accounts", offset, "word").count()
    majority_words = vote_counts.filter(
        F.col("count") > _MIN_VOTE_SHARE * F.col("high_risk_accounts")
    )

    run_id = F.col("distance") - F.row_number().over(
        Window.partitionBy("seed").orderBy("distance")
    )
    content_word_offset = F.when(_is_content_word(F.col("word")), F.col("distance"))
    runs = majority_words.withColumn("run", run_id).groupBy("seed", "run")
    runs = runs.agg(
        F.min(content_word_offset).alias("begins"),
        F.max("distance").alias("ends"),
        F.sort_array(F.collect_list(F.struct("distance", "word"))).alias("winners"),
    )
    phrase = F.filter("winners", lambda token: token.distance >= F.col("begins"))[
        "word"
    ]
    return runs.filter((F.col("begins") <= 0) & (F.col("ends") >= 0)).select(
        "seed", "begins", phrase.alias("phrase")
    )


def _find_mentions(occurrences: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per ticket and fully matched topic, dropping matches that overlap a higher-ranked phrase."""
    start = F.col("place") + F.col("begins")
    length = F.size("phrase")
    full_matches = lookup_join(
        occurrences, phrases, "seed", spread_by="ticket_id"
    ).filter(
        (start >= 0)
        & (F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("phrase"))
    )
    priority = F.struct(
        "evidence", length.alias("length"), F.array_join("phrase", " ").alias("topic")
    )
    match_span = F.struct(
        priority.alias("merit"), start.alias("start"), (start + length).alias("end")
    )
    per_clause = full_matches.groupBy(
        "ticket_id", "account_id", "is_risky", "theme", F.xxhash64("words")
    )

    def is_outranked(span: Column) -> Column:
        overlapping = F.filter(
            "claims", lambda other: (other.start < span.end) & (span.start < other.end)
        )
        return F.exists(overlapping, lambda other: other.merit > span.merit)

    topic = F.explode(
        F.filter("claims", lambda span: ~is_outranked(span))["merit"]["topic"]
    ).alias("topic")
    clause_spans = per_clause.agg(F.collect_set(match_span).alias("claims"))
    return clause_spans.select(
        "ticket_id", "account_id", "is_risky", "theme", topic
    ).distinct()


def _find_topics_matching_themes(mentions: DataFrame, texts: DataFrame) -> DataFrame:
    theme_names = texts.select("theme").distinct().select(words("theme").alias("name"))
    topics = (
        mentions.select("topic")
        .distinct()
        .withColumn("word", F.explode(F.split("topic", " ")))
    )
    space = F.lit(" ")
    contains_theme = F.concat(space, "topic", space).contains(
        F.concat(space, F.array_join("name", " "), space)
    )
    return (
        topics.join(theme_names, F.col("word") == F.get("name", 0))
        .filter(contains_theme)
        .select("topic")
    )


def _summarize_topics(mentions: DataFrame) -> DataFrame:
    ticket_stats = mentions.groupBy("topic").agg(
        F.count_if("is_risky").alias("high_risk_tickets"),
        F.count("*").alias("all_tickets"),
        F.min(F.when(F.col("is_risky"), F.col("ticket_id"))).alias("example_ticket_id"),
    )
    nearest_themes = (
        mentions.filter(F.col("theme").isNotNull())
        .groupBy("topic", "theme")
        .count()
        .groupBy("topic")
        .agg(
            F.min_by("theme", F.struct(-F.col("count"), "theme")).alias(
                "nearest_theme"
            ),
            safe_divide(F.max("count"), F.sum("count")).alias("theme_share"),
        )
    )
    return ticket_stats.join(nearest_themes, "topic", "left")
