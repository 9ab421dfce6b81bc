"""Host-level quality filtering: drop all documents from a host when most of them fail the quality rules.

Failures are aggregated by host. Rates for small hosts are noisy, so every rate is shrunk towards the corpus mean
with a beta prior estimated from all hosts. Everything here runs in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from outfall.llm.columns import WORD, indexes, let, words
from outfall.operators.joins import salted_join
from outfall.sources.scratch import Scratch

SYMBOL = "[#*$%&|<>]"
REPEAT_WORDS = 3

# A document that fails a base rule is dropped. Host rules only contribute to its host's failure rate.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = {
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}

_PRIOR_STRENGTHS = (2.0, 10_000.0)
_POSITION_MASK = (1 << 31) - 1


def evaluate_quality_by_host(
    documents: DataFrame, *, host: str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Return one row per document with its metrics, failed rules, host-level result and ``kept`` flag.

    ``host`` names a column of host names or URLs. A document is kept unless it fails a base rule
    (``base_failed``) or its host's smoothed failure rate exceeds ``max_failure_rate``. Null text has no words
    and fails as too short. A document without a host has a null rate and is filtered by the base rules only.
    Duplicate rows are counted separately and preserved; other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    metrics = text_metrics(col("text"))
    metrics_df = documents.select(
        "doc_id", host_name(col(host)).alias("host"), inline(array(metrics))
    )
    rule_failures = [
        when(expr(rule), name) for name, rule in (BASE_RULES | HOST_RULES).items()
    ]
    checked_df = scratch.save(metrics_df).withColumns(
        {
            "base_failed": expr(" OR ".join(BASE_RULES.values())),
            "failed_rules": array_compact(array(*rule_failures)),
        }
    )
    rates_df = scratch.save(
        host_failure_rates(checked_df).select("host", "host_failure_rate")
    )
    host_kept = coalesce(col("host_failure_rate") <= max_failure_rate, lit(True))
    joined_df = salted_join(checked_df, rates_df, ["host"], "left").select(
        *checked_df.columns, "host_failure_rate"
    )
    return joined_df.withColumns(
        {"host_kept": host_kept, "kept": host_kept & ~col("base_failed")}
    )


def host_failure_rates(checked_df: DataFrame) -> DataFrame:
    """Return the ``documents`` and ``failures`` counts and the posterior mean failure rate for each ``host``."""
    host_counts_df = (
        checked_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    alpha, beta = fit_beta_prior(host_counts_df)
    return host_counts_df.withColumn(
        "host_failure_rate",
        (col("failures") + alpha) / (col("documents") + alpha + beta),
    )


def fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by weighted moments (Kleinman, 1973).

    Lower overdispersion across hosts gives a stronger prior, with an effective sample size of 2 to 10,000 documents.
    """
    num_hosts, num_documents, num_failures, squared_sizes, squared_rates = (
        host_counts_df.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(documents, 2))",
            "sum(pow(failures, 2) / documents)",
        ).first()
    )
    min_strength, max_strength = _PRIOR_STRENGTHS
    mean = num_failures / num_documents if num_hosts else 0.5
    strength = min_strength
    if 1 < num_hosts < num_documents and 0 < mean < 1:
        excess_dispersion = (squared_rates - num_failures * mean) / (
            mean * (1 - mean)
        ) - (num_hosts - 1)
        correlation = excess_dispersion / (
            num_documents - squared_sizes / num_documents - (num_hosts - 1)
        )
        strength = max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    return mean * strength, (1 - mean) * strength


def host_name(url: Column) -> Column:
    """Extract the lowercase host from a URL or host name, without user, port or leading ``www.``; null if missing."""
    pattern = (
        r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    )
    return nullif(regexp_extract(lower(trim(url)), pattern, 1), lit(""))


def text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts
    those that duplicate an earlier line. ``n_repeat_words`` counts words covered by repeated word trigrams.
    """
    text = coalesce(text, lit(""))

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(tokens),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words(text),
        lambda tokens: let(
            lines_with_words, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting within each row to avoid a shuffle.

    The first pass cheaply rules out most n-grams by sorting hashes with the position packed into their low bits.
    The remaining candidates are sorted and compared by their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WORDS)]

    def get_hash_bits(packed: Column) -> Column:
        return packed.bitwiseAND(~_POSITION_MASK)

    def decode_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    starts = indexes(size(tokens) - REPEAT_WORDS + 1)
    candidates = _filter_duplicate_entries(
        transform(
            starts, lambda start: get_hash_bits(xxhash64(*get_ngram(start))) + start
        ),
        get_hash_bits,
    )
    duplicates = _filter_duplicate_entries(
        transform(candidates, decode_ngram), lambda entry: entry["phrase"]
    )
    covered_positions = transform(
        duplicates,
        lambda entry: array(
            *(entry["start"] + offset for offset in range(REPEAT_WORDS))
        ),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return let(sort_array(entries), keep_adjacent_duplicates)
