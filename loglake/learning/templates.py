"""Template mining for user agents, producing patterns such as ``pocketapp/* (build *)``.

All steps operate on distinct strings and their counts. Each step merges templates further:

1. Normalise case and whitespace, trim quotes, and mask numbers and hexadecimal ids with ``*``.
2. Map strings that differ only in Unicode form or width to their most frequent variant.
3. Correct a rare product name that is one typo away from a much more frequent one.
4. Among agents with the same product and punctuation, mask rare tokens at variable positions.
5. Strip a rare suffix from a frequent template, such as the start of a concatenated log line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    btrim,
    coalesce,
    col,
    collate,
    collect_list,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    md5,
    overlay,
    posexplode,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from loglake.operators.joins import skew_aware_join
from loglake.session import materialize

WILDCARD = "*"

# Frequency ratio and minimum length for treating a name as a misspelling of a more frequent one.
MISSPELLING_RATIO = 20
MIN_NAME_LENGTH = 5

# A position with this many distinct tokens is variable. Tokens in this share of agents are kept.
MIN_VARIANTS = 8
COMMON_WORD_SHARE = 0.1

# A suffix is stripped if the template without it is this many times as frequent.
TAIL_RATIO = 100

_REPLACEMENT_CHAR = "\ufffd"
_WORD = rf"[\p{{L}}\p{{M}}{_REPLACEMENT_CHAR}]+"
_TOKEN = rf"(?s){_WORD}|."
_NUMBER_OR_ID = r"\b(?=[a-f]*+\d)[0-9a-f]{6,}+\b|\d++(?:[._]\d++)*+"


def agent_templates(logs: DataFrame) -> DataFrame:
    """Return each distinct non-null ``agent`` with its ``template`` and connection ``count``.

    ``template_agents`` and ``template_count`` are the agent and connection totals per template.
    """
    counts = logs.filter(col("agent").isNotNull()).groupBy("agent").count()
    agents = materialize(counts.withColumn("template", _mask_agent(col("agent"))))
    for step in (
        _unicode_variants,
        _find_misspelt_names,
        _find_variable_tokens,
        _find_rare_suffixes,
    ):
        joined = skew_aware_join(
            agents, step(_template_totals(agents)), "template", "left"
        )
        template = coalesce("better", "template").alias("template")
        agents = materialize(joined.select("agent", template, "count"))
    return skew_aware_join(agents, _template_totals(agents), "template").select(
        "agent", "template", "count", "template_agents", "template_count"
    )


def _mask_agent(agent: Column) -> Column:
    """Normalise, mask numbers and ids, and collapse consecutive repeats such as numbered add-ons."""
    normalised = btrim(regexp_replace(lower(agent), r"(?U)\s+", " "), lit(" \"'"))
    return regexp_replace(
        regexp_replace(normalised, _NUMBER_OR_ID, WILDCARD),
        r"(?<!\S)(\S++)(?: \1(?!\S))++",
        "$1",
    )


def _template_totals(agents: DataFrame) -> DataFrame:
    return agents.groupBy("template").agg(
        count("*").alias("template_agents"), F.sum("count").alias("template_count")
    )


def _unicode_variants(templates: DataFrame) -> DataFrame:
    keyed = templates.withColumn("key", collate("template", "UNICODE_CI"))
    most_common = F.max(struct("template_count", "template")).getField("template")
    canonical = keyed.groupBy("key").agg(most_common.alias("better"))
    return keyed.join(canonical, "key").select("template", "better")


def _find_misspelt_names(templates: DataFrame) -> DataFrame:
    """Find typos by symmetric delete: names match after deleting at most one letter from each.

    Each name is joined only to the most frequent name per deletion variant, which avoids pairwise
    comparison. Names containing the Unicode replacement character have zero weight.
    """
    name = col("name")
    with_name = templates.withColumn("name", regexp_extract("template", _WORD, 0))
    weight = when(name.contains(_REPLACEMENT_CHAR), 0).otherwise(
        F.sum("template_count")
    )
    deletion_variant = overlay(name, lit(""), col("place"), lit(1))
    deletions = (
        with_name.filter(length(name) >= MIN_NAME_LENGTH)
        .groupBy("name")
        .agg(weight.alias("weight"))
        .withColumn("place", explode(sequence(lit(1), length(name) + 1)))
        .select("name", "weight", xxhash64(deletion_variant).alias("deletion"))
    )
    top_names = deletions.groupBy("deletion").agg(
        F.max(struct("weight", "name")).alias("leader")
    )
    corrections = (
        deletions.join(top_names, "deletion")
        .filter(col("leader.weight") > col("weight") * MISSPELLING_RATIO)
        .groupBy("name")
        .agg(F.max("leader").getField("name").alias("proper"))
    )
    corrected = overlay("template", "proper", position(name, "template"), length(name))
    return skew_aware_join(with_name, corrections, "name").select(
        "template", corrected.alias("better")
    )


def _find_variable_tokens(templates: DataFrame) -> DataFrame:
    punctuation = regexp_replace("template", _WORD, WILDCARD)
    family = xxhash64(regexp_extract("template", _WORD, 0), punctuation)
    with_digest = templates.withColumn("digest", unhex(md5("template")))
    tokens = with_digest.withColumn("family", family).select(
        "digest",
        "family",
        "template_agents",
        posexplode(regexp_extract_all("template", lit(_TOKEN), 0)).alias(
            "place", "token"
        ),
    )
    token_counts = tokens.groupBy("family", "place", "token").agg(
        F.sum("template_agents").alias("uses")
    )
    has_numbers = bool_or(col("token") == WILDCARD)
    position_stats = token_counts.groupBy("family", "place").agg(
        ((count("*") >= MIN_VARIANTS) | has_numbers).alias("varies"),
        F.sum("uses").alias("all_uses"),
    )
    is_rare = (col("uses") == 1) | (col("uses") < COMMON_WORD_SHARE * col("all_uses"))
    masked_token = (
        when(col("varies") & is_rare, WILDCARD).otherwise(col("token")).alias("shown")
    )
    ordered_tokens = sort_array(collect_list(struct("place", masked_token))).getField(
        "shown"
    )
    rebuilt = (
        skew_aware_join(
            tokens,
            skew_aware_join(token_counts, position_stats, ["family", "place"]),
            ["family", "place", "token"],
        )
        .groupBy("digest")
        .agg(array_join(ordered_tokens, "").alias("better"))
    )
    return with_digest.join(rebuilt, "digest").select("template", "better")


def _find_rare_suffixes(templates: DataFrame) -> DataFrame:
    """Map templates to their longest space-delimited prefix that is a much more frequent template."""
    frequent = templates.filter(col("template_count") >= TAIL_RATIO).select(
        col("template").alias("head"), col("template_count").alias("head_count")
    )
    (max_length,) = frequent.agg(F.max(length("head"))).first()
    prefix_length = col("cut")
    prefixes = (
        templates.withColumn("cut", explode(sequence(lit(0), length("template"))))
        .filter(
            (prefix_length <= (max_length or 0))
            & (substring("template", prefix_length + 1, 1) == " ")
        )
        .withColumn("head", left("template", prefix_length))
    )
    return (
        skew_aware_join(prefixes, frequent, "head")
        .filter(col("head_count") >= TAIL_RATIO * col("template_count"))
        .groupBy("template")
        .agg(left("template", F.max(prefix_length)).alias("better"))
    )
