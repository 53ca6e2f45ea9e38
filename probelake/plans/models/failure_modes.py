"""Discover recurring vanilla_tor failure modes by clustering log warnings.

Warnings with a common cause are adjacent in logs far more often than expected by chance. Their
templates are linked in a graph, and each connected component is a failure mode. Neither the number
of modes nor any keywords are predefined, so this works for warnings in any language. Attempts
without warnings are classified by the stage at which they stalled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    explode_outer,
    format_string,
    greatest,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from probelake.catalog import VANILLA_TOR
from probelake.functions.tor_logs import (
    log_digest,
    extract_stage_times,
    extract_warning_templates,
)
from probelake.operators.components import connected_components
from probelake.operators.groups import sum_by_key
from probelake.operators.measurements import NETWORK_KEYS, filter_by_tests
from probelake.operators.skew import find_hot_keys, salted_join
from probelake.scratch import checkpoint_dataframe, stage_as_parquet
from probelake.sources.dataset import read_table

# Link two templates if their affinity is at least this fraction of each one's maximum affinity.
# This stops a generic warning that occurs in every failure mode from merging them.
LINK_SHARE = 0.5

# Pseudo-count added to the expected co-occurrence count to down-weight rare pairs.
PRIOR_COOCCURRENCES = 3

# A template seen in this many logs gets half weight, so truncated lines have little influence.
PRIOR_LOGS = 3

# Mode labels for attempts without warnings, with and without a logged stage respectively.
STALLED_MODE = "no warnings, stalled at %d%%"
EMPTY_LOG_MODE = "nothing logged"

_ATTEMPT_KEYS = ("id", *NETWORK_KEYS, "measurement_start_time")


def failed_attempts(measurements: DataFrame) -> DataFrame:
    """Extract ``templates`` and ``last_stage`` from each distinct log of each failed attempt."""
    log = coalesce("test_keys.tor_log", lit(""))
    last_stage = array_max(extract_stage_times(log)["stage"])
    parsed_columns = {
        "templates": extract_warning_templates(log),
        "last_stage": last_stage,
    }
    return (
        filter_by_tests(measurements, VANILLA_TOR)
        .filter(~col("test_keys.success"))
        .withColumns(parsed_columns)
        .select(*_ATTEMPT_KEYS, *parsed_columns, log_digest(log).alias("digest"))
        .distinct()
        .drop("digest")
    )


def _count_cooccurrences(attempts: DataFrame) -> DataFrame:
    """Count the logs in which warning templates ``a`` and ``b`` are adjacent, in either order."""
    slices = "slice(templates, 1, size(templates) - 1), slice(templates, 2, size(templates) - 1)"
    forward = f"zip_with({slices}, (x, y) -> named_struct('a', x, 'b', y))"
    backward = f"zip_with({slices}, (x, y) -> named_struct('a', y, 'b', x))"
    return (
        attempts.filter(size("templates") > 1)
        .selectExpr(f"inline(array_union({forward}, {backward}))")
        .groupBy("a", "b")
        .agg(count("*").alias("meetings"))
    )


def _mark_links(cooccurrences: DataFrame, total: int) -> DataFrame:
    """Add a ``linked`` flag to each template pair, given the ``total`` co-occurrence count."""
    (hot_keys,) = find_hot_keys(cooccurrences, ["a"])

    def join_template_aggregate(
        pairs: DataFrame, prefix: str, aggregate: Column
    ) -> DataFrame:
        per_template = pairs.groupBy("a").agg(aggregate)
        for key in ("a", "b"):
            pairs = salted_join(
                pairs, per_template.toDF(key, f"{prefix}_{key}"), [key], hot_keys
            )
        return pairs

    expected_count = col("all_a") / total * col("all_b")
    affinities = join_template_aggregate(
        cooccurrences, "all", F.sum("meetings")
    ).select(
        *cooccurrences.columns,
        (col("meetings") / (expected_count + PRIOR_COOCCURRENCES)).alias("affinity"),
    )
    meets_threshold = col("affinity") >= LINK_SHARE * greatest("best_a", "best_b")
    with_max_affinity = join_template_aggregate(
        checkpoint_dataframe(affinities), "best", F.max("affinity")
    )
    return with_max_affinity.select(
        *cooccurrences.columns,
        (meets_threshold | (col("a") == col("b"))).alias("linked"),
    )


def discover_modes(attempts: DataFrame) -> DataFrame:
    """Return each ``template`` with its ``mode``, the mode's ``size``, and its own ``weight``.

    A mode is named after its most frequent template. The weight is the log-likelihood ratio of the
    template being adjacent to a warning from its own mode versus any other mode. ``say`` is a
    shrinkage factor from 0 to 1 that increases with the number of logs containing the template.
    """
    cooccurrences = checkpoint_dataframe(_count_cooccurrences(attempts))
    total = cooccurrences.agg(F.sum("meetings")).first()[0] or 1
    pairs = checkpoint_dataframe(_mark_links(cooccurrences, total))
    components = connected_components(pairs.filter("linked AND a < b").select("a", "b"))
    count_dfs = [
        attempts.selectExpr(
            "explode(array_distinct(templates)) AS template", "1 AS logs"
        ),
        pairs.selectExpr(
            "a AS template", "meetings", "if(linked, meetings, 0) AS inside"
        ),
    ]
    template_counts = checkpoint_dataframe(
        sum_by_key(count_dfs, ["template"])
        .join(components.toDF("template", "group"), "template", "left")
        .withColumn("group", coalesce("group", "template"))
    )
    modes = template_counts.groupBy("group").agg(
        min_by("template", struct(-col("logs"), "template")).alias("mode"),
        F.sum("logs").alias("size"),
        F.sum("meetings").alias("mode_meetings"),
    )
    same_mode_prob = (col("inside") + 1) / (col("mode_meetings") + 2)
    other_mode_prob = (col("meetings") - col("inside") + 1) / (
        total - col("mode_meetings") + 2
    )
    return salted_join(
        template_counts, modes, ["group"], *find_hot_keys(template_counts, ["group"])
    ).select(
        *("template", "mode", "size"),
        F.log(same_mode_prob / other_mode_prob).alias("weight"),
        (col("logs") / (col("logs") + PRIOR_LOGS)).alias("say"),
    )


def assign_modes(attempts: DataFrame, modes: DataFrame) -> DataFrame:
    """Assign each attempt its most likely ``mode`` by naive Bayes over all its logs' templates.

    ``mode_share`` is the fraction of its ``template_count`` distinct templates in that mode.
    """
    exploded = attempts.select(
        *_ATTEMPT_KEYS, "last_stage", explode_outer("templates").alias("template")
    )
    (hot_keys,) = find_hot_keys(exploded, ["template"])
    last_stage = F.max("last_stage").alias("last_stage")
    score = F.log(F.max("size")) + F.sum(col("say") * col("weight"))
    best_mode = F.max(struct("score", "mode", "votes"))
    stalled_label = when(
        F.max("last_stage") >= 0, format_string(STALLED_MODE, F.max("last_stage"))
    )
    distinct_templates = exploded.groupBy(*_ATTEMPT_KEYS, "template").agg(last_stage)
    return (
        salted_join(distinct_templates, modes, ["template"], hot_keys, "left")
        .groupBy(*_ATTEMPT_KEYS, "mode")
        .agg(score.alias("score"), count("mode").alias("votes"), last_stage)
        .groupBy(*_ATTEMPT_KEYS)
        .agg(
            F.sum("votes").alias("template_count"),
            coalesce(best_mode["mode"], stalled_label, lit(EMPTY_LOG_MODE)).alias(
                "mode"
            ),
            try_divide(best_mode["votes"], F.sum("votes")).alias("mode_share"),
            last_stage,
        )
    )


def tor_log_failure_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failed vanilla_tor attempt, with the failure mode inferred from its logs.

    This distinguishes interference from clock skew and full disks, which share a few error codes.
    """
    attempts = stage_as_parquet(
        failed_attempts(read_table(spark, data_dir, "measurements")), "attempts"
    )
    return assign_modes(attempts, discover_modes(attempts))
