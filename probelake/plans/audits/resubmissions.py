"""Detection of reports that overlap because probes resubmitted measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from probelake.operators.components import connected_components
from probelake.operators.skew import find_hot_keys, salted_join
from probelake.sources.dataset import read_table


def build_report_edges(measurements: DataFrame) -> DataFrame:
    """Build the edges that connect reports sharing a measurement id.

    Each report is linked only to the minimum report id for that measurement. This gives the same
    connected components as linking every pair, with one edge per report.
    """
    submissions = measurements.select("id", "report_id").filter(
        "id IS NOT NULL AND report_id IS NOT NULL"
    )
    distinct_submissions = submissions.distinct()
    shared_ids = (
        distinct_submissions.groupBy("id")
        .agg(F.min("report_id").alias("smallest"), count("*").alias("reports"))
        .filter(col("reports") > 1)
    )
    edges = salted_join(
        distinct_submissions, shared_ids, ["id"], *find_hot_keys(submissions, ["id"])
    )
    return (
        edges.filter("report_id > smallest").select("report_id", "smallest").distinct()
    )


def find_report_components(measurements: DataFrame) -> DataFrame:
    """Return each linked report with the minimum report id and size of its connected component."""
    components = connected_components(build_report_edges(measurements)).toDF(
        "report_id", "group_id"
    )
    sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    with_sizes = salted_join(
        components, sizes, ["group_id"], *find_hot_keys(components, ["group_id"])
    )
    return with_sizes.select("report_id", "group_id", "group_size")


def resubmitted_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report that shares measurements with others, with its group's minimum report id.

    Probes resubmit old measurements in new reports, so each group should count as one report.
    """
    return find_report_components(read_table(spark, data_dir, "measurements"))
