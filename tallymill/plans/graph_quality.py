"""A data quality report on the social graph and the route graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.operators.graph.validation import count_graph_issues
from tallymill.plans.airports import route_graph
from tallymill.plans.social import social_graph
from tallymill.sources.tables import DataLocation


def graph_validation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count duplicate ids, isolated vertices, dangling edges, self-loops and parallel edges."""
    social_issues = count_graph_issues(social_graph(spark, data)).select(
        lit("social").alias("graph"), "*"
    )
    route_issues = count_graph_issues(route_graph(spark, data)).select(
        lit("air").alias("graph"), "*"
    )
    return social_issues.unionByName(route_issues)
