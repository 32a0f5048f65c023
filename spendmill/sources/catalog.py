"""Temporary views that let SQL query the tables without knowing the warehouse layout."""

from spendmill.sources.locations import Deployment
from spendmill.tables import STORED_TABLES


def create_session_views(deployment: Deployment) -> None:
    """Register each table's current state as a same-named temp view, and the run log as `runs`."""
    deployment.warehouse.runs().createOrReplaceTempView("runs")
    for table in STORED_TABLES:
        deployment.read(table).createOrReplaceTempView(table.name)
