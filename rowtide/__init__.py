"""Change-data-capture replication, time travel and auditing on Apache Spark."""

from rowtide.sales import SALES
from rowtide.spec import TableSpec
from rowtide.tables.replica import Replica

__all__ = ["SALES", "Replica", "TableSpec"]
