"""Build sales lines from a normalized order warehouse."""

from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.money import round_cents
from tillcast.functions.raw_text import AMOUNT_LIMIT
from tillcast.schemas import AMOUNT
from tillcast.sources.tables import load


@dataclass(frozen=True)
class Warehouse:
    """The six warehouse tables that are joined into sales lines. Prices are stored in cents."""

    lineitem: DataFrame
    orders: DataFrame
    customer: DataFrame
    nation: DataFrame
    region: DataFrame
    part: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Load the warehouse tables from ``data_dir``."""
        return cls(*(load(spark, data_dir, field.name) for field in fields(cls)))

    def order_dates(self) -> DataFrame:
        """Return the ``order_date`` of every order, including orders without a valid line item."""
        return self.orders.select(F.col("o_orderdate").cast("date").alias("order_date"))

    def since(self, start_date: Column) -> "Warehouse":
        """Return a copy with only the orders placed on or after ``start_date``."""
        return replace(
            self,
            orders=self.orders.filter(F.col("o_orderdate").cast("date") >= start_date),
        )

    def sales_lines(self) -> DataFrame:
        """Return one sales line per line item that has an amount, order date, region and category.

        No join hints are used: Spark broadcasts a side only if it is small enough, and otherwise
        splits partitions skewed by an order, customer or part key at runtime.
        """
        nations_df = self.nation.join(
            self.region, F.col("n_regionkey") == F.col("r_regionkey")
        )
        customers_df = self.customer.join(
            nations_df, F.col("c_nationkey") == F.col("n_nationkey")
        )
        orders_df = self.orders.join(
            customers_df, F.col("o_custkey") == F.col("c_custkey")
        )
        net_dollars = F.col("l_extendedprice") * (1 - F.col("l_discount")) / 100
        return (
            self.lineitem.filter(net_dollars.isNotNull() & ~F.isnan(net_dollars))
            .join(orders_df, F.col("l_orderkey") == F.col("o_orderkey"))
            .join(self.part, F.col("l_partkey") == F.col("p_partkey"))
            .filter(F.col("o_orderdate").isNotNull() & F.col("p_type").isNotNull())
            .select(
                F.col("o_orderkey").cast("string").alias("order_id"),
                F.col("o_orderdate").cast("date").alias("order_date"),
                F.col("r_name").alias("region"),
                F.col("p_type").alias("category"),
                round_cents(
                    F.when(F.abs(net_dollars) < AMOUNT_LIMIT, net_dollars), AMOUNT
                ).alias("sales"),
            )
        )
