"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import alias_columns, record
from tillcast.functions.money import safe_divide, total
from tillcast.models.base import TableModel
from tillcast.operators.customers import filter_known_customers
from tillcast.operators.series import get_date_bounds, day_totals

FEATURES = ("recency_days", "n_days", "total_sales")

# Standard deviations below this are floating-point noise and are treated as zero.
_ZERO_VARIANCE_TOLERANCE = 1e-9
# Maximum fraction of unexplained variance accepted without retrying the fit.
_FIT_QUALITY_THRESHOLD = 0.4
_MAX_ATTEMPTS = 4


def customer_features(lines: DataFrame) -> DataFrame:
    """Compute days since the last purchase, number of purchase days and total sales per customer."""
    return (
        day_totals(filter_known_customers(lines), ["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.datediff(get_date_bounds(lines).end, F.max("date")).alias("recency_days"),
            F.count("*").cast("int").alias("n_days"),
            total("revenue").alias("total_sales"),
        )
    )


class SegmentModel(TableModel):
    """K-means clustering on log-transformed, standardised features.

    The parameters are stored in a single row: the feature ``means`` and ``scales``, and the cluster
    ``centres`` in ascending order of spend.
    """

    @classmethod
    def fit(cls, customers: DataFrame, k: int = 5, seed: int = 1) -> Self:
        """Fit on all customers. The input is read several times and should be materialized."""
        log_features = _log_transform_features()
        n_rows, means, stddevs = customers.agg(
            F.count("*"),
            F.array(*map(F.avg, log_features)),
            F.array(*map(F.stddev_pop, log_features)),
        ).first()
        means = [mean or 0.0 for mean in means]
        scales = [
            1 / stddev if (stddev or 0) > _ZERO_VARIANCE_TOLERANCE else 0.0
            for stddev in stddevs
        ]
        vectors = customers.select(
            array_to_vector(F.array(*_standardize_features(means, scales))).alias(
                "features"
            )
        )
        centres = (
            _fit_cluster_centres(
                vectors, k, seed, variance=n_rows * sum(map(bool, scales))
            )
            if n_rows
            else []
        )
        parameters = alias_columns(
            means=F.lit(means),
            scales=F.lit(scales),
            centres=F.lit(centres).cast("array<array<double>>"),
        )
        return cls(customers.sparkSession.range(1, numPartitions=1).select(*parameters))

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add ``cluster``, the 1-based index of the nearest centre. Also works for unseen customers."""
        params = self.parameters.first()
        features = _standardize_features(params.means, params.scales)
        distances = [
            record(
                distance=sum((x - c) ** 2 for x, c in zip(features, centre)),
                cluster=F.lit(cluster_id),
            )
            for cluster_id, centre in enumerate(params.centres, start=1)
        ]
        nearest = (
            F.array_min(F.array(*distances))["cluster"]
            if distances
            else F.lit(None).cast("int")
        )
        return customers.withColumn("cluster", nearest)

    def unexplained_variance(self, clustered: DataFrame) -> DataFrame:
        """Return one row with the cluster count and the ratio of within-cluster to total variance."""
        params = self.parameters.first()
        sum_of_squares = sum(
            map(F.var_pop, _standardize_features(params.means, params.scales))
        ) * F.count("*")
        is_total = F.col("cluster").isNull()
        within_ss, total_ss = (
            F.sum(F.when(condition, F.col("scatter")))
            for condition in (~is_total, is_total)
        )
        return (
            clustered.rollup("cluster")
            .agg(sum_of_squares.alias("scatter"))
            .agg(
                *alias_columns(
                    n_clusters=F.count("cluster"),
                    unexplained_variance=safe_divide(within_ss, total_ss),
                )
            )
        )


def _fit_cluster_centres(
    vectors: DataFrame, k: int, seed: int, variance: float
) -> list[list[float]]:
    """Return the best fit's centres. K-means can converge to a local optimum, so poor fits are retried."""
    models = []
    for attempt in range(_MAX_ATTEMPTS):
        models.append(KMeans(k=k, seed=seed + attempt, tol=0.01).fit(vectors))
        if models[-1].summary.trainingCost <= _FIT_QUALITY_THRESHOLD * variance:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centre.tolist() for centre in best_model.clusterCenters()),
        key=lambda centre: centre[::-1],
    )


def _log_transform_features() -> list[Column]:
    return [F.log1p(F.greatest(name, F.lit(0))) for name in FEATURES]


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (feature - mean) * scale
        for feature, mean, scale in zip(_log_transform_features(), means, scales)
    ]
