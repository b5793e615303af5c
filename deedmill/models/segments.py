"""Market segmentation: cluster districts by deal volume, price level and apartment size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit, log

from deedmill.functions.deals import is_valid_deal, unit_price
from deedmill.operators.medians import aggregate_with_medians
from deedmill.schemas import DISTRICT_KEY
from deedmill.workspace import checkpoint

FEATURE_COLUMNS = ["n_deals", "unit_price_median", "area_median"]
_MIN_DEALS = 10
# A higher fraction of unexplained variance may indicate a poor local optimum; retry with a new seed.
_CONVERGENCE_TOLERANCE = 0.5
_N_RESTARTS = 8


def segment_districts(trades: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return the features and k-means ``segment`` of each district with at least ten deals.

    Features are log-transformed and standardised before clustering.
    """
    median_exprs = {
        "unit_price_median": unit_price(),
        "area_median": col("exclusive_area"),
    }
    deals = trades.filter(is_valid_deal(*DISTRICT_KEY))
    district_stats = aggregate_with_medians(
        deals, DISTRICT_KEY, median_exprs, count("*").alias("n_deals")
    )
    districts = checkpoint(district_stats.filter(col("n_deals") >= _MIN_DEALS))

    n_districts, *scaling_params = districts.selectExpr(
        "count(*)",
        *[
            f"array(avg(ln({f})), if(min({f}) < max({f}), stddev_pop(ln({f})), 0))"
            for f in FEATURE_COLUMNS
        ],
    ).first()
    scaled_features = [
        (log(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(FEATURE_COLUMNS, scaling_params, strict=True)
        if stddev
    ]
    if not scaled_features:
        return districts.withColumn("segment", lit(0))
    features_df = districts.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    kmeans = KMeans(k=n_segments, predictionCol="segment", maxIter=200, tol=0.005)
    candidates = []
    for seed in range(_N_RESTARTS):
        model = kmeans.setSeed(seed).fit(features_df)
        candidates.append(
            (
                model.summary.trainingCost / (n_districts * len(scaled_features)),
                seed,
                model,
            )
        )
        if candidates[-1][0] <= _CONVERGENCE_TOLERANCE:
            break
    return min(candidates)[-1].transform(features_df).drop("features")
