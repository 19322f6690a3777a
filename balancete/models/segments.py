"""Segment shops by purchasing behaviour, using k-means on their share of spend per normalized category."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancete.functions.columns import conform_to_schema
from balancete.functions.money import reais
from balancete.functions.text import normalize_text
from balancete.operators.joins import look_up
from balancete.operators.ordered import with_row_number
from balancete.operators.totals import sum_columns
from balancete.sinks.run import Run
from balancete.sources.ledger import read_purchases
from balancete.storage import materialize

MAX_KMEANS_ATTEMPTS = 10


def compute_category_shares(purchases: DataFrame) -> DataFrame:
    """Compute each category's `fraction` of a shop's positive `spend`, along with the shop's `top_category`."""
    spend = (
        purchases.filter(F.col("cents") > 0)
        .groupBy("shop_id", "category")
        .agg(*sum_columns("cents"))
        .withColumn("category", normalize_text("category"))
        .filter(F.col("category") != "")
    )
    spend = materialize(spend.groupBy("shop_id", "category").agg(*sum_columns("cents")))
    top_category = F.min_by("category", F.struct(-F.col("cents"), "category"))
    shop_totals = spend.groupBy("shop_id").agg(
        F.sum("cents").alias("spend"), top_category.alias("top_category")
    )
    return spend.join(shop_totals, "shop_id").withColumn(
        "fraction", F.col("cents") / F.col("spend")
    )


def _vectors(shares: DataFrame) -> DataFrame:
    """Build each shop's `mix`, a struct with the fields of a sparse vector and one dimension per category."""
    categories = materialize(
        shares.select("category", F.lit(0).alias("all")).distinct()
    )
    dimensions = with_row_number(
        categories, ["all"], ["category"], overall={"size": F.lit(1)}
    )
    elements = F.sort_array(
        F.collect_list(F.struct((F.col("seq") - 1).alias("at"), "fraction"))
    )
    vector = F.struct(
        F.lit(0).alias("type"),
        "size",
        elements["at"].alias("indices"),
        elements["fraction"].alias("values"),
    )
    return (
        look_up(shares, dimensions, ["category"])
        .groupBy("shop_id", "size")
        .agg(vector.alias("mix"))
    )


def assign_segments(shares: DataFrame, segments: int) -> DataFrame:
    """Assign each shop a `segment` with k-means, retrying with a new seed if any cluster is empty."""
    vectors = materialize(_vectors(shares))
    num_clusters = vectors.select("mix").distinct().limit(segments).count()
    if num_clusters < 2:
        return conform_to_schema(
            vectors.withColumn("segment", F.lit(0)), "shop_id bigint, segment int"
        )
    # A JSON round trip is the only way to build a sparse vector without leaving the JVM.
    as_vector = F.from_json(
        F.to_json(F.struct("mix")), StructType().add("mix", VectorUDT())
    )
    vectors = materialize(vectors.select("shop_id", as_vector["mix"].alias("features")))
    for seed in range(MAX_KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=2 + seed,
            maxIter=50,
            predictionCol="segment",
        )
        model = kmeans.fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(vectors).select("shop_id", "segment")


def compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each segment's unweighted `mean_fraction` per category from its members' category shares."""
    one_per_shop = members.filter(F.col("category") == F.col("top_category"))
    sizes = one_per_shop.groupBy("segment").agg(F.count("*").alias("shops"))
    fractions = (
        members.groupBy("segment", "category")
        .agg(*sum_columns("fraction"))
        .join(sizes, "segment")
    )
    return fractions.select(
        "segment",
        "shops",
        "category",
        (F.col("fraction") / F.col("shops")).alias("mean_fraction"),
    )


def compute_centroid_distances(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each shop's Euclidean distance to its segment's centroid, joining only the categories it buys."""
    mean = F.col("mean_fraction")
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean**2).alias("norm"), F.count("*").alias("categories")
    )
    shops = (
        members.join(centroids, ["segment", "category"])
        .groupBy("shop_id", "spend", "top_category", "segment")
        .agg(
            F.sum((F.col("fraction") - mean) ** 2).alias("apart"),
            F.sum(mean**2).alias("covered"),
            F.count("*").alias("bought"),
        )
        .join(squared_norms, "segment")
    )
    missing_sum_sq = F.when(
        F.col("bought") < F.col("categories"), F.abs(F.col("norm") - F.col("covered"))
    ).otherwise(0)
    distance = F.sqrt(F.col("apart") + missing_sum_sq).alias("distance")
    return shops.select(
        "shop_id", reais("spend").alias("spend"), "top_category", "segment", distance
    )


def segment_shops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = 5
) -> DataFrame:
    """Cluster shops by their purchases for peer comparison, and write the centroids to `segment_mixes`."""
    with Run(spark, "segment_shops", output_dir) as run:
        shares = compute_category_shares(read_purchases(spark, data_dir))
        members = materialize(shares.join(assign_segments(shares, segments), "shop_id"))
        centroids = run.replace("segment_mixes", compute_centroids(members))
        return run.replace(
            "shop_segments", compute_centroid_distances(members, centroids)
        )
