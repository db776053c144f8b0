"""Learned catalog products: star/galaxy scores and color-space clusters (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.plans.common import catalogued, current
from skyframe.plans.exposures import object_color_catalog
from skyframe.session import new_output_dir, work_dir

# Catalog columns used as features, each with a "missing" indicator.
CATALOG_FEATURES = ["muRa_PS", "muDecl_PS", "muRa_PS_Sigma", "muDecl_PS_Sigma", "parallax_PS",
                    "parallax_PS_Sigma", "varProb", "ra_PS_Sigma", "decl_PS_Sigma"]
DETECTION_FEATURES = ["n_det", "n_shape", "mean_ext", "mean_size", "max_size", "mean_ixy"]


def object_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature row per distinct catalogued object (label ``extendedness`` kept aside).

    Detection features aggregate the object's current detections (counts,
    mean detection extendedness, mean and largest second-moment size); catalog
    features are motion, parallax and variability. Nulls become 0 with a
    0/1 indicator, so objects without detections are still scored.
    """
    det = (current(spark, folder).where(F.col("objectId").isNotNull())
           .select("objectId", "extendedness", "Ixx", "Iyy", "Ixy"))
    size = F.col("Ixx") + F.col("Iyy")
    agg = det.groupBy("objectId").agg(
        F.count(F.lit(1)).cast("double").alias("n_det"),
        F.count(size).cast("double").alias("n_shape"),
        F.avg("extendedness").alias("mean_ext"),
        F.avg(size).alias("mean_size"), F.max(size).alias("max_size"),
        F.avg("Ixy").alias("mean_ixy"))
    objs = catalogued(spark, folder).select("objectId", "extendedness", *CATALOG_FEATURES)
    j = objs.join(agg, "objectId", "left")
    cols = []
    for c in CATALOG_FEATURES + DETECTION_FEATURES:
        v = F.col(c).cast("double")
        cols.append(F.coalesce(F.when(~F.isnan(v), v), F.lit(0.0)).alias(c))
        cols.append(F.when(v.isNull() | F.isnan(v), 1.0).otherwise(0.0).alias(f"{c}_missing"))
    for c in ("muRa_PS", "muDecl_PS", "parallax_PS"):
        cols.append(F.coalesce(F.try_divide(F.abs(F.col(c)), F.col(f"{c}_Sigma")), F.lit(0.0)).alias(f"{c}_snr"))
    return j.select("objectId", "extendedness", *cols)


def feature_columns() -> list[str]:
    out = []
    for c in CATALOG_FEATURES + DETECTION_FEATURES:
        out += [c, f"{c}_missing"]
    return out + ["muRa_PS_snr", "muDecl_PS_snr", "parallax_PS_snr"]


def train_star_galaxy(features: DataFrame, model_path: str, seed: int = 7) -> PipelineModel:
    """Fit gradient-boosted trees on labelled objects with objectId mod 5 != 0 and save them."""
    train = (features.where(F.col("extendedness").isNotNull() & (F.pmod("objectId", F.lit(5)) != 0))
             .withColumn("label", F.col("extendedness").cast("double")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_columns(), outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed)])
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    return model


def score_star_galaxy(features: DataFrame, model_path: str) -> DataFrame:
    """Score every object with a saved model: p_galaxy and predicted = p_galaxy >= 0.5."""
    model = PipelineModel.load(model_path)
    scored = model.transform(features)
    p = vector_to_array("probability")[1]
    return scored.select("objectId", p.alias("p_galaxy"),
                         F.when(p >= 0.5, 1).otherwise(0).cast("int").alias("predicted"))


def star_galaxy_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on labelled objects outside the held-out fifth, save the model, score every object."""
    work_dir(spark)
    feats = object_features(spark, folder).checkpoint(eager=True)
    model_path = new_output_dir(spark, "star-galaxy-model")
    train_star_galaxy(feats, model_path)
    return score_star_galaxy(feats, model_path)


# --- color clusters ----------------------------------------------------------------

COLOR_FEATURES = ["g_r", "r_i", "i_z", "z_y"]


def color_kmeans_clusters(spark: SparkSession, folder: str, k: int = 6, seed: int = 11) -> DataFrame:
    """K-means clusters of catalogued objects in (g-r, r-i, i-z, z-y) color space.

    Objects need all four colors (u is left out: its flux is often missing).
    The fitted model is saved next to the output so assignments can be
    reproduced. Returns objectId, cluster, the colors, and the squared
    distance to the cluster center.
    """
    colors = object_color_catalog(spark, folder).select("objectId", *COLOR_FEATURES)
    for c in COLOR_FEATURES:
        colors = colors.where(F.col(c).isNotNull())
    vec = VectorAssembler(inputCols=COLOR_FEATURES, outputCol="features").transform(colors)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    model.write().overwrite().save(new_output_dir(spark, "color-kmeans-model"))
    return clusters_of(model, vec)


def clusters_of(model: KMeansModel, vec: DataFrame) -> DataFrame:
    centers = model.clusterCenters()
    out = model.transform(vec)
    dist = None
    for i, c in enumerate(centers):
        d = sum((F.col(f) - float(c[j])) ** 2 for j, f in enumerate(COLOR_FEATURES))
        dist = F.when(F.col("cluster") == i, d) if dist is None else dist.when(F.col("cluster") == i, d)
    return out.select("objectId", F.col("cluster").cast("int").alias("cluster"), *COLOR_FEATURES,
                      dist.alias("dist2"))
