"""GPS glitch scoring: learn from trajectory features, then score every update.

Each update gets features from its neighbours in the trajectory (hop order):
the implied speed into and out of it, the hop lengths, the detour ratio (how
much longer the path through the update is than the direct line from the
previous to the next update), the time gaps and the receive lag.  Updates are
weakly labelled as glitches when they cannot be real (null island, out of
range) or form an out-and-back spike (both implied speeds above 70 m/s and a
large detour).  A logistic regression (Spark MLlib, distributed) is fitted on
those labels, and every update is scored with the glitch probability, so
borderline spikes that the rules miss still rank high.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geodesy import fold_latitude, fold_longitude, with_geodesic_distance
from fleetlake.operators.trajectory import TRAJECTORY_KEY, trajectory_window

FEATURES = ("log_speed_in", "log_speed_out", "log_hop_in", "log_hop_out", "detour", "log_dt_in", "log_dt_out", "log_lag")
SPIKE_SPEED = 70.0


def glitch_features(updates: DataFrame) -> DataFrame:
    w = trajectory_window()
    lat = fold_latitude(F.col("latitude").cast("double"))
    lng = fold_longitude(F.col("longitude").cast("double"))
    framed = updates.select(
        "uid", *TRAJECTORY_KEY, "location_time", "event_time", "latitude", "longitude",
        lat.alias("lat"), lng.alias("lng"), F.unix_micros("location_time").alias("t"),
    ).withColumns(
        {
            "plat": F.lag("lat").over(w), "plng": F.lag("lng").over(w), "pt": F.lag("t").over(w),
            "nlat": F.lead("lat").over(w), "nlng": F.lead("lng").over(w), "nt": F.lead("t").over(w),
        }
    )
    framed = with_geodesic_distance(framed, "plat", "plng", "lat", "lng", "hop_in")
    framed = with_geodesic_distance(framed, "lat", "lng", "nlat", "nlng", "hop_out")
    framed = with_geodesic_distance(framed, "plat", "plng", "nlat", "nlng", "direct")
    dt_in = (F.col("t") - F.col("pt")) / 1e6
    dt_out = (F.col("nt") - F.col("t")) / 1e6

    def log1p(c):
        return F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)))

    speed_in = F.col("hop_in") / F.greatest(dt_in, F.lit(1.0))
    speed_out = F.col("hop_out") / F.greatest(dt_out, F.lit(1.0))
    detour = (F.col("hop_in") + F.col("hop_out")) / F.greatest(F.col("direct"), F.lit(1.0))
    lag = (F.unix_micros("event_time") - F.col("t")) / 1e6
    return framed.select(
        "uid", *TRAJECTORY_KEY, "location_time", "latitude", "longitude",
        log1p(speed_in).alias("log_speed_in"), log1p(speed_out).alias("log_speed_out"),
        log1p(F.col("hop_in")).alias("log_hop_in"), log1p(F.col("hop_out")).alias("log_hop_out"),
        F.log1p(F.coalesce(detour, F.lit(1.0)) - 1.0).alias("detour"),
        log1p(dt_in).alias("log_dt_in"), log1p(dt_out).alias("log_dt_out"), log1p(F.abs(lag)).alias("log_lag"),
        (
            ((F.col("latitude") == 0) & (F.col("longitude") == 0))
            | (F.abs("latitude") > 90)
            | (F.abs("longitude") > 180)
            | ((F.coalesce(speed_in, F.lit(0.0)) > SPIKE_SPEED) & (F.coalesce(speed_out, F.lit(0.0)) > SPIKE_SPEED)
               & (F.coalesce(detour, F.lit(1.0)) > 3.0))
        ).cast("double").alias("weak_label"),
    )


def gps_glitch_model(updates: DataFrame) -> DataFrame:
    """Every update with its glitch probability and weak label."""
    feats = glitch_features(updates).fillna(0.0, subset=list(FEATURES)).persist()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(labelCol="weak_label", featuresCol="features", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(feats)
    scored = model.transform(feats)
    return scored.select(
        "uid", *TRAJECTORY_KEY, "location_time", "latitude", "longitude",
        vector_to_array("probability")[1].alias("glitch_score"),
        F.col("weak_label").cast("boolean").alias("rule_glitch"),
    )
