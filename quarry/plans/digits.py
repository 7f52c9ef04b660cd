"""Jobs over hand-drawn digit images (28 x 28 grey values 0..255, row-major).

Images whose pixel array does not hold exactly 784 values are set aside.
Per-pixel work that Spark's array functions express (scaling, thresholds,
bounding boxes, dropout noise) stays JVM-side; geometric transforms (crop,
resize, pad, rotate) run as NumPy per image inside Arrow-batched tasks.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import images
from quarry.functions.keyed import keyed_split
from quarry.operators import network
from quarry.operators.arrays import map_arrays
from quarry.operators.convnet import classify, train_convnet
from quarry.session import saved, scratch_path
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

SIDE = 28
N_PIXELS = SIDE * SIDE
INK = 50
NOISE_RATE = 0.15
SPLIT_SEED = 31


def raw_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def whole_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images with exactly 784 pixels."""
    return raw_images(spark, data_dir).where(F.size("pixels") == N_PIXELS)


def quarantine_images(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write images with the wrong number of pixels to `out_dir` with a reason; return their count."""
    bad = raw_images(spark, data_dir).where(F.size("pixels") != N_PIXELS) \
        .withColumn("reason", F.concat(F.lit("pixel count "), F.size("pixels").cast("string")))
    bad.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).count()


def scaled(pixels: Column) -> Column:
    return F.transform(pixels, lambda x: x.cast("double") / F.lit(255.0))


# ---------------------------------------------------------------- array-function jobs

def image_pack(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Pixels scaled to 0..1 and the label one-hot (all zero for an unlabelled image);
    images with the wrong pixel count are written to a quarantine folder instead."""
    n_bad = quarantine_images(spark, data_dir, (quarantine_dir or scratch_path(spark, "digit-quarantine")).rstrip("/"))
    log.info("%d images quarantined for their pixel count", n_bad)
    onehot = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda i: F.coalesce(F.col("label") == i, F.lit(False)).cast("int"))
    return whole_images(spark, data_dir).select("image_id", "label", scaled(F.col("pixels")).alias("pixels_scaled"),
                                                onehot.alias("label_onehot"))


def image_bounding_box(spark: SparkSession, data_dir: str, threshold: int = INK) -> DataFrame:
    """Count of pixels at or above the threshold and the rows and columns they span."""
    on = F.filter(F.sequence(F.lit(0), F.lit(N_PIXELS - 1)), lambda i: F.col("pixels")[i] >= threshold)
    rows = F.transform(on, lambda i: (i / F.lit(SIDE)).cast("int"))
    cols = F.transform(on, lambda i: i % F.lit(SIDE))
    return whole_images(spark, data_dir).select(
        "image_id", F.size(on).cast("int").alias("n_on"), F.array_min(rows).alias("top"), F.array_max(rows).alias("bottom"),
        F.array_min(cols).alias("left"), F.array_max(cols).alias("right"))


IMAGE_BOUNDING_BOX_SQL = (
    "WITH p AS (SELECT image_id, unnest(range(0, 784)) AS i, unnest(pixels) AS v FROM digit_images WHERE len(pixels) = 784), "
    "i AS (SELECT DISTINCT image_id FROM p) "
    "SELECT i.image_id, coalesce(n_on, 0)::INT AS n_on, top::INT AS top, bottom::INT AS bottom, \"left\"::INT AS \"left\", "
    "\"right\"::INT AS \"right\" FROM i LEFT JOIN (SELECT image_id, count(*) AS n_on, min(i // 28) AS top, max(i // 28) AS bottom, "
    "min(i % 28) AS \"left\", max(i % 28) AS \"right\" FROM p WHERE v >= 50 GROUP BY image_id) b USING (image_id)")


def dropout_positions(key: Column, seed: int, draws: int, n_pixels: int) -> Column:
    """`draws` pixel positions drawn uniformly with replacement from a hash of
    (seed, key, draw number): reproducible and independent of partitioning."""
    return F.transform(F.sequence(F.lit(0), F.lit(draws - 1)),
                       lambda j: F.pmod(F.xxhash64(F.lit(seed), key, j), F.lit(n_pixels)).cast("int"))


def image_noise(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Dropout noise: floor(0.15 * 784) = 117 positions per image, drawn with replacement, set to 0."""
    draws = int(np.floor(NOISE_RATE * N_PIXELS))
    imgs = whole_images(spark, data_dir).select("image_id", "label", "pixels")
    out = zero_positions(imgs.withColumn("_drop", dropout_positions(F.col("image_id"), seed, draws, N_PIXELS)))
    return out.withColumn("pixels", F.col("pixels").cast("array<smallint>"))


def zero_positions(df: DataFrame, pixels: str = "pixels", positions: str = "_drop") -> DataFrame:
    """Set the listed positions of each pixel array to 0 (the positions are drawn JVM-side, once per image)."""
    def clear(px: np.ndarray, pos: np.ndarray) -> np.ndarray:
        px = px.astype(float)
        np.put_along_axis(px, pos.astype(int), 0.0, axis=1)
        return px

    return map_arrays(df, [pixels, positions], pixels, clear, drop=(pixels, positions))


# ---------------------------------------------------------------- geometric transforms

# A digit is narrow if its ink begins at this column or later.
NARROW_FROM = 10

def _normalised(img: np.ndarray) -> np.ndarray:
    """Crop to the ink box and resize to 21 x 21, padded to 27 x 27. A narrow digit, whose ink
    begins at column `NARROW_FROM` or later, is not widened: its whole image is resized."""
    box = images.ink_box(img, INK)
    if box is None:
        return np.zeros((27, 27))
    t, b, l, r = box
    if l >= NARROW_FROM:
        return images.resize(img, 27, 27)
    return images.pad_centre(images.resize(img[t:b + 1, l:r + 1], 21, 21), 27)


def _enlarged(img: np.ndarray) -> np.ndarray:
    """Crop to the ink box, resize to 25 x 25 and pad to 27 x 27. A narrow digit keeps the
    image's width: only its rows, with one more on each side, are stretched."""
    box = images.ink_box(img, INK)
    if box is None:
        return np.zeros((27, 27))
    t, b, l, r = box
    if l >= NARROW_FROM:
        return images.resize(img[max(t - 1, 0):b + 2], 27, 27)
    return images.pad_centre(images.resize(img[t:b + 1, l:r + 1], 25, 25), 27)


def _map_images(df: DataFrame, fn, side_in: int, pixels: str = "pixels", out: str = "pixels") -> DataFrame:
    """Apply a NumPy image function to each row's pixel array."""
    def each(px: np.ndarray) -> np.ndarray:
        return np.stack([np.round(fn(p.reshape(side_in, side_in)), 6).ravel() for p in px.astype(float)])

    return map_arrays(df, [pixels], out, each, drop=(pixels,))


def image_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each digit cropped to its ink, resized to 21 x 21 and centred on 27 x 27."""
    return _map_images(whole_images(spark, data_dir).select("image_id", "label", "pixels"), _normalised, SIDE)


def image_enlarge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each normalised digit cropped again and enlarged to 25 x 25 on 27 x 27."""
    return _map_images(image_normalize(spark, data_dir), _enlarged, 27)


def image_rotate(spark: SparkSession, data_dir: str, degrees: float = 15.0) -> DataFrame:
    """Each digit rotated about its centre on a 40 x 40 canvas and resized back to 28 x 28."""
    return _map_images(whole_images(spark, data_dir).select("image_id", "label", "pixels"),
                       lambda im: images.rotate(im, degrees, 40), SIDE)


def digit_augment(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Six training rows per labelled digit: normalised, noisy (dropout on the
    normalised image), and each of those enlarged then rotated by +15 and -15 degrees."""
    base = whole_images(spark, data_dir).where(F.col("label").isNotNull()).select("image_id", "label", "pixels")
    # Saved, as three variants are made from each.
    norm = saved(_map_images(base, _normalised, SIDE), "normalised-digits")
    draws = int(np.floor(NOISE_RATE * 27 * 27))
    noisy = saved(zero_positions(norm.withColumn("_drop", dropout_positions(F.col("image_id"), seed, draws, 27 * 27))), "noisy-digits")
    parts = [norm.withColumn("variant", F.lit("normalised")), noisy.withColumn("variant", F.lit("noisy"))]
    for name, src in (("normalised", norm), ("noisy", noisy)):
        for deg in (15.0, -15.0):
            moved = _map_images(src, lambda im, d=deg: images.rotate(_enlarged(im), d, 38), 27)
            parts.append(moved.withColumn("variant", F.lit(f"{name}_enlarged_rot{int(deg):+d}")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("image_id", "label", "variant", "pixels")


# ---------------------------------------------------------------- classification

def digit_network_classify(spark: SparkSession, data_dir: str, hidden: int = 64, out_dir: str | None = None) -> DataFrame:
    """Feed-forward network (Spark's multilayer perceptron) on pixels / 255, trained on
    about 80% of labelled images; predicts every whole image. Constant pixels are
    dropped as inputs; valid confusion counts are written under `out_dir`."""
    out = (out_dir or scratch_path(spark, "digit-network")).rstrip("/")
    quarantine_images(spark, data_dir, f"{out}/quarantine")
    imgs = whole_images(spark, data_dir).withColumn(
        "split", F.when(F.col("label").isNull(), F.lit("unlabelled"))
        .otherwise(keyed_split("image_id", SPLIT_SEED, {"train": 0.8, "valid": 0.2})))
    train = imgs.where(F.col("split") == "train")
    # Pixel positions that vary over the training images (one aggregate pass).
    spread = train.select(F.posexplode("pixels").alias("i", "v")).groupBy("i").agg((F.max("v") > F.min("v")).alias("varies"))
    used = sorted(r["i"] for r in spread.where("varies").collect())
    full = imgs.select("image_id", "split", F.col("label").cast("double").alias("label"),
                       array_to_vector(scaled(F.col("pixels"))).alias("_all"))
    data = VectorSlicer(inputCol="_all", outputCol="features", indices=used).transform(full)
    mlp = MultilayerPerceptronClassifier(layers=[len(used), hidden, 10], maxIter=150, seed=SPLIT_SEED, blockSize=128)
    model = mlp.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    prob = F.array_max(vector_to_array("probability"))
    result = scored.select("image_id", "split", F.col("prediction").cast("int").alias("pred"), prob.alias("prob"), "label")
    result.where(F.col("split") == "valid").groupBy(F.col("label").cast("int").alias("label"), "pred").count() \
        .write.mode("overwrite").parquet(f"{out}/valid_confusion")
    return result.drop("label")


def convnet_score(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convolutional network trained on about 80% of the labelled images; class and probability of
    every whole image. Under `out_dir` are written the images set aside, and the accuracy and the
    confusion counts of the valid images."""
    out = (out_dir or scratch_path(spark, "digit-convnet")).rstrip("/")
    quarantine_images(spark, data_dir, f"{out}/quarantine")
    split = F.when(F.col("label").isNull(), "unlabelled").otherwise(keyed_split("image_id", SPLIT_SEED, {"train": 0.8, "valid": 0.2}))
    # Ordered by a hash, so that each task sees all digits mixed.
    imgs = saved(whole_images(spark, data_dir).select("image_id", split.alias("split"), "label", scaled(F.col("pixels")).alias("pixels"))
                 .repartition("image_id").sortWithinPartitions(F.xxhash64("image_id"), "image_id"), "digit-images")
    scored = saved(classify(imgs, train_convnet(imgs.filter("split = 'train'"), SIDE, 10)), "digit-scores")
    valid = scored.filter("split = 'valid'")
    valid.groupBy("label", "pred").count().write.parquet(f"{out}/valid_confusion")
    valid.agg(F.avg((F.col("label") == F.col("pred")).cast("int")).alias("accuracy"), F.count("label").alias("n")) \
        .write.parquet(f"{out}/valid_accuracy")
    return scored.select("image_id", "split", "pred", "prob")


# ---------------------------------------------------------------- autoencoder

AUTOENCODER_WIDTHS = [250, 50, 2, 50, 250]


def _autoencoder(spark: SparkSession, data_dir: str, rounds: int = 8, seed: int = 13):
    imgs = whole_images(spark, data_dir).select("image_id", "label", scaled(F.col("pixels")).alias("x")).checkpoint()
    model = network.train_autoencoder(imgs, "x", N_PIXELS, AUTOENCODER_WIDTHS, rounds=rounds, epochs=3, lr=0.002, seed=seed)
    return imgs, model


def deep_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-dimensional codes of the scaled images: the activation of the 2-unit middle
    layer of an autoencoder (widths 250, 50, 2, 50, 250) trained on all whole images."""
    imgs, model = _autoencoder(spark, data_dir)
    return network.encode_array(imgs, model, "x", "code", layer=3).select("image_id", "label", "code")


def digit_autoencoder_anomalies(spark: SparkSession, data_dir: str, per_label: int = 10,
                                out_dir: str | None = None) -> DataFrame:
    """Per label, the images the autoencoder reconstructs worst (mean squared pixel
    error), ties by image_id; the fitted weights are saved under `out_dir`."""
    imgs, model = _autoencoder(spark, data_dir)
    path = (out_dir or scratch_path(spark, "digit-autoencoder")).rstrip("/")
    weights = [(i, j, w.ravel().tolist(), b.tolist()) for i, (w, b) in enumerate(model.layers) for j in [w.shape[1]]]
    spark.createDataFrame(weights, "layer int, width int, weights array<double>, bias array<double>") \
        .coalesce(1).write.mode("overwrite").parquet(path)
    rec = network.encode_array(imgs.where(F.col("label").isNotNull()), model, "x", "_hat")
    mse = F.aggregate(F.zip_with("x", "_hat", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v) / F.lit(N_PIXELS)
    scored = rec.select("label", "image_id", mse.alias("mse"))
    w = Window.partitionBy("label").orderBy(F.col("mse").desc(), F.col("image_id").asc())
    # Top-k per label via a window over each label's rows, after a per-label cut.
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_label) \
        .select("label", "rank", "image_id", "mse")
