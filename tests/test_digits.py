"""Digit image jobs: packing, dropout noise laws and geometric transforms."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.functions import images
from quarry.operators import arrays
from quarry.plans import digits


def test_pack_scales_and_one_hots(spark, odd_dir):
    got = digits.image_pack(spark, odd_dir).toPandas()
    raw = digits.raw_images(spark, odd_dir).toPandas()
    whole = raw[raw["pixels"].map(len) == 784].set_index("image_id")
    assert len(got) == len(whole)
    for r in got.itertuples():
        np.testing.assert_allclose(r.pixels_scaled, np.asarray(whole.loc[r.image_id, "pixels"], float) / 255)
        want = np.zeros(10, int)
        if r.label == r.label and r.label is not None:
            want[int(r.label)] = 1
        assert list(r.label_onehot) == list(want)


def test_noise_only_zeroes_and_hits_expected_share(spark, mid_dir):
    noisy = digits.image_noise(spark, mid_dir).toPandas().set_index("image_id")
    raw = digits.whole_images(spark, mid_dir).toPandas().set_index("image_id")
    zeroed = nonzero = 0
    for i, r in raw.iterrows():
        a = np.asarray(r["pixels"], float)
        b = np.asarray(noisy.loc[i, "pixels"], float)
        changed = a != b
        assert (b[changed] == 0).all()
        assert changed.sum() <= 117
        zeroed += int(((a != 0) & (b == 0)).sum())
        nonzero += int((a != 0).sum())
    assert abs(zeroed / nonzero - (1 - (1 - 1 / 784) ** 117)) < 0.01
    again = digits.image_noise(spark, mid_dir).toPandas().set_index("image_id")
    assert all((np.asarray(again.loc[i, "pixels"]) == np.asarray(noisy.loc[i, "pixels"])).all() for i in noisy.index)


def test_resize_and_rotate_keep_shape_and_range():
    img = np.zeros((28, 28))
    img[5:20, 10:14] = 255
    assert images.ink_box(img, 50) == (5, 19, 10, 13)
    r = images.resize(img, 21, 21)
    assert r.shape == (21, 21) and r.min() >= 0 and r.max() <= 255
    np.testing.assert_allclose(images.rotate(img, 0.0, 28), img, atol=1e-9)
    assert images.rotate(img, 15.0, 40).shape == (28, 28)


def test_augment_makes_six_rows_per_labelled_digit(spark, small_dir):
    got = digits.digit_augment(spark, small_dir)
    n = digits.whole_images(spark, small_dir).where(F.col("label").isNotNull()).count()
    assert got.count() == 6 * n
    assert got.groupBy("image_id").count().where("count != 6").count() == 0


def test_autoencoder_outputs(spark, small_dir):
    codes = digits.deep_features(spark, small_dir).toPandas()
    assert len(codes) == digits.whole_images(spark, small_dir).count()
    assert all(len(c) == 2 and np.all(np.abs(c) <= 1) for c in codes["code"])
    worst = digits.digit_autoencoder_anomalies(spark, small_dir).toPandas()
    assert worst["mse"].between(0, 1).all()
    per = worst.groupby("label")["rank"].apply(list)
    assert all(r == list(range(1, len(r) + 1)) and len(r) <= 10 for r in per)


def test_narrow_digits_are_not_widened():
    ink = np.zeros((28, 28))
    ink[5:20, 12:16] = 200.0
    left = np.roll(ink, -8, axis=1)
    for shape in (digits._normalised, digits._enlarged):
        narrow, wide = (np.flatnonzero(shape(image).max(axis=0) > 50) for image in (ink, left))
        assert len(narrow) < 7 and len(wide) > 18, shape.__name__
    rows = np.flatnonzero(digits._enlarged(ink).max(axis=1) > 50)
    assert len(rows) > 20


def test_few_images_are_worked_on_at_once(spark):
    rows = spark.range(0, 3000, 1, 1).select("id", F.array_repeat(F.col("id").cast("double"), 9).alias("x"))
    got = arrays.map_arrays(rows, ["x"], "n", lambda x: np.full((len(x), 1), len(x)), drop=("x",))
    assert got.columns == ["id", "n"] and got.count() == 3000
    assert got.agg(F.max(F.col("n")[0])).first()[0] <= 256
