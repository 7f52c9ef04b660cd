"""The convolutional network against numeric slopes and plain loops, and its accuracy on unseen digits."""

import numpy as np

from quarry.operators.convnet import KERNEL, ConvNet, train_convnet
from quarry.plans import digits


def test_gradient_equals_numeric_slopes():
    rng = np.random.default_rng(1)
    net = ConvNet(16, 3, (2, 3))
    x, label, w = rng.random((4, 256)), np.array([0, 2, 1, 2]), net.weights
    loss = lambda v: -np.log(net._forward(x, v)[0][np.arange(4), label]).mean()
    got = net.gradient(x, label, w)
    for i in rng.choice(len(w), 80, replace=False):
        step = np.zeros(len(w))
        step[i] = 1e-6
        assert abs((loss(w + step) - loss(w - step)) / 2e-6 - got[i]) < 1e-6, i


def test_probabilities_equal_plain_loops():
    rng = np.random.default_rng(2)
    net = ConvNet(16, 3, (2, 3))
    image = rng.random((16, 16))
    maps = image[:, :, None]
    *convolutions, (w, b) = net._layers(net.weights)
    for kernel, offset in convolutions:
        n = len(maps) - KERNEL + 1
        out = np.array([[maps[i:i + KERNEL, j:j + KERNEL].transpose(2, 0, 1).ravel() @ kernel + offset for j in range(n)] for i in range(n)])
        maps = np.array([[out[i:i + 2, j:j + 2].max(axis=(0, 1)) for j in range(0, n, 2)] for i in range(0, n, 2)]).clip(0)
    odds = np.exp(maps.ravel() @ w + b)
    np.testing.assert_allclose(net.probabilities(image.reshape(1, -1))[0], odds / odds.sum())


def test_no_labelled_image_leaves_the_first_weights(spark):
    rows = spark.createDataFrame([([0.5] * 784, None)], "pixels array<double>, label int")
    assert (train_convnet(rows, 28, 10, rounds=2).weights == ConvNet(28, 10).weights).all()


def test_unseen_digits_are_read(spark, mid_dir, tmp_path):
    got = digits.convnet_score(spark, mid_dir, str(tmp_path)).toPandas()
    assert sorted(got["image_id"]) == sorted(r["image_id"] for r in digits.whole_images(spark, mid_dir).select("image_id").collect())
    assert got["pred"].between(0, 9).all() and got["prob"].between(0.1, 1).all()
    accuracy, n = spark.read.parquet(f"{tmp_path}/valid_accuracy").first()
    assert n == (got["split"] == "valid").sum() and accuracy >= 0.9
    assert spark.read.parquet(f"{tmp_path}/valid_confusion").groupBy().sum("count").first()[0] == n


def test_odd_images(spark, odd_dir):
    got = digits.convnet_score(spark, odd_dir)
    assert got.count() == digits.whole_images(spark, odd_dir).count()
    assert got.filter("pred is null or prob is null or split is null").isEmpty()
