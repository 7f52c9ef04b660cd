import datetime
import random

import pytest
from pyspark.sql import functions as F

from quarry.sources.delimited import read_delimited, write_delimited

SCHEMA = "id long, at timestamp, rate double, name string, more string"


def rows_of(spark):
    """Made-up rows with everything that delimited text tends to lose."""
    rnd = random.Random(6)
    texts = [None, "", " ", "NA", "null", '"', '""', ",", "\\", "\\n", "\n", "\r", "\r\n", "a\n\nb", ' "x", y ', "é\U0001F600 ", "-", "0", "\t"]
    texts += ["".join(rnd.choice('a",\n\r \\') for _ in range(rnd.randint(1, 12))) for _ in range(600)]
    start = datetime.datetime(2021, 3, 28, 0, 59, 59, 1)
    return spark.createDataFrame(
        [(i, start + datetime.timedelta(hours=i, microseconds=i) if i % 7 else None, rnd.random() * 10.0 ** rnd.randint(-300, 300) if i % 5 else None,
          t, texts[-i]) for i, t in enumerate(texts)], SCHEMA)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("files", [1, 5])
def test_a_table_comes_back_equal(spark, tmp_path, files):
    rows = rows_of(spark)
    write_delimited(rows.repartition(files), str(tmp_path / "text"))
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.session.timeZone")}
    try:
        # Small splits cut the file inside of records.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        back = read_delimited(spark, str(tmp_path / "text"), rows.schema, str(tmp_path / "bad"))
        assert same(back, rows)
        assert spark.read.parquet(str(tmp_path / "bad")).isEmpty()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_broken_records_are_set_aside(spark, tmp_path):
    # Made-up records, with columns in another order, an unknown one, and Windows line ends in the second file.
    (tmp_path / "a.csv").write_bytes(b'name,id,extra,rate\nx,1,,0.5\n"x,\ny",2,z,\nx,3\nx,4,,1,1\nx,five,,1\n\n"x"y,6,,1\nx,7,,abc\n')
    (tmp_path / "b.csv").write_bytes(b'"id","name"\r\n8,"a\r\nb"\r\n9,\r\n')
    (tmp_path / "c.csv").write_bytes(b"")
    schema = spark.createDataFrame([], SCHEMA).schema
    got = read_delimited(spark, [str(tmp_path / f"{n}.csv") for n in "abc"], schema, str(tmp_path / "bad"))
    assert sorted((r["id"], r["name"], r["rate"], r["more"]) for r in got.collect()) == [
        (1, "x", 0.5, None), (2, "x,\ny", None, None), (8, "a\r\nb", None, None), (9, None, None, None)]
    bad = {r["record"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert bad == {"x,3": "too few fields", "x,4,,1,1": "too many fields", "x,five,,1": "id is not bigint", '"x"y,6,,1': "misplaced quotes",
                   "x,7,,abc": "rate is not double"}
