"""Matrix shape checks, least squares against numpy, and parsers on made-up dirty lines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from servicelens.operators import linear, matrix
from servicelens.sources import exports


def test_shapes_are_checked(spark):
    a = matrix.CoordMatrix(spark.createDataFrame([(0, 0, 1.0)], "i long, j long, v double"), 1, 2)
    with pytest.raises(ValueError):
        matrix.multiply(a, a)
    with pytest.raises(ValueError):
        matrix.matrix_vector(a, spark.createDataFrame([(0, 1.0)], "j long, v double"), 3)


def test_row_dot_rejects_unequal_lengths(spark):
    df = spark.createDataFrame([([1.0, 2.0], [3.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception):
        df.select(matrix.row_dot(F.col("a"), F.col("b"))).collect()


def test_least_squares_matches_numpy(spark, mid_dir):
    from servicelens.plans.exports import parse_labeled_points

    points = parse_labeled_points(spark, mid_dir)
    rows = points.collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    got = linear.weights_and_mse(points, 8).orderBy("feature_index").collect()
    assert np.allclose([r.weight for r in got], want, rtol=1e-6, atol=1e-9)


def test_parsers_quarantine_bad_lines(spark):
    # Made-up export lines with the kinds of damage the parsers must survive.
    lines = spark.createDataFrame([
        (0, "IM1\to\ta\tci\tt\ts\tp\td\ti\tps\tag\t1.0"),
        (1, "IM2\to\ta\tci\tt\tx\ts\tp\td\ti\tps\tag\t0"),
        (2, ""), (3, "IM3\to\ta\tci\tt\ts\tp\td\ti\tps\tag\tNA"),
        (4, "IM4\t\t\t\t\t\t\t\t\t\t\t1")], "line_no long, line string")
    parsed = exports.parse_incident_export(lines)
    assert sorted(r.line_no for r in parsed.rows.collect()) == [0, 4]
    assert sorted(r.line_no for r in parsed.quarantine.collect()) == [1, 2, 3]

    changes = spark.createDataFrame([
        (0, "NUMBER,CATEGORY,STATUS,DESCRIPTION,count_day_90"), (1, "C1,null,,a b,2.0"),
        (2, "C2,Normal,closed,a, b,1"), (3, "NUMBER,CATEGORY,STATUS,DESCRIPTION,count_day_90"),
        (4, "C3,Normal,closed,x,inf")], "line_no long, line string")
    parsed = exports.parse_change_export(changes)
    rows = {r.line_no: r for r in parsed.rows.collect()}
    assert set(rows) == {1, 4} and rows[1].category is None and rows[1].status is None
    assert rows[1].label == 1.0 and rows[4].label == 0.0
    assert [r.line_no for r in parsed.quarantine.collect()] == [2]

    points = spark.createDataFrame([
        (0, "1.5,1 2 3 4 5 6 7 8"), (1, "1,1  2 3 4 5 6 7 8 "), (2, "1,1 2 3 4 5 6 7"),
        (3, ""), (4, "x,1 2 3 4 5 6 7 8"), (5, "1,1 2 3 4 5 6 7 1e999")], "line_no long, line string")
    parsed = exports.parse_labeled_points(points)
    rows = {r.line_no: r for r in parsed.rows.collect()}
    assert set(rows) == {0, 1} and rows[1].features[-1] == 8.0
