from shoplens.operators import features

DDL = "id long, title string, category string, source string, price double"
# Two pairs of equal prices and one far above the rest.
PRICES = [12.0, 75.0, 35.0, 400.0, 12.0, 48.0, 75.0]


def priced(spark, prices):
    return spark.createDataFrame([(i, f"Thing {i}", "things", "shop", p) for i, p in enumerate(prices)], DDL)


def test_bands_quantiles_and_outliers(spark):
    out = {r.price: r for r in features.price_features(priced(spark, PRICES)).collect()}
    assert {p: r.price_group for p, r in out.items()} == {12: "Low", 35: "Mid-Low", 48: "Mid-Low", 75: "Mid-High", 400: "High"}
    assert {p for p, r in out.items() if r.expensive} == {75, 400}
    # The quartiles are 23.5 and 75, so prices above 152.25 are outliers.
    assert {p for p, r in out.items() if r.outlier} == {400}
    # Positions 0.3, 1.5, 3, 4.5 and 5.7 hold 12, 23.5, 48, 75 and 302.5.
    above = {5: {35, 48, 75, 400}, 25: {35, 48, 75, 400}, 50: {75, 400}, 75: {400}, 95: {400}}
    assert {q: {p for p, r in out.items() if r[f"price_q_{q}"]} for q in above} == above


def test_single_row(spark):
    r = features.price_features(spark.createDataFrame([(1, "Hub", "parts", "marketa", 64.0)], DDL)).first()
    assert (r.expensive, r.price_group, r.price_flag) == (False, "Low", "normal")


def test_ties_two_and_three_distinct(spark):
    two = [(i, "t", "c", "s", p) for i, p in enumerate([5.0, 5.0, 5.0, 9.0])]
    got = {r.id: r.price_group for r in features.price_features(spark.createDataFrame(two, DDL)).collect()}
    assert set(got.values()) <= {"Low", "Mid-Low"}
    assert got[3] == "Mid-Low" and got[0] == "Low"
    three = [(i, "t", "c", "s", p) for i, p in enumerate([1.0, 2.0, 3.0])]
    got3 = [r.price_group for r in features.price_features(spark.createDataFrame(three, DDL)).orderBy("id").collect()]
    assert got3 == ["Low", "Mid-Low", "Mid-High"]


def test_null_price_and_flags(spark):
    rows = [(1, "a", "c", "s", None), (2, "b", "c", "s", 49.99), (3, "c", "c", "s", 5000.0), (4, "d", "c", "s", 5000.01),
            (5, "e", "c", None, -3.0)]
    out = {r.id: r for r in features.price_features(spark.createDataFrame(rows, DDL)).collect()}
    assert (out[1].price_group, out[1].price_flag, out[1].expensive, out[1].outlier) == (None, "normal", False, False)
    assert [out[i].price_flag for i in (2, 3, 4, 5)] == ["very_low", "normal", "very_high", "very_low"]


def test_by_source_null_source_gets_no_thresholds(spark):
    rows = [(1, "a", "c", "s1", 10.0), (2, "b", "c", "s1", 20.0), (3, "c", "c", None, 30.0)]
    out = {r.id: r for r in features.price_features_by_source(spark.createDataFrame(rows, DDL)).collect()}
    assert out[2].expensive and not out[1].expensive
    assert out[3].price_group is None and not out[3].expensive and out[3].price_flag == "very_low"


def test_empty_input_keeps_columns(spark):
    df = features.price_features(spark.createDataFrame([], DDL))
    assert df.count() == 0 and df.columns[-9:] == features.FEATURE_COLUMNS


def test_sketched_features_equal_exact_ones(spark):
    """With 101 prices every quantile is one of them, so sketch and exact figures agree."""
    df = priced(spark, [float((i * 37) % 101) ** 2 for i in range(101)])
    exact, sketched = (sorted(map(tuple, f(df).collect())) for f in (features.price_features, features.approx_price_features))
    assert exact == sketched
