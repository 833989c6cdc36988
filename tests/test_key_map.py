"""Keys of texts, two of which have equal CRC-32 values."""

from starmart.operators.key_map import ABOVE, SCHEMA, extend_keys, keyed_sales, sales_by_key, texts_sold

# Pairs of words with equal CRC-32 values.
ONE, TWO = "plumless", "buckeroo"


def sales(spark, rows):
    columns = "segment string, country string, product string, discount_band string, sales double, _ingestion_date date"
    df = spark.createDataFrame([(s, c, p, b, float(n), None) for s, c, p, b, n, _ in rows], columns)
    days = spark.createDataFrame([(float(r[4]), r[5]) for r in rows], "sales double, day string")
    return df.drop("_ingestion_date").join(days, "sales").selectExpr("*", "cast(day as date) _ingestion_date").drop("day")


def keys_of(df):
    return {(r.column_name, r.value): r.key for r in df.collect()}


def test_keys_stay_and_never_clash(spark):
    first = sales(spark, [("a", "x", TWO, None, 1, "2025-01-02"), ("a", TWO, "p", "None", 2, "2025-01-01")])
    later = sales(spark, [("b", ONE, ONE, "None", 4, "2025-01-03"), ("a", TWO, TWO, None, 8, "2025-01-03"), (None, None, ONE, "Low", 16, "2025-01-04")])
    none = spark.createDataFrame([], SCHEMA)
    old = extend_keys(none, texts_sold(first))
    both = extend_keys(old, texts_sold(later))
    keys = keys_of(both)
    assert keys_of(old).items() <= keys.items() and len(set((c, k) for (c, _), k in keys.items())) == len(keys)
    assert keys["product", ONE] == keys["country", ONE] == ABOVE and keys["product", TWO] == keys["country", TWO] < ABOVE
    assert keys_of(extend_keys(both, texts_sold(later))) == keys

    everything = first.union(later)
    totals = {(r.column_name, r.value): (r.rows, float(r.total_sales)) for r in sales_by_key(keyed_sales(everything, both), both).collect()}
    assert totals["product", ONE] == (2, 20.0) and totals["product", TWO] == (2, 9.0) and totals["discount_band", "Low"] == (1, 16.0)

    # All at once, the text of the earlier batch keeps the hash; in one batch, the lesser text.
    assert keys_of(extend_keys(none, texts_sold(everything)))["product", TWO] < ABOVE
    same_day = sales(spark, [("a", "x", TWO, None, 1, "2025-01-02"), ("a", "x", ONE, None, 2, "2025-01-02")])
    assert keys_of(extend_keys(none, texts_sold(same_day)))["product", TWO] < ABOVE == keys_of(extend_keys(none, texts_sold(same_day)))["product", ONE]
