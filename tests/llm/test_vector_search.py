import math
import random

from callscope.llm.vector_search import top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(vectors, queries, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in whole:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return sorted(out)


def test_equals_brute_force_with_ties_nulls_and_repeats(spark):
    rng = random.Random(4)
    vectors = [(i, [round(rng.gauss(0, 1), 2) for _ in range(10)]) for i in range(400)]
    vectors += [(i, [0.5] * 10) for i in range(400, 500)]
    vectors += [(500, None), (501, [None] + [1.0] * 9), (502, [float("nan")] * 10), (503, [float("inf")] * 10)]
    vectors = [(i, v and [x and float(__import__("struct").unpack("f", __import__("struct").pack("f", x))[0]) for x in v])
               for i, v in vectors]
    df = spark.createDataFrame([(i, v, "x") for i, v in [*vectors, vectors[3]]], SCHEMA)
    for where, queries in (("vec_id % 20 = 0", range(0, 504, 20)), ("vec_id > 495", range(496, 504))):
        found = top_k(df, df.where(where), k=7).collect()
        assert sorted(map(tuple, found)) == brute_force(vectors, queries, 7)


def test_fewer_rows_than_asked_for(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [-1.0, 0.5], ""), (3, [], "")], SCHEMA)
    assert sorted(map(tuple, top_k(df, df, k=10).collect())) == [
        (1, 1, 3, 0), (1, 2, 2, -(1024**2)), (2, 1, 3, 0), (2, 2, 1, -(1024**2)), (3, 1, 1, 0), (3, 2, 2, 0)]
    assert top_k(df, df.limit(0)).count() == 0 and top_k(df.limit(0), df.limit(0)).count() == 0
