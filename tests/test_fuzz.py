"""Random inputs through the parsers, compared with plain-Python statements
of the same rules (seeded, so failures reproduce)."""

import random

from pyspark.sql import functions as F

from carestar.functions import parse_number
from tests import brute_force as bf


def test_parse_number_fuzz(spark):
    rnd = random.Random(7)
    alphabet = "0123456789.,+-eE $*naN/ "
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(3000)]
    texts += [f"{rnd.randint(-10**6, 10**6)}.{rnd.randint(0, 999):03d}5" for _ in range(500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_number("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        want = bf.number(t, 0)
        if want is not None and abs(want) >= 10 ** 38:
            want = None
        assert got[i] == want, repr(t)


def test_json_validity_fuzz(spark):
    from carestar.sources.bundles import parse_document
    rnd = random.Random(5)
    tokens = ['{', '}', '[', ']', ',', ':', '"a"', '"b"', '1', '-2.5', 'true', 'null', ' ', '\n',
              'x', '"', '1e5', 'NaN', "'c'", '{"k":[1,2]}', '01']
    texts = ["".join(rnd.choice(tokens) for _ in range(rnd.randint(0, 9))) for _ in range(4000)]
    texts += ['1],[2', '1,"\\u0000x"', '[1]]', '{"a":1} x', '{"a":1}{"b":2}', '  {"a":1}  ', '"s"', '']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    doc, ok = parse_document(F.col("t"))
    got = {r.i: (r.ok, r.d) for r in df.select(
        "i", ok.alias("ok"), F.to_json(doc).alias("d")).collect()}
    for i, t in enumerate(texts):
        valid, value = bf.parse_doc(t)
        assert got[i][0] == valid, repr(t)
        if valid:
            import json
            assert json.loads(got[i][1], parse_float=__import__("decimal").Decimal) == value, repr(t)
