"""Near repeats, unusual amounts and verdict periods on rows made up for the tests."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from rebill.operators import amounts, near_repeats
from rebill.operators.verdict_history import verdict_periods
from tests.helpers import bag, make_tables
from tests.world import provider, request, vrow

LINE = "factura_id long, codigo_iafa string, ruc_proveedor string, codigo_afiliado string, fch_atencion date, monto decimal(18,2), nro_factu string"


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_shifted_dates_equal_all_pairs(spark):
    rng = random.Random(4)
    day = dt.date(2025, 1, 1)
    rows = [(i % 60, "p", "r", rng.choice(["a", "b", None]), day + dt.timedelta(rng.randrange(60)), None, "n") for i in range(150)]
    lines = spark.createDataFrame(rows + rows[:20] + [(99, "p", "r", "a", None, None, "n")], LINE).withColumn("monto", F.lit(1).cast("decimal(18,2)"))
    near = {}
    for a, b in itertools.product(rows, rows):
        if a[0] < b[0] and a[3] and a[3] == b[3]:
            near.setdefault((a[0], b[0]), []).append(abs((a[4] - b[4]).days))
    want = [(*pair, min(days)) for pair, days in near.items() if 1 <= min(days) <= 7]
    assert bag(near_repeats.shifted_date_pairs(lines).collect()) == bag(want) and want


def test_mistyped_numbers_equal_all_pairs(spark):
    rng = random.Random(5)
    numbers = ["", None, "F1", "f1", "1F", "é" * 300, "é" * 299, "é" * 299 + "x"] + ["".join(rng.choice("F01é\U0001f600") for _ in range(rng.randrange(6))) for _ in range(60)]
    rows = [(i, "p", "r", rng.choice("ab"), dt.date(2025, 1, 1), None, n) for i, n in enumerate(numbers)]
    lines = spark.createDataFrame(rows + rows[:9] + [(4, *rows[7][1:])], LINE).withColumn("monto", F.lit(1).cast("decimal(18,2)"))
    every = rows + [(4, *rows[7][1:])]
    want = {
        (a[0], b[0], a[6], b[6])
        for a, b in itertools.product(every, every)
        if a[0] < b[0] and a[3] == b[3] and None not in (a[6], b[6]) and one_edit(a[6], b[6])
    }
    assert bag(near_repeats.mistyped_number_pairs(lines).collect()) == bag(want) and want


def test_limits_keep_their_rank_over_stored_years(spark):
    """30,000 made-up invoices of one provider and 66 of another, in three years."""
    n = 30_000
    t = make_tables(spark, factura_proveedor=[provider(n + i, "small") for i in range(66)] + [provider(5, "big"), provider(5, None)])
    invoices = spark.range(n + 66).select("id", F.lit(9).alias("id_estado"), (F.pmod(F.xxhash64("id"), F.lit(10**6)) / 100).cast("decimal(18,2)").alias("monto"),
        F.when(F.col("id") % 3 > 0, F.make_timestamp_ntz(F.lit(2020) + F.col("id") % 3, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))).alias("created_at"), F.lit(None).cast("date").alias("fecha_envio_iafa"))
    owners = t.factura_proveedor.unionByName(spark.range(n).select(F.col("id").alias("factura_id"), F.lit("big").alias("ruc_proveedor"), F.lit("x").alias("nro_factura_std")))
    billed = amounts.provider_amounts(t.replace(factura=invoices, factura_proveedor=owners))
    summaries = amounts.amount_summaries(billed)
    assert summaries.count() == 6
    limits = {r.ruc_proveedor: r.provider_limit for r in amounts.provider_limits(summaries).collect()}
    listed = amounts.above_limits(billed, spark.createDataFrame(list(limits.items()), "ruc_proveedor string, provider_limit double"))
    assert {r.ruc_proveedor for r in listed.collect()} == {"big"}
    assert 0.005 * n <= listed.count() <= 0.015 * n
    one_year = {r.ruc_proveedor: r.provider_limit for r in amounts.provider_limits(summaries, years=[2021]).collect()}
    assert one_year.keys() == limits.keys() and one_year != limits


def test_verdict_periods(spark):
    at = dt.datetime(2026, 3, 1)
    validation = [vrow(1, 10), vrow(2, 10, 2, 2), vrow(3, 20), vrow(4, 30, 2, 3), vrow(5, 40)]
    queue = [request(1, 10), request(1, 10), request(2, 10, "reset", at - dt.timedelta(9)), request(3, 10), request(3, 10, "reset"),
             request(4, 20), request(5, 20), request(5, 30), request(6, 40, "other"), request(7, 30, "reset"), request(8, 30)]
    t = make_tables(spark, factura_validaciones=validation, solicitudes_validacion=queue)
    hits = spark.createDataFrame([(10,)], "factura_id bigint")
    found = {}
    for r in verdict_periods(t.factura_validaciones, t.solicitudes_validacion, hits).collect():
        found.setdefault(r.id, {})[r.period] = (r[3], r[4], r.from_request, r.to_request)
    assert found == {
        1: {1: (1, 1, None, 1), 2: (2, 3, 1, 2), 3: (1, 1, 2, None)},
        2: {1: (2, 2, None, 1), 2: (2, 3, 1, 2), 3: (1, 1, 2, None)},
        3: {1: (1, 1, None, 4), 2: (2, 2, 4, None)},
        4: {1: (2, 3, None, 7), 2: (1, 1, 7, 8), 3: (2, 2, 8, None)},
    }
