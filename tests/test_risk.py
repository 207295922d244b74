"""The duplicate risk model: who it learns from, whom it scores, how well it ranks."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rebill.model import Settings
from rebill.operators import risk
from rebill.plans import jobs, validation
from tests.helpers import make_tables
from tests.world import claim, vrow, world


def test_pending_invoices_found_duplicate_rank_first(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    t = jobs.tables(spark, folder)
    pending = risk.pending_invoices(t.factura_validaciones)
    found = validation.detect_invoices(spark, t, pending, Settings()).verdicts.select("factura_id", F.lit(1.0).alias("label"))
    scores = jobs.duplicate_risk_model(spark, folder).join(found, "factura_id", "left").fillna(0.0)
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scores) >= 0.75


def test_learns_from_decided_and_scores_all_pending_invoices(spark):
    """Made-up invoices: 1 to 8 are decided and all but 8 repeat others, 9 is pending, 10 has a row of each
    kind, and 11 is pending without header, line or provider."""
    rows = world([claim(i, patient=f"20001-{8 if i == 8 else i // 3}-00") for i in range(1, 11)])
    rows["factura_validaciones"] = [vrow(100 + i, i, 2, 2 + i % 2) for i in range(1, 9)] + [
        vrow(109, 9), vrow(110, 10, 2, 3), vrow(111, 10), vrow(112, 11)
    ]
    t = make_tables(spark, **rows)
    labels = jobs.duplicate_risk_labels(spark, t)
    assert {r.factura_id: r.label for r in labels.collect()} == {i: float(i != 8) for i in range(1, 9)}
    scored = risk.risk_scores(risk.invoice_features(t), labels, risk.pending_invoices(t.factura_validaciones))
    # Scoring reads the features that were written for learning.
    assert scored.inputFiles() and all("risk-features" in f for f in scored.inputFiles())
    scores = scored.collect()
    assert sorted(r.factura_id for r in scores) == [9, 10, 11]
    assert all(0.0 <= r.score <= 1.0 for r in scores)
