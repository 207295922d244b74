"""Score pending invoices by their likelihood of being found duplicate.

Invoices without a pending validation row are the training set; a logistic regression over per-invoice features computed with Spark
aggregations scores the invoices still pending, so the likeliest duplicates
can be validated first.  The strongest signals are key collisions: how many
other invoices share a line's payer, patient and service date, or the
provider's invoice number.

Stored verdicts come from earlier runs over earlier data and may be stale, so
the labels are the verdicts that validating the same invoices gives on the
current data; the caller supplies them.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import ELIGIBLE_STATES, PENDING
from ..session import materialize
from ..sources.tables import Tables

log = logging.getLogger(__name__)

FEATURES = (
    "lines",
    "patients",
    "log_amount",
    "days_to_bill",
    "late",
    "provider_rows",
    "odd_number",
    "key_sharing_max",
    "key_sharing_mean",
    "number_sharing",
    "ineligible",
)


def invoice_features(t: Tables) -> DataFrame:
    """One row per invoice with the model's features (nulls as 0)."""
    lines = t.liqtempo.select("factura_id", "codigo_iafa", "codigo_afiliado", "fecha")
    base = ["codigo_iafa", "codigo_afiliado", "fecha"]
    sharing = (
        lines.where(F.col("codigo_iafa").isNotNull() & F.col("codigo_afiliado").isNotNull() & F.col("fecha").isNotNull())
        .select(*base, "factura_id")
        .distinct()
        .groupBy(*base)
        .agg(F.count(F.lit(1)).alias("invoices_on_key"))
    )
    per_line = lines.join(sharing, base, "left").groupBy("factura_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("codigo_afiliado").alias("patients"),
        F.min("fecha").alias("first_service"),
        F.max(F.col("invoices_on_key") - 1).alias("key_sharing_max"),
        F.avg(F.col("invoices_on_key") - 1).alias("key_sharing_mean"),
    )
    numbers = t.factura_proveedor.where(F.col("ruc_proveedor").isNotNull() & F.col("nro_factura_std").isNotNull())
    number_use = numbers.select("ruc_proveedor", "nro_factura_std", "factura_id").distinct().groupBy(
        "ruc_proveedor", "nro_factura_std"
    ).agg(F.count(F.lit(1)).alias("invoices_on_number"))
    per_provider = (
        t.factura_proveedor.join(number_use, ["ruc_proveedor", "nro_factura_std"], "left")
        .groupBy("factura_id")
        .agg(
            F.count(F.lit(1)).alias("provider_rows"),
            F.max(
                (
                    F.col("nro_factura_std").isNull()
                    | (F.col("nro_factura_std") != F.upper(F.trim("nro_factura_std")))
                    | (F.length("nro_factura_std") > 40)
                ).cast("int")
            ).alias("odd_number"),
            F.max(F.coalesce(F.col("invoices_on_number"), F.lit(1)) - 1).alias("number_sharing"),
        )
    )
    header = t.factura.select(F.col("id").alias("factura_id"), "id_estado", "monto", "created_at")
    out = (
        header.join(per_line, "factura_id", "left")
        .join(per_provider, "factura_id", "left")
        .select(
            "factura_id",
            F.col("lines").cast("double"),
            F.col("patients").cast("double"),
            F.log1p(F.greatest(F.col("monto").cast("double"), F.lit(0.0))).alias("log_amount"),
            F.datediff(F.to_date("created_at"), F.col("first_service")).cast("double").alias("days_to_bill"),
            (F.datediff(F.to_date("created_at"), F.col("first_service")) >= 200).cast("double").alias("late"),
            F.col("provider_rows").cast("double"),
            F.col("odd_number").cast("double"),
            F.col("key_sharing_max").cast("double"),
            F.col("key_sharing_mean").cast("double"),
            F.col("number_sharing").cast("double"),
            (~F.col("id_estado").isin(*ELIGIBLE_STATES)).cast("double").alias("ineligible"),
        )
    )
    return out.fillna(0.0, subset=list(FEATURES))


def pending_invoices(validation: DataFrame) -> DataFrame:
    return (
        validation.where(
            (F.col("estado_validacion_factura_id") == PENDING[0]) & (F.col("tipo_validacion_factura_id") == PENDING[1])
        )
        .select("factura_id")
        .distinct()
    )


def decided_invoices(validation: DataFrame) -> DataFrame:
    """Invoices whose validation rows all carry a verdict."""
    return validation.select("factura_id").distinct().join(pending_invoices(validation), "factura_id", "left_anti")


def with_features(invoices: DataFrame, features: DataFrame) -> DataFrame:
    """Each of ``invoices`` with its features; 0 where it has no header, as where
    a feature has no value."""
    return invoices.join(features, "factura_id", "left").fillna(0.0, subset=list(FEATURES))


def fit(training: DataFrame) -> PipelineModel:
    """Fit the scaler and logistic regression on labelled feature rows."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(training)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of being found duplicate, per row."""
    return model.transform(rows).select("factura_id", vector_to_array(F.col("probability"))[1].alias("score"))


def held_out_quality(labelled: DataFrame) -> float:
    """How well a model ranks invoices that it didn't learn from: the share of
    (duplicate, other) pairs in the right order.  Every fifth invoice, by a hash
    of its id, is held out."""
    held_out = F.pmod(F.xxhash64("factura_id"), F.lit(5)) == 0
    ranked = fit(labelled.where(~held_out)).transform(labelled.where(held_out))
    return BinaryClassificationEvaluator(labelCol="label").evaluate(ranked)


def risk_scores(features: DataFrame, labels: DataFrame, pending: DataFrame) -> DataFrame:
    """One score for each of the ``pending`` invoices, from a model fitted on all
    of ``labels`` (``factura_id``, ``label``).  Its quality on held-out invoices is
    logged.  Features are written once, for learning and scoring."""
    features = materialize(features, "risk-features")
    labelled = materialize(with_features(labels, features), "risk-training")
    log.info("ranking quality on held-out invoices: %.3f", held_out_quality(labelled))
    return score(fit(labelled), with_features(pending, features))
