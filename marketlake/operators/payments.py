"""Payment legs built from order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY_2 = "decimal(12,2)"
VOUCHER, CREDIT_CARD = "voucher", "credit_card"


def _leg(seq: int, kind, installments, value):
    return F.struct(
        F.lit(seq).cast("int").alias("payment_sequential"),
        kind.alias("payment_type"),
        installments.cast("int").alias("payment_installments"),
        value.cast(MONEY_2).alias("payment_value"))


def split_payments(totals: DataFrame, voucher_share: str = "0.25") -> DataFrame:
    """Payment legs per order from ``order_id``, ``total``, ``payment_type`` and
    ``installments``.

    The total is rounded half up to cents. Boleto and card orders pay it in one leg.
    A voucher order pays ``round(total x share, 2)`` by voucher in one installment
    and the rest by card with the order's installments, so the legs sum exactly to
    the rounded total.
    """
    t = F.round(F.col("total"), 2).cast(MONEY_2)
    v = F.round(t * F.lit(voucher_share).cast("decimal(5,4)"), 2).cast(MONEY_2)
    voucher_legs = F.array(_leg(1, F.lit(VOUCHER), F.lit(1), v),
                           _leg(2, F.lit(CREDIT_CARD), F.col("installments"), t - v))
    single = F.array(_leg(1, F.col("payment_type"), F.col("installments"), t))
    legs = F.when(F.col("payment_type") == VOUCHER, voucher_legs).otherwise(single)
    return totals.filter(F.col("total").isNotNull()).select(
        "order_id", F.inline(legs))
